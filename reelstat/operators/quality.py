"""Table integrity checks as bulk jobs: column rules, key uniqueness and foreign keys.

The rules are the schema's, held as data in ``reelstat.schema``. Each check
reads a table once; its result is one small row per rule (or per duplicate key).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat import schema

CHECKED_TABLES = ["film", "actor", "inventory", "address", "renter", "rental", "payment"]


def column_rules(table: str) -> list[tuple[str, object]]:
    """(rule name, violation predicate) pairs of a table; NULL passes every rule but not_null."""
    rules = [(f"{table}.{c} not_null", F.col(c).isNull()) for c in schema.not_null_columns(table)]
    if table == "film":
        rules.append(("film.rating enum", F.col("rating").isNotNull() & ~F.col("rating").isin(*schema.RATINGS)))
        rules.append(("film.release_year range", F.col("release_year").isNotNull()
                      & ~F.col("release_year").between(schema.YEAR_MIN, schema.YEAR_MAX)))
    return rules


def check_columns(db: Mapping[str, DataFrame], tables: list[str] = CHECKED_TABLES) -> DataFrame:
    """Violations per column rule (rows counted with repeats), one pass of conditional counts per table."""
    parts = []
    for table in tables:
        rules = column_rules(table)
        counts = db[table].agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, pred) in enumerate(rules)])
        stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations"))
                                      for i, (name, _) in enumerate(rules)]))
        parts.append(counts.select(stacked.alias("x")).select("x.rule", "x.violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CHECK_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}.{c} not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {t}"
     for t in CHECKED_TABLES for c in schema.not_null_columns(t)]
    + ["SELECT 'film.rating enum', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN "
       "('G', 'PG', 'PG-13', 'R', 'NC-17'))::BIGINT FROM film",
       "SELECT 'film.release_year range', count(*) FILTER (WHERE release_year IS NOT NULL AND "
       "(release_year < 1901 OR release_year > 2155))::BIGINT FROM film"])


# Timestamps in key values are written in UTC with all six fraction digits.
KEY_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

UNIQUE_TABLES = ["film", "actor", "film_actor", "film_category", "inventory", "address", "renter", "staff", "store",
                 "rental"]


def check_unique(db: Mapping[str, DataFrame], rules=None) -> DataFrame:
    """Key values occurring more than once, per primary key and unique rule; keys holding a NULL are skipped."""
    rules = rules or [r for r in schema.UNIQUE_RULES if r[0] in UNIQUE_TABLES]
    parts = []
    for table, cols in rules:
        df = db[table].select(*cols)
        for c in cols:
            df = df.where(F.col(c).isNotNull())
        types = dict(df.dtypes)
        text = [F.date_format(c, KEY_TS_FORMAT) if types[c] == "timestamp" else F.col(c).cast("string") for c in cols]
        parts.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                     .select(F.lit(f"{table}({','.join(cols)})").alias("rule"),
                             F.concat_ws("|", *text).alias("key_value"), "n"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _unique_rule_sql(table: str, cols: list[str]) -> str:
    timestamps = {"rental_date"}
    text = " || '|' || ".join(f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c in timestamps else f"CAST({c} AS VARCHAR)"
                              for c in cols)
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}({','.join(cols)})' AS rule, {text} AS key_value, count(*)::BIGINT AS n FROM {table} "
            f"WHERE {where} GROUP BY {', '.join(cols)} HAVING count(*) > 1")


CHECK_UNIQUE_SQL = " UNION ALL ".join(_unique_rule_sql(t, c) for t, c in schema.UNIQUE_RULES if t in UNIQUE_TABLES)


def check_foreign_keys(db: Mapping[str, DataFrame], rules=schema.FOREIGN_KEYS) -> DataFrame:
    """Child rows (with repeats) whose non-NULL reference matches no parent row, per relationship."""
    parts = []
    for child, col, parent, pcol in rules:
        refs = db[child].select(F.col(col).alias("k")).where(F.col("k").isNotNull())
        keys = db[parent].select(F.col(pcol).alias("k"))
        parts.append(refs.join(keys, "k", "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
                     .select(F.lit(f"{child}.{col}").alias("rule"), "orphans"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS rule, count(*)::BIGINT AS orphans FROM {c} WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, col, p, pc in schema.FOREIGN_KEYS)
