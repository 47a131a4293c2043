"""How filters of documents interact: what each one removes, in every order in which they could be applied.

Documents are counted once, by source and by the set of filters that they fail.
The orders are then worked out on these few counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.session import cut_lineage

COUNTS = ("docs", "good", "toxic")

ORDERS = """
WITH RECURSIVE applied(part, filter_order, bits, steps) AS (
  SELECT part, '', 0L, CAST(array() AS ARRAY<STRUCT<
      step INT, letter STRING, kept BIGINT, removed BIGINT, redundant BIGINT, unique_fails BIGINT, good_lost BIGINT, toxic_lost BIGINT>>)
  FROM {parts}
  UNION ALL
  SELECT a.part, a.filter_order || f.letter, a.bits | f.bit, a.steps || array(named_struct(
      'step', length(a.filter_order) + 1,
      'letter', f.letter,
      'kept', aggregate(c.cells, 0L, (n, x) -> n + IF(x.failed & (a.bits | f.bit) = 0, x.docs, 0L)),
      'removed', aggregate(c.cells, 0L, (n, x) -> n + IF(x.failed & a.bits = 0 AND x.failed & f.bit > 0, x.docs, 0L)),
      'redundant', aggregate(c.cells, 0L, (n, x) -> n + IF(x.failed & a.bits > 0 AND x.failed & f.bit > 0, x.docs, 0L)),
      'unique_fails', aggregate(c.cells, 0L, (n, x) -> n + IF(x.failed = f.bit, x.docs, 0L)),
      'good_lost', aggregate(c.cells, 0L, (n, x) -> n + IF(x.failed & a.bits = 0 AND x.failed & f.bit > 0, x.good, 0L)),
      'toxic_lost', aggregate(c.cells, 0L, (n, x) -> n + IF(x.failed & a.bits = 0 AND x.failed & f.bit > 0, x.toxic, 0L))))
  FROM applied a
  JOIN {filters} f ON a.bits & f.bit = 0
  JOIN {parts} c ON a.part = c.part
)
SELECT part, filter_order, steps FROM applied WHERE length(filter_order) = {size}
"""
"""Extends each order by a filter that it lacks, and adds what that step removes from each source's counts."""

FILTER_AUDIT_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), failures AS (
  SELECT w.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         map {'A': len(words) < 50, 'B': 100 * len(list_distinct(words)) < 65 * len(words),
              'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
              'D': regexp_matches(text, '[#$%&*|]'), 'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS fails
  FROM words w LEFT JOIN labels l USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT filter_order, s AS step, filter_order[s] AS letter, string_split(filter_order[:s - 1], '') AS before
  FROM orders, range(1, 6) r(s)
), cells AS (
  SELECT part, fails, count(*) AS docs, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM failures GROUP BY ALL
), judged AS (
  SELECT part, filter_order, step, letter, docs, good, toxic, fails[letter] AS here,
         len(list_filter(before, lambda x: x <> '' AND fails[x])) > 0 AS earlier,
         len(list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: fails[x])) = 1 AS only_one
  FROM cells, steps
), counted AS (
  SELECT part, filter_order, step, letter,
         coalesce(sum(docs) FILTER (NOT here AND NOT earlier), 0) AS kept, coalesce(sum(docs) FILTER (here AND NOT earlier), 0) AS removed,
         coalesce(sum(docs) FILTER (here AND earlier), 0) AS redundant, coalesce(sum(docs) FILTER (here AND only_one), 0) AS unique_fails,
         coalesce(sum(good) FILTER (here AND NOT earlier), 0) AS good_lost, coalesce(sum(toxic) FILTER (here AND NOT earlier), 0) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
"""The result of ``audit_text_filters`` over ``documents`` and ``labels``."""


def interactions(counts: DataFrame, letters: str) -> DataFrame:
    """One row per source, order of the filters and step, from the counts of documents by source and failed filters.

    ``counts`` has ``part`` (never NULL), ``failed`` (a bit for each letter, the
    lowest for the first) and the columns of ``COUNTS``. See ``audit_text_filters``
    for the result.
    """
    spark = counts.sparkSession
    parts = cut_lineage(counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells")))
    filters = spark.createDataFrame([(letter, 1 << i) for i, letter in enumerate(letters)], "letter string, bit long")
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        orders = cut_lineage(spark.sql(ORDERS, parts=parts, filters=filters, size=len(letters)))
    finally:
        spark.conf.set(limit, before)
    steps = orders.select("part", "filter_order", F.inline("steps"))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def text_failures(text: Column) -> dict[str, Column]:
    """Which texts are too short (A), repeat their words (B), shout (C) or hold symbols of markup (D)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each source, in each of their 120 orders.

    The filters are those of ``text_failures`` and E: the text is that of a
    document with a smaller id. One row per ``part`` (source), ``filter_order``
    and ``step``: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing no
    other filter), ``good_lost`` and ``toxic_lost`` (removed, by their label),
    and ``shapley``, the filter's ``removed`` summed over all orders.

    A NULL text counts as empty, a NULL source as ''. Of repeated rows with the
    smallest id of their text, none fails E. A document labelled twice counts
    as good or toxic if one of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0).cast("long") for i, fails in enumerate(text_failures(text).values())]
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("copy"),
                         sum(bits[1:], bits[0]).alias("failed"))
    firsts = judged.groupBy("copy").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (judged.join(firsts, ["copy", "doc_id"], "left").join(marks, "doc_id", "left")
              .withColumn("failed", F.col("failed") + F.when(F.col("first"), 0).otherwise(16))
              .groupBy("part", "failed").agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    return interactions(counts, "ABCDE")
