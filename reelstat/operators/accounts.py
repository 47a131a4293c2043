"""Renter accounts that belong to one person, and the tables with those accounts merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.graph import connected_groups


def comparable(text: Column) -> Column:
    """A name or email without outer white space, in lower case; accents stay."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def same_person(renter: DataFrame) -> DataFrame:
    """Per distinct ``customer_id``, the least account of the same person (``survivor_id``) and how many ``accounts`` they have.

    Two accounts are linked if both names agree, and the email or the address
    too; links carry on from account to account. No pairs are formed: accounts
    meet in what they share.
    """
    names = [comparable(F.col("first_name")), comparable(F.col("last_name"))]
    email = comparable(F.col("email"))
    shared = F.array(F.when(email != "", F.to_json(F.array(*names, email))), F.to_json(F.array(*names, F.lit(None), F.col("address_id").cast("string"))))
    links = renter.select("customer_id", F.explode(shared).alias("shared")).where("shared IS NOT NULL").distinct()
    several = links.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shared")
    groups = connected_groups(renter.select("customer_id"), links.join(several, "shared", "left_semi"), "customer_id", "shared")
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "component_id").select("customer_id", F.col("component_id").alias("survivor_id"), "accounts")


def under_survivors(table: DataFrame, people: DataFrame) -> DataFrame:
    """All rows of ``table``, each ``customer_id`` replaced by its survivor; unknown ids stay."""
    merged = people.where("customer_id <> survivor_id").select("customer_id", "survivor_id")
    return (table.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
            .select(*table.columns))


ACCOUNT_MERGE_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT customer_id, lower(trim(first_name)) AS f, lower(trim(last_name)) AS l, nullif(lower(trim(email)), '') AS e, address_id FROM renter),
edges AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM r a JOIN r b ON a.f = b.f AND a.l = b.l AND (a.e = b.e OR a.address_id = b.address_id)),
reach(a, b) AS (SELECT customer_id, customer_id FROM r UNION SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a)
SELECT renter.customer_id, g.survivor_id, g.accounts
FROM renter JOIN (SELECT a, min(b) AS survivor_id, count(*) AS accounts FROM reach GROUP BY a) g ON g.a = renter.customer_id
"""
