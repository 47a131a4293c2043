"""Current state out of change extracts.

The rental extract holds several versions of a rental (open, then returned) and
exact repeats; the payment extract holds exact repeats. Every report reads the
current versions and the distinct payments built here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """Per ``key`` the row with the greatest ``version``.

    One shuffle on the key with map-side partial aggregation; a key has only a few
    versions, so no group grows with the data. Each column is an aggregate of its
    own, so columns that the caller drops are neither read nor shuffled.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.max_by(c, version).alias(c) for c in others])


def current_rentals(rental: DataFrame) -> DataFrame:
    """Per rental_id the version with the latest last_update."""
    return latest_versions(rental, "rental_id", "last_update")


def version_history(versions: DataFrame, key: str, version: str) -> DataFrame:
    """Distinct versions with the time in which each was valid: from its own ``version`` to the key's next one, or NULL.

    A key has only a few versions, so no window grows with the data.
    """
    following = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    others = [c for c in versions.columns if c not in (key, version)]
    return versions.select(key, F.col(version).alias("valid_from"), following.alias("valid_to"), *others)


def distinct_payments(payment: DataFrame, joined_on: str | None = None) -> DataFrame:
    """Payments without exact repeats (refunds, zero amounts and odd dates stay).

    ``joined_on`` names an evenly spread column of the next join, whose partitioning
    then serves both steps.
    """
    return (payment.repartition(joined_on) if joined_on else payment).dropDuplicates()


CURRENT_RENTAL_SQL = """
SELECT * FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""

RENTAL_HISTORY_SQL = """
SELECT rental_id, last_update AS valid_from, lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS valid_to,
       rental_date, inventory_id, customer_id, return_date, staff_id
FROM (SELECT DISTINCT * FROM rental)
"""
