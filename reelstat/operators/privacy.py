"""Personal data in copies of the database: replaced by keyed tokens, or erased."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENS = {
    "renter": ["first_name", "last_name", "email"],
    "address": ["address", "address2", "postal_code", "phone"],
    "staff": ["first_name", "last_name", "email", "username"],
}
"""Text columns that become tokens."""

EMPTIED = {"staff": ["password", "picture"]}
"""Columns that become NULL."""

ADDRESS_TEXTS = ["address", "address2", "postal_code", "phone"]


def token(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as hex: the same for equal texts, different for others, and not to be guessed without the secret.

    Only a digest of the secret enters the query plan. Keep plans and event logs as private as the secret.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymize(table: DataFrame, name: str, secret: str) -> DataFrame:
    """A table's copy with tokens for the texts that tell who someone is. NULL stays NULL; empty text gets a token."""
    changed = {c: token(F.col(c), secret) for c in TOKENS[name]}
    return table.withColumns(changed | {c: F.lit(None).cast(table.schema[c].dataType) for c in EMPTIED.get(name, [])})


def erase_people(renter: DataFrame, address: DataFrame, staff: DataFrame, store: DataFrame, customers: DataFrame,
                 within: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Renters and addresses without the personal data of ``customers`` (``customer_id``).

    Names become empty text, the email NULL. Their address is erased too, unless
    someone else uses it: another renter, a staff member or a store. ``within``
    names columns that separate several states of the same tables, such as the
    day of a snapshot; a state decides on its own addresses.
    """
    asked = customers.select("customer_id").distinct().withColumn("__asked", F.lit(True))
    marked = renter.join(asked, "customer_id", "left")
    place = [*within, "address_id"]
    used = (marked.where("__asked IS NULL").select(*place).unionByName(staff.select(*place)).unionByName(store.select(*place)).distinct())
    gone = marked.where("__asked").select(*place).distinct().join(used, place, "left_anti").withColumn("__gone", F.lit(True))
    blank = {"first_name": F.lit(""), "last_name": F.lit(""), "email": F.lit(None).cast("string")}
    people = marked.withColumns({c: F.when(F.col("__asked"), v).otherwise(F.col(c)) for c, v in blank.items()}).select(*renter.columns)
    blank = {"address": F.lit(""), "phone": F.lit(""), "address2": F.lit(None).cast("string"), "postal_code": F.lit(None).cast("string")}
    places = (address.join(gone, place, "left")
              .withColumns({c: F.when(F.col("__gone"), v).otherwise(F.col(c)) for c, v in blank.items()}).select(*address.columns))
    return people, places


def directory(renter: DataFrame, address: DataFrame) -> DataFrame:
    """Names, email and address of every renter."""
    return (renter.select("customer_id", "first_name", "last_name", "email", "address_id")
            .join(address.select("address_id", *ADDRESS_TEXTS), "address_id", "left").drop("address_id"))


ERASED_DIRECTORY_SQL = """
WITH gone AS (
  SELECT address_id FROM renter WHERE NOT activebool EXCEPT SELECT address_id FROM renter WHERE activebool
  EXCEPT SELECT address_id FROM staff EXCEPT SELECT address_id FROM store)
SELECT r.customer_id, CASE WHEN r.activebool THEN r.first_name ELSE '' END AS first_name,
       CASE WHEN r.activebool THEN r.last_name ELSE '' END AS last_name, CASE WHEN r.activebool THEN r.email END AS email,
       CASE WHEN g.address_id IS NULL THEN a.address ELSE '' END AS address, CASE WHEN g.address_id IS NULL THEN a.address2 END AS address2,
       CASE WHEN g.address_id IS NULL THEN a.postal_code END AS postal_code, CASE WHEN g.address_id IS NULL THEN a.phone ELSE '' END AS phone
FROM renter r LEFT JOIN address a ON a.address_id = r.address_id LEFT JOIN gone g ON g.address_id = a.address_id
"""
"""The directory after all closed accounts were erased."""
