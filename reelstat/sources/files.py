"""File formats for exports and record exchange: lossless CSV, database copy text, Avro and JSON records.

Text encodings (documented here, decoded by the matching readers):

* CSV: header line of column names; NULL is an empty unquoted field and the
  empty string is ``""``; arrays are JSON text; binary is base64; timestamps are
  ISO-8601 with microseconds and offset; no white space is trimmed.
* Copy text: tab-separated, no header, NULL as ``\\N``; inside values backslash,
  tab, newline and carriage return are written ``\\\\``, ``\\t``, ``\\n``, ``\\r``;
  booleans ``t``/``f``; timestamps ISO-8601 in UTC; arrays as JSON text; binary as
  ``\\x`` followed by hex digits.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NULL_TOKEN = "\\N"
UNUSED_TOKEN = "\u0001"

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TS_FORMAT, "dateFormat": "yyyy-MM-dd",
}


def _text_encodable(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))


def encode_for_csv(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, binary as base64; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BinaryType):
            cols.append(F.base64(F.col(f.name)).alias(f.name))
        elif _text_encodable(f):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def decode_from_csv(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BinaryType):
            cols.append(F.unbase64(F.col(f.name)).alias(f.name))
        elif _text_encodable(f):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header; reads back losslessly with ``read_csv`` and the table's schema.

    An existing target is refused unless ``mode="overwrite"`` is asked for.
    """
    encode_for_csv(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if _text_encodable(f) else f.dataType, True)
                                for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).option("nullValue", UNUSED_TOKEN).schema(text_schema).csv(path)
    return decode_from_csv(raw, schema)


def _escape(text: Column) -> Column:
    out = F.regexp_replace(text, r"\\", r"\\\\")
    for raw, esc in (("\t", r"\\t"), ("\n", r"\\n"), ("\r", r"\\r")):
        out = F.regexp_replace(out, raw, esc)
    return out


def _copy_field(f: T.StructField) -> Column:
    c = F.col(f.name)
    t = f.dataType
    if isinstance(t, T.BooleanType):
        text = F.when(c, "t").when(~c, "f")
    elif isinstance(t, T.TimestampType):
        text = F.date_format(c, TS_FORMAT)
    elif isinstance(t, T.BinaryType):
        text = F.concat(F.lit("\\\\x"), F.lower(F.hex(c)))
    elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        text = _escape(F.to_json(c))
    elif isinstance(t, T.StringType):
        text = _escape(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def write_copy_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row, fields joined by a tab, in the database copy text format."""
    line = F.concat_ws("\t", *[_copy_field(f) for f in df.schema.fields])
    df.select(line.alias("value")).write.mode(mode).text(path)


def _unescape(field: Column) -> Column:
    # NUL cannot occur in database text, so it stands in for an escaped backslash while the rest is decoded.
    out = F.regexp_replace(field, r"\\\\", "\u0000")
    for esc, raw in ((r"\\t", "\t"), (r"\\n", "\n"), (r"\\r", "\r")):
        out = F.regexp_replace(out, esc, raw)
    return F.regexp_replace(out, "\u0000", r"\\")


def read_copy_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse copy text files back into ``schema``."""
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = parts[i]
        value = F.when(raw == F.lit(NULL_TOKEN), F.lit(None)).otherwise(_unescape(raw))
        t = f.dataType
        if isinstance(t, T.BooleanType):
            typed = F.when(value == "t", True).when(value == "f", False)
        elif isinstance(t, T.TimestampType):
            typed = F.to_timestamp(value, TS_FORMAT)
        elif isinstance(t, T.BinaryType):
            typed = F.unhex(F.substring(value, 3, 1 << 30))
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            typed = F.from_json(value, t)
        else:
            typed = value.cast(t)
        cols.append(typed.alias(f.name))
    return spark.read.text(path).select(*cols)


def avro_schema(name: str, schema: T.StructType) -> str:
    """An Avro record schema whose fields are nullable unions of the Spark types."""
    def avro_type(t: T.DataType):
        if isinstance(t, T.LongType):
            return "long"
        if isinstance(t, (T.IntegerType, T.ShortType)):
            return "int"
        if isinstance(t, T.StringType):
            return "string"
        if isinstance(t, T.BooleanType):
            return "boolean"
        if isinstance(t, T.DoubleType):
            return "double"
        if isinstance(t, T.DecimalType):
            return {"type": "bytes", "logicalType": "decimal", "precision": t.precision, "scale": t.scale}
        if isinstance(t, T.TimestampType):
            return {"type": "long", "logicalType": "timestamp-micros"}
        if isinstance(t, T.DateType):
            return {"type": "int", "logicalType": "date"}
        if isinstance(t, T.BinaryType):
            return "bytes"
        if isinstance(t, T.ArrayType):
            return {"type": "array", "items": ["null", avro_type(t.elementType)]}
        raise TypeError(f"no Avro mapping for {t}")
    fields = [{"name": f.name, "type": ["null", avro_type(f.dataType)], "default": None} for f in schema.fields]
    return json.dumps({"type": "record", "name": name, "fields": fields})


AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, record_schema: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).format(AVRO).option("avroSchema", record_schema).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Records read with the schema embedded in the files."""
    return spark.read.format(AVRO).load(path)


JSON_OPTIONS = {"timestampFormat": TS_FORMAT, "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}


def write_json_records(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """One JSON object per line; NULL fields are left out. An existing target is refused unless ``overwrite``."""
    (df.write.mode("overwrite" if overwrite else "errorifexists").options(**JSON_OPTIONS)
     .option("ignoreNullFields", "true").json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Records under a declared schema (a missing key reads as NULL); ``multi_line`` for files holding one array."""
    return spark.read.options(**JSON_OPTIONS).option("multiLine", str(multi_line).lower()).schema(schema).json(path)
