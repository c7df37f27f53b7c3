"""Delimited-text extracts: read headerless CSV with a declared schema.

Extracts quote a field only when it holds a comma, quote or line break and
double inner quotes; an empty unquoted field is NULL and ``""`` is an empty
string; times are ISO-8601 with an offset and decimals are plain. Spark's CSV
reader maps both empty forms to NULL unless told apart, so quoted empties are
read as a marker character that cannot occur in text and turned back into
empty strings; NULL and empty string therefore stay apart. Nothing is
inferred: the schema is the table's declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_MARKER = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_options(write: bool) -> dict[str, str]:
    opts = {
        "header": "false",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "timestampFormat": TIMESTAMP_FORMAT,
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    if write:
        opts["emptyValue"] = '""'
    else:
        opts["emptyValue"] = EMPTY_MARKER
        opts["multiLine"] = "true"
        opts["mode"] = "FAILFAST"
    return opts


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV files at ``path`` with ``schema``, keeping NULL and '' apart."""
    df = spark.read.schema(schema).options(**csv_options(write=False)).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(EMPTY_MARKER), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV in the extract format ``read_csv`` reads."""
    df.write.mode("overwrite").options(**csv_options(write=True)).csv(path)
