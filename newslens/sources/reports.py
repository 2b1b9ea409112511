"""Writing reports as CSV folders, and reading reports back.

A report is a folder of comma-separated parts with a header line, replaced
as a whole on every write. Reading back always uses an explicit schema, so
numbers come back as numbers and nothing depends on inference. NULL is written
as nothing and empty text as a pair of quotes; quotes within text are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTRY_COUNTS = T.StructType([T.StructField("code", T.StringType()), T.StructField("count", T.LongType())])


#: How text is set in quotes, so that quotes, backslashes and line breaks in it survive.
_QUOTING = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Stands for a pair of quotes while a report is read, since Spark would read that as NULL.
_EMPTY = "\x00"


def write_report(df: DataFrame, folder: str, header: bool = True) -> None:
    """Writes ``df`` as a CSV folder, replacing any earlier version."""
    df.write.mode("overwrite").options(**_QUOTING).option("header", str(header).lower()).csv(folder)


def read_report(spark: SparkSession, folder: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Reads a CSV report folder with an explicit schema; text comes back as written, line breaks and outer spaces too."""
    reader = spark.read.schema(schema).options(**_QUOTING).option("multiLine", "true").option("emptyValue", _EMPTY)
    rows = reader.option("header", str(header).lower()).csv(folder)
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({name: F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name)) for name in texts})


def read_country_counts(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headerless ``code,count`` file with a fixed schema."""
    return read_report(spark, path, COUNTRY_COUNTS, header=False)


def read_merged_report(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Reads CSV text made of concatenated parts that each repeat the header.

    Every field is read as text and every line equal to the header is
    dropped, wherever it stands; typing is left to the caller (use
    ``try_cast`` so that stray text becomes NULL).
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    rows = read_report(spark, path, schema, header=False)
    is_header = None
    for name in header:
        same = F.col(name).eqNullSafe(F.lit(name))
        is_header = same if is_header is None else (is_header & same)
    return rows.where(~is_header)


def read_merged_country_months(spark: SparkSession, path: str) -> DataFrame:
    """A merged events-per-country-month report back as ``(event_month, country, events)``."""
    header = ["MonthYear_Date", "ActionGeo_CountryCode", "count"]
    rows = read_merged_report(spark, path, header)
    return rows.select(
        F.try_to_date("MonthYear_Date", "yyyyMM").alias("event_month"),
        F.col("ActionGeo_CountryCode").alias("country"),
        F.col("count").try_cast("long").alias("events"),
    )
