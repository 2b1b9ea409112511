"""Event-type classes, code labels and country-code lookups.

Lookups are joins against small, fixed reference tables (``code_labels``,
``country_codes``) rather than Python dictionaries, so they run inside the
plan. Those tables hold tens of rows whatever the size of the feed, which is
what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# FIPS 10-4 codes that have no ISO 3166 country (oceans, disputed and minor
# territories); maps and per-country rankings leave them out.
UNMAPPABLE_FIPS = [
    "CR", "DQ", "EU", "FQ", "GZ", "HQ", "IP", "JN", "JQ", "KQ", "LQ",
    "MQ", "NT", "OC", "OS", "PF", "PG", "RB", "TE", "WQ", "YI",
]

# The four countries the study follows closely (FIPS): United States,
# Australia, Syria, Pakistan.
STUDY_COUNTRIES = ["US", "AS", "SY", "PK"]

# Root event codes (inclusive ranges) of peaceful and violent events, and all six as text.
PEACEFUL_ROOTS = (1, 3)
VIOLENT_ROOTS = (18, 20)
EXTREME_ROOT_CODES = ["01", "02", "03", "18", "19", "20"]


def root_code_number(col: Column | str = "root_code") -> Column:
    """Root code read as an integer; NULL for codes such as ``--``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def event_class(col: Column | str = "root_code") -> Column:
    """'peaceful' for root codes 1-3, 'violent' for 18-20, otherwise NULL."""
    n = root_code_number(col)
    return (
        F.when(n.between(*PEACEFUL_ROOTS), F.lit("peaceful"))
        .when(n.between(*VIOLENT_ROOTS), F.lit("violent"))
    )


def is_mappable(col: Column | str = "country") -> Column:
    """True for a non-NULL country that has an ISO equivalent."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(UNMAPPABLE_FIPS)


def labels_of(code_labels: DataFrame, kind: str) -> DataFrame:
    """``(code, label)`` rows of one code kind, ready for a join."""
    return code_labels.where(F.col("code_kind") == kind).select("code", "label")


def with_label(df: DataFrame, code_labels: DataFrame, kind: str, code: Column) -> DataFrame:
    """Adds ``label`` for the code given as text; NULL when there is none."""
    labels = labels_of(code_labels, kind).withColumnRenamed("code", "_label_code")
    return (
        df.withColumn("_label_code", code)
        .join(labels, "_label_code", "left")
        .drop("_label_code")
    )


def with_iso(df: DataFrame, country_codes: DataFrame, col: str = "country") -> DataFrame:
    """Adds iso2, iso3 and country_name by FIPS code.

    Unmapped codes keep the FIPS code as iso2 and iso3 with a NULL name; a
    NULL code stays NULL everywhere. The mapping is applied once, to the
    FIPS column, never to its own output.
    """
    codes = country_codes.select(
        F.col("fips").alias("_fips"),
        F.col("iso2").alias("_iso2"),
        F.col("iso3").alias("_iso3"),
        F.col("country_name").alias("_name"),
    )
    joined = df.join(codes, F.col(col) == F.col("_fips"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce("_iso2", col).alias("iso2"),
        F.coalesce("_iso3", col).alias("iso3"),
        F.col("_name").alias("country_name"),
    )
