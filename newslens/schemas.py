"""Fixed schemas of the event feed.

The feed ships headerless tab-separated files whose columns are known only by
position, so every read uses an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ACTOR_FIELDS = [
    ("Code", T.StringType()),
    ("Name", T.StringType()),
    ("CountryCode", T.StringType()),
    ("KnownGroupCode", T.StringType()),
    ("EthnicCode", T.StringType()),
    ("Religion1Code", T.StringType()),
    ("Religion2Code", T.StringType()),
    ("Type1Code", T.StringType()),
    ("Type2Code", T.StringType()),
    ("Type3Code", T.StringType()),
]

_GEO_FIELDS = [
    ("Type", T.LongType()),
    ("FullName", T.StringType()),
    ("CountryCode", T.StringType()),
    ("ADM1Code", T.StringType()),
    ("ADM2Code", T.StringType()),
    ("Lat", T.FloatType()),
    ("Long", T.FloatType()),
    ("FeatureID", T.StringType()),
]


def _event_fields() -> list[tuple[str, T.DataType]]:
    fields: list[tuple[str, T.DataType]] = [
        ("GLOBALEVENTID", T.LongType()),
        ("Day_DATE", T.StringType()),
        ("MonthYear_Date", T.StringType()),
        ("Year_Date", T.StringType()),
        ("FractionDate", T.FloatType()),
    ]
    fields += [(f"Actor1{name}", typ) for name, typ in _ACTOR_FIELDS]
    fields += [(f"Actor2{name}", typ) for name, typ in _ACTOR_FIELDS]
    fields += [
        ("IsRootEvent", T.LongType()),
        ("EventCode", T.StringType()),
        ("EventBaseCode", T.StringType()),
        ("EventRootCode", T.StringType()),
        ("QuadClass", T.LongType()),
        ("GoldsteinScale", T.FloatType()),
        ("NumMentions", T.LongType()),
        ("NumSources", T.LongType()),
        ("NumArticles", T.LongType()),
        ("AvgTone", T.FloatType()),
    ]
    for prefix in ("Actor1Geo_", "Actor2Geo_", "ActionGeo_"):
        fields += [(f"{prefix}{name}", typ) for name, typ in _GEO_FIELDS]
    fields += [("DATEADDED", T.LongType()), ("SOURCEURL", T.StringType())]
    return fields


_MENTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("GLOBALEVENTID", T.LongType()),
    ("EventTimeDate", T.LongType()),
    ("MentionTimeDate", T.LongType()),
    ("MentionType", T.LongType()),
    ("MentionSourceName", T.StringType()),
    ("MentionIdentifier", T.StringType()),
    ("SentenceID", T.LongType()),
    ("Actor1CharOffset", T.LongType()),
    ("Actor2CharOffset", T.LongType()),
    ("ActionCharOffset", T.LongType()),
    ("InRawText", T.LongType()),
    ("Confidence", T.LongType()),
    ("MentionDocLen", T.LongType()),
    ("MentionDocTone", T.FloatType()),
    ("MentionDocTranslationInfo", T.StringType()),
    ("Extras", T.StringType()),
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


RAW_EVENTS = _struct(_event_fields())
"""The 61 event columns in feed order."""

RAW_MENTIONS = _struct(_MENTION_FIELDS)
"""The 16 mention columns in feed order."""

CLEAN_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("event_month", T.DateType()),
        T.StructField("fraction_date", T.FloatType()),
        T.StructField("event_code", T.StringType()),
        T.StructField("root_code", T.StringType()),
        T.StructField("quad_class", T.LongType()),
        T.StructField("goldstein", T.DecimalType(4, 2)),
        T.StructField("avg_tone", T.FloatType()),
        T.StructField("country", T.StringType()),
    ]
)

CLEAN_MENTIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("mention_ts", T.TimestampType()),
        T.StructField("mention_type", T.LongType()),
        T.StructField("confidence", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("delay_seconds", T.LongType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
"""Landed feed lines: one raw line of a newly landed feed file per row."""

COUNTRY_CODES = _struct(
    [("fips", T.StringType()), ("iso2", T.StringType()), ("iso3", T.StringType()), ("country_name", T.StringType())]
)
CODE_LABELS = _struct(
    [("label_id", T.LongType()), ("code_kind", T.StringType()), ("code", T.StringType()), ("label", T.StringType())]
)
WATCH_SOURCES = _struct([("list_name", T.StringType()), ("source_name", T.StringType()), ("position", T.LongType())])

TABLES = {
    "news_events": RAW_EVENTS,
    "news_mentions": RAW_MENTIONS,
    "feed_lines": FEED_LINES,
    "country_codes": COUNTRY_CODES,
    "code_labels": CODE_LABELS,
    "watch_sources": WATCH_SOURCES,
}
"""Schemas of the stored tables, so reads never infer anything from files."""

NUMERIC_TYPES = (T.LongType, T.FloatType, T.IntegerType, T.DoubleType)


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)
