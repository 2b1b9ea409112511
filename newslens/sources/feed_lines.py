"""Parsing of newly landed feed lines into typed rows, with quarantine flags.

Each landed line is one tab-separated record of an event file
(``*.export.CSV``, 61 fields) or a mention file (``*.mentions.CSV``, 16
fields). A line that landed twice counts once per (file name, line number).
Parsing is all built-in column expressions (split, try_cast), so it runs in
whole-stage generated code with no Python per line:

* one trailing carriage return is removed; quote characters have no meaning;
* an empty line gives no row;
* missing trailing fields are NULL, extra fields are ignored, an empty field
  is NULL and a numeric field that does not parse is NULL;
* a line is valid when it has exactly the schema's number of fields and every
  non-empty numeric field parses. Invalid lines go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens import schemas

KINDS = {
    "export": (".export.CSV", schemas.RAW_EVENTS),
    "mentions": (".mentions.CSV", schemas.RAW_MENTIONS),
}

LINE_KEYS = ["file_name", "line_no"]

# Decimal numbers; a cast alone would also take Java literals such as 1.5f or 0x1p3.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def file_day(file_name: Column) -> Column:
    """The ``yyyyMMdd`` day of a landed file (an integer), from the batch time opening its name; 0 for other names."""
    return F.coalesce(F.substring(file_name, 1, 8).try_cast("int"), F.lit(0))


def file_kind(file_name: Column) -> Column:
    """'export' or 'mentions' from a landed file's name; NULL for other files."""
    return F.when(file_name.endswith(KINDS["export"][0]), F.lit("export")).when(
        file_name.endswith(KINDS["mentions"][0]), F.lit("mentions")
    )


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one kind of landed line, with ``valid`` and the line's origin.

    Output: file_name, line_no, received_at, the line as it landed, valid,
    then every schema field in feed order.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {sorted(KINDS)}")
    suffix, schema = KINDS[kind]
    distinct = lines.where(F.col("file_name").endswith(suffix)).dropDuplicates(LINE_KEYS)
    text = distinct.select(
        "file_name", "line_no", "received_at", "line", strip_carriage_return(F.col("line")).alias("_text")
    ).where(F.col("_text") != "")
    split = text.select(
        "file_name", "line_no", "received_at", "line", F.split(F.col("_text"), "\t", -1).alias("_f")
    )
    typed = []
    parses = []
    for i, field in enumerate(schema.fields):
        raw = F.nullif(F.try_element_at(F.col("_f"), F.lit(i + 1)), F.lit(""))
        if isinstance(field.dataType, T.StringType):
            typed.append(raw.alias(field.name))
        else:
            value = F.when(raw.rlike(NUMBER), raw.try_cast(field.dataType))
            typed.append(value.alias(field.name))
            parses.append(raw.isNull() | value.isNotNull())
    valid = F.size("_f") == len(schema.fields)
    for ok in parses:
        valid = valid & ok
    return split.select("file_name", "line_no", "received_at", "line", valid.alias("valid"), *typed)


def quarantine(parsed: DataFrame) -> DataFrame:
    """The invalid lines as they landed, with file name and line number."""
    return parsed.where(~F.col("valid")).select("file_name", "line_no", "received_at", "line")


def valid_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Valid lines as typed feed rows, keeping their landing origin columns."""
    _, schema = KINDS[kind]
    return parsed.where(F.col("valid")).select("file_name", "line_no", "received_at", *schema.fieldNames())


def ingest_event_lines(lines: DataFrame) -> DataFrame:
    """Landed event lines parsed into typed 61-field rows with a validity flag."""
    return parse_lines(lines, "export")


def ingest_mention_lines(lines: DataFrame) -> DataFrame:
    """Landed mention lines parsed into typed 16-field rows with a validity flag."""
    return parse_lines(lines, "mentions")


def write_ingested(parsed: DataFrame, kind: str, rows_dir: str, quarantine_dir: str) -> None:
    """Writes valid rows as a typed table and invalid lines to quarantine.

    Both writes replace the folders' contents, so rerunning after a failure
    leaves the same tables.
    """
    valid_rows(parsed, kind).write.mode("overwrite").parquet(rows_dir)
    quarantine(parsed).write.mode("overwrite").parquet(quarantine_dir)


# DuckDB SQL stating the results for the shown columns of both parsers.
def _ingest_sql(
    suffix: str, n_fields: int, shown: list[tuple[int, str, str]], numeric: list[int], received: bool = False
) -> str:
    def field(i: int) -> str:
        return f"nullif(CASE WHEN len(f) >= {i} THEN f[{i}] END, '')"

    checks = " AND ".join(
        f"({field(i)} IS NULL OR TRY_CAST({field(i)} AS {typ}) IS NOT NULL)" for i, typ in numeric
    )
    cols = ", ".join(
        f"TRY_CAST({field(i)} AS {typ}) AS {name}" if typ != "VARCHAR" else f"{field(i)} AS {name}"
        for i, name, typ in shown
    )
    extra = ", received_at" if received else ""
    return f"""
WITH l AS (SELECT DISTINCT file_name, line_no, line, received_at FROM feed_lines WHERE suffix(file_name, '{suffix}')),
t AS (SELECT file_name, line_no, received_at,
             CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line FROM l),
s AS (SELECT file_name, line_no, received_at, string_split(line, chr(9)) AS f FROM t WHERE line <> '')
SELECT file_name, line_no, (len(f) = {n_fields} AND {checks}) AS valid, {cols}{extra} FROM s
"""


def _numeric(schema: T.StructType) -> list[tuple[int, str]]:
    out = []
    for i, f in enumerate(schema.fields, start=1):
        if isinstance(f.dataType, T.LongType):
            out.append((i, "BIGINT"))
        elif isinstance(f.dataType, T.FloatType):
            out.append((i, "FLOAT"))
    return out


def _position(schema: T.StructType, name: str) -> int:
    return schema.fieldNames().index(name) + 1


def _shown(schema: T.StructType, names: list[str]) -> list[tuple[int, str, str]]:
    kinds = {T.LongType: "BIGINT", T.FloatType: "FLOAT", T.StringType: "VARCHAR"}
    return [(_position(schema, n), n, kinds[type(schema[n].dataType)]) for n in names]


EVENT_LINE_COLUMNS = [
    "GLOBALEVENTID", "Day_DATE", "EventRootCode", "QuadClass", "GoldsteinScale",
    "ActionGeo_CountryCode", "NumMentions", "DATEADDED",
]
MENTION_LINE_COLUMNS = [
    "GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionType", "MentionSourceName", "Confidence",
]

INGEST_EVENT_LINES_SQL = _ingest_sql(
    ".export.CSV", 61, _shown(schemas.RAW_EVENTS, EVENT_LINE_COLUMNS), _numeric(schemas.RAW_EVENTS)
)
INGEST_MENTION_LINES_SQL = _ingest_sql(
    ".mentions.CSV", 16, _shown(schemas.RAW_MENTIONS, MENTION_LINE_COLUMNS), _numeric(schemas.RAW_MENTIONS)
)

# The same parse with received_at, over the fields the merge reports show.
EVENT_MERGE_FIELDS = [
    "GLOBALEVENTID", "DATEADDED", "Day_DATE", "EventRootCode", "GoldsteinScale",
    "ActionGeo_CountryCode", "NumMentions",
]
MENTION_MERGE_FIELDS = ["GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionSourceName", "Confidence"]

PARSED_EVENT_LINES_SQL = _ingest_sql(
    ".export.CSV", 61, _shown(schemas.RAW_EVENTS, EVENT_MERGE_FIELDS), _numeric(schemas.RAW_EVENTS), received=True
)
PARSED_MENTION_LINES_SQL = _ingest_sql(
    ".mentions.CSV", 16, _shown(schemas.RAW_MENTIONS, MENTION_MERGE_FIELDS), _numeric(schemas.RAW_MENTIONS), received=True
)

PARSED_EVENT_LINES_ALL_SQL = _ingest_sql(
    ".export.CSV", 61, _shown(schemas.RAW_EVENTS, schemas.RAW_EVENTS.fieldNames()), _numeric(schemas.RAW_EVENTS),
    received=True,
)
PARSED_MENTION_LINES_ALL_SQL = _ingest_sql(
    ".mentions.CSV", 16, _shown(schemas.RAW_MENTIONS, schemas.RAW_MENTIONS.fieldNames()), _numeric(schemas.RAW_MENTIONS)
)
