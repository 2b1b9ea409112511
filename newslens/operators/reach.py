"""Reach of the coverage in any period, from one summary per day.

How many outlets and events a month or year reached can't be added up from its
days, since most appear on several. So each day is summed up by sketches that can
be merged: of its distinct outlets, its distinct events and its reporting
delays. Periods then read a few kilobytes per day and no mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.dates import utc_date
from newslens.operators.coverage import R

#: Size of the distinct-count sketches (log2 of their buckets): a standard error of 0.8 %.
COUNT_SIZE = 14
#: Size of the delay sketches: ranks are off by less than half a per cent.
DELAY_SIZE = 800
_DAYS = "day date, mentions long, outlets binary, events binary, delays binary, written timestamp"


def write_day_summaries(relevant: DataFrame, path: str) -> None:
    """Adds one summary per day of ``relevant``, which must hold all mentions of its days.

    Nothing is read at ``path``. A day that is summed up again counts as it was last.
    """
    days = relevant.groupBy(utc_date("mention_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_agg("source", F.lit(COUNT_SIZE)).alias("outlets"),
        F.hll_sketch_agg("event_id", F.lit(COUNT_SIZE)).alias("events"),
        F.kll_sketch_agg_bigint("delay_seconds", F.lit(DELAY_SIZE)).alias("delays"),
    )
    days.withColumn("written", F.current_timestamp()).write.mode("append").parquet(path)


def period_reach(spark: SparkSession, path: str) -> DataFrame:
    """Mentions, outlets, events and the delay that nine tenths of the mentions keep within, for each month, quarter and year."""
    summary = ["mentions", "outlets", "events", "delays"]
    days = spark.read.schema(_DAYS).parquet(path).groupBy("day").agg(F.max_by(F.struct(*summary), "written").alias("last")).select("day", "last.*")
    periods = F.array(*(F.struct(F.lit(kind).alias("period_kind"), F.trunc("day", kind).alias("period_start")) for kind in ("month", "quarter", "year")))
    sums = days.withColumn("period", F.explode(periods)).groupBy("period").agg(
        F.sum("mentions").alias("mentions"),
        F.hll_sketch_estimate(F.hll_union_agg("outlets")).alias("outlets"),
        F.hll_sketch_estimate(F.hll_union_agg("events")).alias("events"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("delays", F.lit(DELAY_SIZE)), F.lit(0.9)).alias("delay_p90_seconds"),
    )
    return sums.select("period.*", "mentions", "outlets", "events", "delay_p90_seconds")


# DuckDB SQL stating the exact counts; the job's are within 5 %, and its delay lies between the two given here.
PERIOD_REACH_SQL = f"""
SELECT kind, CAST(date_trunc(kind, mention_ts) AS DATE) AS period_start, count(*) AS mentions,
       count(DISTINCT source) AS outlets, count(DISTINCT event_id) AS events,
       quantile_disc(delay_seconds, 0.88) AS delay_p88, quantile_disc(delay_seconds, 0.92) AS delay_p92
FROM {R}, (VALUES ('month'), ('quarter'), ('year')) AS kinds(kind) GROUP BY ALL
"""
