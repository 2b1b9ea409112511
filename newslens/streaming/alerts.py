"""Alerts for breaking stories while mentions arrive.

An event breaks at the first report with which at least ``reports`` relevant
reports were made within a day. The stream keeps the reports of each event that
can still decide this. Once an event has broken, later ones can't, so only those
up to the alert stay: fewer than ``reports`` a day before it, and those made at its
very moment, counted per outlet. A report that arrives late may still raise an
alert or move one to an earlier time. Every micro-batch writes the alerts it
raised or moved to a folder of its own, replaced if the batch is replayed, so a
restart neither repeats nor loses one.

Events are watched in ``BUCKETS`` groups by the hash of their id, since calling
Python for each single event would take far longer than the work itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newslens import schemas
from newslens.functions.dates import SECONDS_PER_DAY
from newslens.operators.coverage import R
from newslens.operators.prepare import relevant_from_raw
from newslens.streaming.counters import latest_values, start_updates

#: Groups of events whose reports are kept and looked through together.
BUCKETS = 1024

_ALERT = "event_id long, second long, mentions long, outlets long"
_REPORTS = "events binary, seconds binary, sources array<string>, times binary"
_KEY = ["event_id", "second", "source"]


def first_breaks(made: pd.DataFrame, reports: int) -> pd.Series:
    """The second at which each event breaks, by event; ``made`` has the number of reports (``n``) per ``event_id`` and ``second``, in order."""
    event, second, total = pd.factorize(made["event_id"])[0], made["second"].to_numpy(), np.r_[0, made["n"].cumsum()]
    # One time line for all events, with more than a day between two of them.
    line = event * (np.ptp(second) + 2 * SECONDS_PER_DAY + 1) + second - second.min()
    within = total[1:] - total[np.searchsorted(line, line - SECONDS_PER_DAY, "right")]
    return made[within >= reports].groupby("event_id")["second"].first()


def _watch(reports: int):
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, touched = None, set()
        if state.exists:
            events, seconds, sources, times = state.get
            known = pd.DataFrame({"event_id": np.frombuffer(events, np.int64), "second": np.frombuffer(seconds, np.int64), "source": pd.Series(sources, dtype=object), "n": np.frombuffer(times, np.int64)})
        for batch in batches:  # summed up as they come, since one story may have very many
            touched.update(batch["event_id"].unique())
            known = pd.concat([known, batch[_KEY].assign(n=1)]).groupby(_KEY, dropna=False, as_index=False)["n"].sum()
        at = known["event_id"].map(first_breaks(known.groupby(["event_id", "second"], as_index=False)["n"].sum(), reports))
        keep = ~(known["second"] > at)
        known, at = known[keep], at[keep]
        last = known[(known["second"] > at - SECONDS_PER_DAY) & known["event_id"].isin(touched)].assign(at=at)
        if len(last):
            alerts = last.groupby("event_id").agg(second=("at", "first"), mentions=("n", "sum"), outlets=("source", "nunique"))
            yield alerts.reset_index().astype("int64")
        sources = [None if pd.isna(s) else s for s in known["source"]]
        state.update((*(known[c].to_numpy(np.int64).tobytes() for c in ("event_id", "second")), sources, known["n"].to_numpy(np.int64).tobytes()))

    return watch


def start_breaking_events(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    reports: int = 10,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Watches landing mention files for events with at least ``reports`` relevant reports within 24 hours."""
    raw = spark.readStream.schema(schemas.RAW_MENTIONS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    made = relevant_from_raw(raw).where("event_id IS NOT NULL").select("event_id", F.unix_seconds("mention_ts").alias("second"), "source")
    made = made.withColumn("bucket", F.pmod(F.xxhash64("event_id"), F.lit(BUCKETS)))
    alerts = made.groupBy("bucket").applyInPandasWithState(_watch(reports), _ALERT, _REPORTS, "update", GroupStateTimeout.NoTimeout)
    alert = F.struct(F.timestamp_seconds("second").alias("alert_ts"), "mentions", "outlets")
    return start_updates(alerts.select("event_id", alert.alias("alert")), out_dir, checkpoint_dir, available_now)


def breaking_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per event that broke: when, and the reports and outlets of the 24 hours up to then."""
    return latest_values(spark, out_dir, ["event_id"], "alert").select("event_id", "alert.*")


# DuckDB SQL stating the result over the whole table.
STREAM_BREAKING_EVENTS_SQL = f"""
WITH r AS (SELECT event_id, epoch(mention_ts)::BIGINT AS s, source FROM {R} WHERE event_id IS NOT NULL),
counted AS (SELECT event_id, s, count(*) OVER (PARTITION BY event_id ORDER BY s RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW) AS n FROM r),
broke AS (SELECT event_id, min(s) AS t FROM counted WHERE n >= 10 GROUP BY event_id)
SELECT event_id, make_timestamp(t * 1000000) AS alert_ts, count(*) AS mentions, count(DISTINCT source) AS outlets
FROM broke JOIN r USING (event_id) WHERE s > t - 86400 AND s <= t GROUP BY event_id, t
"""
