"""What coverage goes with: how long events stay in the news, and which event features and country series it follows.

All three reports reduce the mentions per event id (and report time) in every
task before anything is shuffled, so that a story with a large share of all
mentions costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.dates import utc_date
from newslens.functions.stats import t_p_value
from newslens.operators.coverage import E, R, matched_counts
from newslens.operators.timeline import country_series

# Event features whose hold on coverage is compared, as text.
FEATURES = {
    "country": "country",
    "root_code": "root_code",
    "quad_class": "CAST(quad_class AS STRING)",
    "goldstein": "CAST(goldstein AS STRING)",
}
# Monthly series of a country that its coverage may follow.
INDICATORS = ("events", "mean_goldstein", "peaceful_events", "violent_events")


def event_lifespan(relevant: DataFrame) -> DataFrame:
    """Per event id its first and last report, the time to half its coverage, and its peak day (the earliest on a tie).

    The windows run over counted report times, so an event never has more rows
    in a task than the feed has distinct times.
    """
    times = matched_counts(relevant, "mention_ts").withColumn("day", utc_date("mention_ts"))
    event = Window.partitionBy("event_id")
    upto = F.sum("n").over(event.orderBy("mention_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    times = times.select(
        "*",
        (2 * upto >= F.sum("n").over(event)).alias("half"),
        F.sum("n").over(Window.partitionBy("event_id", "day")).alias("day_n"),
    )
    spans = times.groupBy("event_id").agg(
        F.sum("n").alias("mentions"),
        F.min("mention_ts").alias("first_ts"),
        F.max("mention_ts").alias("last_ts"),
        F.min(F.when(F.col("half"), F.col("mention_ts"))).alias("half_ts"),
        F.max_by("day", F.struct("day_n", -F.unix_date("day"))).alias("peak_day"),
        F.max("day_n").alias("peak_mentions"),
    )

    def since_first(ts: str):
        return F.unix_seconds(ts) - F.unix_seconds("first_ts")

    return spans.select(
        "event_id", "mentions", "first_ts", "last_ts",
        since_first("last_ts").alias("lifespan_seconds"), since_first("half_ts").alias("half_seconds"),
        "peak_day", "peak_mentions",
    )


def coverage_drivers(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per event feature, the share of the variance of coverage that lies between its values, with the F statistic.

    Always one row per feature. Variances are merged from the moments of each
    value, which stay exact however large the counts are.
    """
    covered = events.join(matched_counts(relevant), "event_id")
    pairs = ", ".join(f"'{name}', {value}" for name, value in FEATURES.items())
    values = covered.selectExpr("CAST(n AS DOUBLE) AS mentions", f"stack({len(FEATURES)}, {pairs}) AS (feature, value)")
    groups = values.where("value IS NOT NULL").groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("size"), F.sum("mentions").alias("total"), F.var_pop("mentions").alias("variance")
    )
    feature = Window.partitionBy("feature")
    apart = F.col("total") / F.col("size") - F.sum("total").over(feature) / F.sum("size").over(feature)
    sums = groups.withColumn("apart", apart).groupBy("feature").agg(
        F.sum("size").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("size") * F.col("apart") * F.col("apart")).alias("between"),
        F.sum(F.col("size") * F.col("variance")).alias("within"),
    )
    names = events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    between = F.try_divide("between", F.when(F.col("groups") > 1, F.col("groups") - 1))
    within = F.try_divide("within", F.col("n") - F.col("groups"))
    return names.join(sums, "feature", "left").select(
        "feature",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("groups", F.lit(0)).alias("groups"),
        F.try_divide("between", F.col("between") + F.col("within")).alias("explained"),
        F.try_divide(between, within).alias("f_value"),
    )


def coverage_indicators(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per country and monthly series, the Pearson correlation of its coverage with the series, and its p-value.

    Months without a value on either side are left out. The coefficient is NULL
    below three months or when a side is constant; the p-value of a perfect
    correlation is 0.
    """
    series = country_series(events.where(F.col("country").isNotNull()), relevant)
    pairs = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in INDICATORS)
    series = series.selectExpr("country", "month", "CAST(mentions AS DOUBLE) AS x", f"stack({len(INDICATORS)}, {pairs}) AS (indicator, y)")
    both = F.col("month").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    # equal means of scores can differ in their last digit
    varies = (F.max(x) > F.min(x)) & (F.max(y) - F.min(y) > 1e-12)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    stats = series.groupBy("country", "indicator").agg(
        F.count(x).alias("months"),
        F.when((F.count(x) >= 3) & varies, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("r"),
    )
    r, dof = F.col("r"), F.col("months") - 2
    t = F.when(F.round(F.abs(r), 9) == 1, F.lit(float("inf"))).otherwise(r * F.sqrt(F.try_divide(dof, 1 - r * r)))
    return stats.select("country", "indicator", "months", "r", t_p_value(t, dof).alias("p_value"))


# DuckDB SQL stating the results.
EVENT_LIFESPAN_SQL = f"""
WITH r AS (SELECT event_id, mention_ts, CAST(mention_ts AS DATE) AS day FROM {R} WHERE event_id IS NOT NULL),
s AS (SELECT event_id, count(*) AS mentions, min(mention_ts) AS first_ts, max(mention_ts) AS last_ts FROM r GROUP BY 1),
h AS (SELECT event_id, min(mention_ts) AS half_ts FROM (
        SELECT *, count(*) OVER (PARTITION BY event_id ORDER BY mention_ts) AS upto,
               count(*) OVER (PARTITION BY event_id) AS total FROM r) WHERE 2 * upto >= total GROUP BY 1),
p AS (SELECT event_id, day, count(*) AS n,
             row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, day) AS place FROM r GROUP BY 1, 2)
SELECT event_id, mentions, first_ts, last_ts, date_diff('second', first_ts, last_ts) AS lifespan_seconds,
       date_diff('second', first_ts, half_ts) AS half_seconds, day AS peak_day, n AS peak_mentions
FROM s JOIN h USING (event_id) JOIN p USING (event_id) WHERE place = 1
"""


def _drivers_sql() -> str:
    parts = [
        f"""
SELECT '{name}' AS feature, coalesce(sum(size), 0)::BIGINT AS n, count(*) AS groups,
       CASE WHEN sum(w) + sum(b) > 0 THEN sum(b) / (sum(w) + sum(b)) END AS explained,
       CASE WHEN count(*) > 1 AND sum(w) > 0 THEN sum(b) / (count(*) - 1) / (sum(w) / (sum(size) - count(*))) END AS f_value
FROM (SELECT count(*) AS size, count(*) * var_pop(mentions) AS w, count(*) * pow(avg(mentions) - any_value(mean), 2) AS b
      FROM (SELECT *, avg(mentions) OVER () AS mean FROM c WHERE {name} IS NOT NULL) GROUP BY {name})"""
        for name in FEATURES
    ]
    return f"""
WITH c AS (SELECT e.*, m.mentions FROM {E} e
           JOIN (SELECT event_id, count(*) AS mentions FROM {R} GROUP BY 1) m ON e.event_id = m.event_id)
{" UNION ALL ".join(parts)}
"""


COVERAGE_DRIVERS_SQL = _drivers_sql()
