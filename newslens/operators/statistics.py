"""Distributions, outliers and correlations, computed on Spark.

Moments, correlations and fits are distributed aggregates (partial per task,
merged once). Statistics over country rows use windows over those few
aggregated rows. Statistics over per-event rows read their global moments
through one scalar subquery instead of a window, so no step gathers the
events into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.stats import t_p_value
from newslens.operators.coverage import (
    COUNTRY_ATTENTION_SQL,
    E,
    EVENT_COVERAGE_SQL,
    MENTIONS_PER_EVENT_SQL,
    country_attention,
    event_coverage,
    mentions_per_event,
)
from newslens.operators.geography import EVENTS_BY_COUNTRY_SQL, events_by_country

MEASURES = ("goldstein", "quad_class", "mentions")
# Probabilities of the monitoring quantiles, and the default coverage sample size.
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
SAMPLE_ROWS = 5000


def measure_values(events: DataFrame, relevant: DataFrame, measure: str = "goldstein") -> DataFrame:
    """``(value)`` rows of one numeric measure, as doubles, NULLs removed."""
    if measure == "goldstein":
        values = events.select(F.col("goldstein").cast("double").alias("value"))
    elif measure == "quad_class":
        values = events.select(F.col("quad_class").cast("double").alias("value"))
    elif measure == "mentions":
        per_event = mentions_per_event(relevant).where(F.col("event_id").isNotNull())
        values = per_event.select(F.col("mentions").cast("double").alias("value"))
    else:
        raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURES}")
    return values.where(F.col("value").isNotNull())


def describe_column(events: DataFrame, relevant: DataFrame, measure: str = "goldstein") -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of one measure."""
    v = F.col("value")
    return measure_values(events, relevant, measure).agg(
        F.lit(measure).alias("measure"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def country_measures(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """``(measure, country, value)``: activity and coverage rows per country."""
    activity = events_by_country(events).select(
        F.lit("activity").alias("measure"), "country", F.col("human_activity").alias("value")
    )
    coverage = country_attention(events, relevant).select(
        F.lit("coverage").alias("measure"), "country", F.col("coverage").alias("value")
    )
    return activity.unionByName(coverage)


def _quartiles(values: DataFrame) -> DataFrame:
    q = F.percentile(F.col("value").cast("double"), [0.25, 0.5, 0.75])
    return values.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").cast("double").alias("min"),
        q.alias("_q"),
        F.max("value").cast("double").alias("max"),
    ).select(
        "measure", "n", "mean", "stddev", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max",
    )


def quartile_summary(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Five-number summary plus mean and deviation of country activity and coverage.

    Quartiles interpolate linearly between order statistics (exact
    percentiles over the country rows).
    """
    return _quartiles(country_measures(events, relevant))


def box_summary(events: DataFrame, relevant: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``whisker`` × IQR and the count of points beyond them.

    The quartiles are window aggregates over each measure's country rows, so
    the rows are computed once and never joined back to their own summary.
    """
    values = country_measures(events, relevant).select("measure", F.col("value").cast("double").alias("v"))
    q = F.percentile("v", [0.25, 0.5, 0.75]).over(Window.partitionBy("measure"))
    with_q = values.select("measure", "v", q.alias("_q")).select(
        "measure", "v", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - whisker * iqr
    high_fence = F.col("q3") + whisker * iqr
    v = F.col("v")
    return with_q.groupBy("measure", "q1", "median", "q3").agg(
        F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
        F.count_if((v < low_fence) | (v > high_fence)).alias("outliers"),
    )


def sigma_outliers(events: DataFrame, relevant: DataFrame, k: float = 3.0) -> DataFrame:
    """Country rows lying more than ``k`` sample deviations from their measure's mean."""
    values = country_measures(events, relevant)
    w = Window.partitionBy("measure")
    mean = F.avg("value").over(w)
    sd = F.stddev_samp("value").over(w)
    flagged = values.select("measure", "country", "value", mean.alias("_mean"), sd.alias("_sd"))
    keep = (F.col("_sd") > 0) & (F.abs(F.col("value") - F.col("_mean")) > k * F.col("_sd"))
    return flagged.where(keep).select("measure", "country", "value")


def coverage_histogram(relevant: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Equal-width histogram of mentions per event with as many bins as the largest count.

    The bounds come from one scalar subquery. Bin numbers use exact integer
    arithmetic. Bins are generated in chunks of ``chunk`` spread over tasks,
    so a very large count does not generate every bin in one task; empty
    bins are kept with 0.
    """
    values = mentions_per_event(relevant).where(F.col("event_id").isNotNull()).select(
        F.col("mentions").alias("v")
    )
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = bounds.select(
        "lo", "hi", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.greatest("hi", F.lit(1))).alias("b")
    )
    values = values.withColumn("_m", bounds.select(F.struct("lo", "hi", "b")).scalar())
    lo, hi, b = F.col("_m.lo"), F.col("_m.hi"), F.col("_m.b")
    # floor(N / D) in exact integer arithmetic: N - pmod(N, D) is a multiple of D.
    n = (F.col("v") - lo) * b
    d = hi - lo
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.round((n - F.pmod(n, d)) / d).cast("long") + 1, b))
    counts = values.select(bin_of.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("events"))
    chunks = bounds.where(F.col("hi").isNotNull()).select(
        "lo", "hi", "b", F.explode(F.sequence(F.lit(1), F.col("b").cast("int"), F.lit(chunk))).alias("first")
    ).repartition("first")
    bins = chunks.select(
        "lo", "hi", "b",
        F.explode(F.sequence(F.col("first"), F.least(F.col("first") + chunk - 1, F.col("b")).cast("int"))).alias("bin"),
    )
    width = (F.col("hi") - F.col("lo")).cast("double") / F.col("b")
    start = F.col("lo") + (F.col("bin") - 1) * width
    end = F.when(F.col("bin") == F.col("b"), F.col("hi").cast("double")).otherwise(F.col("lo") + F.col("bin") * width)
    return bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        start.cast("double").alias("bin_start"),
        end.cast("double").alias("bin_end"),
        F.coalesce("events", F.lit(0)).alias("events"),
    )


def _moments(df: DataFrame, *cols: str) -> Column:
    """One scalar subquery holding the mean and sample deviation of each column."""
    fields = []
    for c in cols:
        x = F.col(c).cast("double")
        fields += [F.avg(x).alias(f"{c}_mean"), F.stddev_samp(x).alias(f"{c}_sd")]
    return df.select(F.struct(*fields).alias("m")).scalar()


def z_scores(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per-event coverage and stability score as z-scores."""
    cov = event_coverage(events, relevant)
    cov = cov.withColumn("_m", _moments(cov, "mentions", "goldstein"))

    def z(c: str) -> Column:
        sd = F.col(f"_m.{c}_sd")
        return F.when(sd > 0, (F.col(c).cast("double") - F.col(f"_m.{c}_mean")) / sd)

    return cov.select("event_id", z("mentions").alias("mentions_z"), z("goldstein").alias("goldstein_z"))


def _pairs(events: DataFrame, relevant: DataFrame) -> DataFrame:
    return event_coverage(events, relevant).where(F.col("goldstein").isNotNull()).select(
        F.col("mentions").cast("double").alias("x"), F.col("goldstein").cast("double").alias("y")
    )


def _correlation(pairs: DataFrame, name: str) -> DataFrame:
    """n, coefficient, t statistic and two-sided p-value of (x, y) pairs that each stand for ``weight`` equal ones.

    A perfect correlation has an infinite t and a p-value of 0.
    """
    n = F.sum("weight")
    whole = Window.partitionBy()
    means = pairs.select("*", *(
        (F.sum(F.col(c) * F.col("weight")).over(whole) / F.sum("weight").over(whole)).alias(f"_mean_{c}") for c in ("x", "y")
    ))
    dx, dy, w = F.col("x") - F.col("_mean_x"), F.col("y") - F.col("_mean_y"), F.col("weight")
    stats = means.agg(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        F.sum(w * dx * dy).alias("_xy"), F.sum(w * dx * dx).alias("_xx"), F.sum(w * dy * dy).alias("_yy"),
    )
    r = F.when(
        (F.col("n") >= 3) & (F.col("_xx") > 0) & (F.col("_yy") > 0),
        F.greatest(F.least(F.col("_xy") / F.sqrt(F.col("_xx") * F.col("_yy")), F.lit(1.0)), F.lit(-1.0)),
    )
    with_r = stats.select("n", r.alias(name))
    rest = 1 - F.col(name) * F.col(name)
    t = F.when(rest < 1e-15, F.signum(name) * F.lit(float("inf"))).otherwise(F.col(name) * F.sqrt(F.try_divide(F.col("n") - 2, rest)))
    with_t = with_r.select("n", name, t.alias("t"))
    return with_t.select("n", name, "t", t_p_value(F.col("t"), F.col("n") - 2).alias("p_value"))


def _counted_pairs(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Each distinct pair of an event's coverage and score once, with how many events have it: few rows at any size."""
    return _pairs(events, relevant).groupBy("x", "y").agg(F.count(F.lit(1)).alias("weight"))


def pearson(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Pearson correlation of an event's coverage with its score, with its p-value."""
    return _correlation(_counted_pairs(events, relevant), "r")


def _mid_rank(col: str) -> Column:
    """Average rank of a value among all events (ties share the mean of their ranks), over counted pairs."""
    upto = F.sum("weight").over(Window.orderBy(col).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return upto - (F.sum("weight").over(Window.partitionBy(col)) - 1) / 2.0


def spearman(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Spearman rank correlation of coverage with score, ties averaged, with its p-value."""
    pairs = _counted_pairs(events, relevant)
    return _correlation(pairs.select(_mid_rank("x").alias("x"), _mid_rank("y").alias("y"), "weight"), "rho")


def coverage_trend_fit(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Least-squares line predicting mentions from the score, with R²."""
    pairs = _pairs(events, relevant).select(F.col("y").alias("score"), F.col("x").alias("mentions"))
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("_mean_score"),
        F.avg("mentions").alias("_mean_mentions"),
        F.covar_samp("score", "mentions").alias("_cov"),
        F.var_samp("score").alias("_var_score"),
        F.var_samp("mentions").alias("_var_mentions"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("_var_score") > 0), F.col("_cov") / F.col("_var_score"))
    intercept = F.col("_mean_mentions") - slope * F.col("_mean_score")
    r2 = F.when(
        slope.isNotNull() & (F.col("_var_mentions") > 0),
        F.col("_cov") * F.col("_cov") / (F.col("_var_score") * F.col("_var_mentions")),
    )
    return stats.select("n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def coverage_sample(events: DataFrame, relevant: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """A repeatable sample of ``n`` per-event coverage rows, ordered by a hash of the id."""
    cov = event_coverage(events, relevant)
    return cov.orderBy(F.md5(F.col("event_id").cast("string")), "event_id").limit(n)


def approx_coverage_quantiles(
    relevant: DataFrame, probabilities: tuple[float, ...] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of mentions per event (relative rank error 1/accuracy)."""
    values = mentions_per_event(relevant).where(F.col("event_id").isNotNull())
    q = values.agg(F.percentile_approx("mentions", list(probabilities), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(F.arrays_zip(ps.alias("p"), F.col("q").alias("value")).alias("z")).select(
        F.explode("z").alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").cast("long").alias("value"))


# DuckDB SQL stating the results.
_COUNTRY_MEASURES = f"""
(SELECT 'activity' AS measure, country, human_activity AS value FROM ({EVENTS_BY_COUNTRY_SQL})
 UNION ALL SELECT 'coverage', country, coverage FROM ({COUNTRY_ATTENTION_SQL}))
"""

DESCRIBE_GOLDSTEIN_SQL = f"""
SELECT 'goldstein' AS measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM (SELECT CAST(goldstein AS DOUBLE) AS v FROM {E}) WHERE v IS NOT NULL
"""

QUARTILE_SUMMARY_SQL = f"""
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       CAST(min(value) AS DOUBLE) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, CAST(max(value) AS DOUBLE) AS max
FROM {_COUNTRY_MEASURES} GROUP BY measure
"""

BOX_SUMMARY_SQL = f"""
WITH v AS {_COUNTRY_MEASURES},
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY measure)
SELECT q.measure, q.q1, q.median, q.q3,
       CAST(min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q ON v.measure = q.measure GROUP BY q.measure, q.q1, q.median, q.q3
"""

SIGMA_OUTLIERS_SQL = f"""
SELECT measure, country, value FROM (
  SELECT *, avg(value) OVER (PARTITION BY measure) AS m, stddev_samp(value) OVER (PARTITION BY measure) AS s
  FROM {_COUNTRY_MEASURES})
WHERE s > 0 AND abs(value - m) > 3 * s
"""

COVERAGE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT mentions AS v FROM ({MENTIONS_PER_EVENT_SQL}) WHERE event_id IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE greatest(max(v), 1) END AS b FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least((v.v - b.lo) * b.b // (b.hi - b.lo) + 1, b.b) END AS bin,
             count(*) AS events FROM v, b GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin, b.lo, b.hi, b.b FROM b, range(1, b.b + 1) t(i))
SELECT bins.bin, bins.lo + (bins.bin - 1) * (bins.hi - bins.lo) / bins.b AS bin_start,
       CASE WHEN bins.bin = bins.b THEN CAST(bins.hi AS DOUBLE) ELSE bins.lo + bins.bin * (bins.hi - bins.lo) / bins.b END AS bin_end,
       coalesce(c.events, 0) AS events
FROM bins LEFT JOIN c ON c.bin = bins.bin
"""

Z_SCORES_SQL = f"""
WITH c AS ({EVENT_COVERAGE_SQL}),
m AS (SELECT avg(mentions) AS mm, stddev_samp(mentions) AS ms, avg(CAST(goldstein AS DOUBLE)) AS gm,
             stddev_samp(CAST(goldstein AS DOUBLE)) AS gs FROM c)
SELECT c.event_id, CASE WHEN ms > 0 THEN (mentions - mm) / ms END AS mentions_z,
       CASE WHEN gs > 0 THEN (CAST(goldstein AS DOUBLE) - gm) / gs END AS goldstein_z
FROM c, m
"""

PEARSON_SQL = f"""
SELECT n, r, r * sqrt((n - 2) / (1 - r * r)) AS t FROM (
  SELECT count(*) AS n, CASE WHEN count(*) >= 3 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
                              THEN corr(x, y) END AS r
  FROM (SELECT CAST(mentions AS DOUBLE) AS x, CAST(goldstein AS DOUBLE) AS y
        FROM ({EVENT_COVERAGE_SQL}) WHERE goldstein IS NOT NULL))
"""

SPEARMAN_SQL = f"""
WITH p AS (SELECT CAST(mentions AS DOUBLE) AS x, CAST(goldstein AS DOUBLE) AS y
           FROM ({EVENT_COVERAGE_SQL}) WHERE goldstein IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM p)
SELECT n, rho, rho * sqrt((n - 2) / (1 - rho * rho)) AS t FROM (
  SELECT count(*) AS n, CASE WHEN count(*) >= 3 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
                              THEN corr(rx, ry) END AS rho FROM r)
"""

COVERAGE_TREND_FIT_SQL = f"""
SELECT n, avg_y - slope * avg_x AS intercept, slope, CASE WHEN var_y > 0 THEN cov * cov / (var_x * var_y) END AS r2
FROM (SELECT count(*) AS n, avg(x) AS avg_x, avg(y) AS avg_y, covar_samp(x, y) AS cov, var_samp(x) AS var_x,
             var_samp(y) AS var_y,
             CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope
      FROM (SELECT CAST(goldstein AS DOUBLE) AS x, CAST(mentions AS DOUBLE) AS y
            FROM ({EVENT_COVERAGE_SQL}) WHERE goldstein IS NOT NULL))
"""

COVERAGE_SAMPLE_SQL = f"""
SELECT event_id, mentions, goldstein FROM ({EVENT_COVERAGE_SQL})
ORDER BY md5(CAST(event_id AS VARCHAR)), event_id LIMIT 5000
"""
