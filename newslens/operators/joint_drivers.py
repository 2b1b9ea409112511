"""How far several features of an event explain its coverage together, and what each adds to the others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.coverage import matched_counts

CATEGORIES = ["country", "root_code", "international"]
FEATURES = [*CATEGORIES, "goldstein"]
_SHARES = "feature string, n long, alone double, added double, together double"


def _explained(cells: pd.DataFrame, features: list[str]) -> float:
    """Share of the variance of ``y`` that a least-squares fit on ``features`` explains.

    ``cells`` has the size, means and moments of events that agree in every
    category. Within a cell only the score can explain anything, so the fit on the
    categories needs the cells' means alone. The score then adds what its part that the
    categories don't explain has in common with ``y``.
    """
    weight = np.sqrt(cells["size"].to_numpy(float))
    terms = [pd.get_dummies(cells[c], dummy_na=True).to_numpy(float) for c in CATEGORIES if c in features]
    terms = np.concatenate([np.ones((len(cells), 1)), *terms], axis=1) * weight[:, None]
    y, g = (cells[c].to_numpy(float) * weight for c in ("y", "g"))
    fitted, left = (terms @ np.linalg.lstsq(terms, v, rcond=None)[0] for v in (y, g))
    middle = (y * weight).sum() / cells["size"].sum()
    explained = ((fitted - middle * weight) ** 2).sum()
    if "goldstein" in features:
        left = g - left
        own = (left**2).sum() + cells["gg"].sum()
        if own > 1e-9 * (cells["gg"].sum() + (g**2).sum()):
            explained += ((left * y).sum() + cells["gy"].sum()) ** 2 / own
    return explained / (cells["yy"].sum() + ((y - middle * weight) ** 2).sum())


def _shares(cells: pd.DataFrame) -> pd.DataFrame:
    n, rows = int(cells["size"].sum()), []
    varies = cells["yy"].sum() > 0 or cells["y"].nunique() > 1
    together = _explained(cells, FEATURES) if varies else None
    for feature in FEATURES:
        alone, others = (_explained(cells, f) if varies else None for f in ([feature], [f for f in FEATURES if f != feature]))
        shares = (min(alone, together), max(0.0, together - others), together) if varies else (None,) * 3
        rows.append((feature, n, *(None if s is None else round(s, 9) for s in shares)))
    return pd.DataFrame(rows, columns=["feature", "n", "alone", "added", "together"])


def joint_coverage_drivers(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per feature, the variance of coverage that it explains alone, that it adds to the other three, and that all explain together.

    The features are an event's country, root code and stability score, and
    whether its two actors' countries differ, agree or aren't both known
    (``Actor1CountryCode`` and ``Actor2CountryCode``, which ``events`` must have). The
    score counts as one linear term, each value of the others, NULL too, as a term of
    its own. Always four rows; shares are NULL if there are no events or all
    have equal coverage.

    Spark reduces the events to one row per combination of categories. The fit
    needs only those, whose number is bounded by the feed's code lists.
    """
    both = F.when(F.col("Actor1CountryCode") == F.col("Actor2CountryCode"), "same").when(F.col("Actor1CountryCode") != F.col("Actor2CountryCode"), "differ")
    covered = events.where("goldstein IS NOT NULL").join(matched_counts(relevant), "event_id")
    covered = covered.select("country", "root_code", both.alias("international"), F.col("n").cast("double").alias("y"), F.col("goldstein").cast("double").alias("g"))
    size = F.count(F.lit(1))
    cells = covered.groupBy(*CATEGORIES).agg(
        size.alias("size"),
        F.avg("y").alias("y"),
        F.avg("g").alias("g"),
        (F.var_pop("y") * size).alias("yy"),
        (F.var_pop("g") * size).alias("gg"),
        (F.covar_pop("g", "y") * size).alias("gy"),
    )
    names = events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    found = cells.groupBy().applyInPandas(_shares, _SHARES)
    return names.join(found, "feature", "left").select("feature", F.coalesce("n", F.lit(0)).alias("n"), "alone", "added", "together")
