"""Robust outlier flags: the modified z-score on the median absolute deviation.

score = 0.6745 * |x - median| / MAD, per series.  A series with MAD 0 flags
nothing, so a constant series never flags.  Rows are flagged, never removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import config as C


def _score(value: Column, median: Column, mad: Column, consistency: float) -> Column:
    return F.when(mad > 0, F.lit(consistency) * F.abs(value - median) / mad)


def mad_scores(
    df: DataFrame, value: str, keys: Sequence[str], consistency: float = C.MAD_CONSISTENCY
) -> DataFrame:
    """Add series_median, mad and score (NULL when MAD is 0) to every row.

    Exact medians over a window on the series key.  After deduplication a
    series has at most one row per date, so a window partition is bounded by
    the calendar span whatever the data volume; very long series use
    :func:`approx_mad_scores` instead.
    """
    series = Window.partitionBy(*keys)
    with_median = df.withColumn("series_median", F.median(value).over(series))
    with_mad = with_median.withColumn(
        "mad", F.median(F.abs(F.col(value) - F.col("series_median"))).over(series)
    )
    return with_mad.withColumn(
        "score", _score(F.col(value), F.col("series_median"), F.col("mad"), consistency)
    )


def mad_outliers(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    threshold: float = C.OUTLIER_THRESHOLD,
    flag: str = "is_statistical_outlier",
) -> DataFrame:
    """Every input row with a boolean ``flag``: score above ``threshold``."""
    scored = mad_scores(df, value, keys)
    return scored.withColumn(flag, F.coalesce(F.col("score") > F.lit(threshold), F.lit(False))).drop(
        "series_median", "mad", "score"
    )


def approx_mad_scores(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    consistency: float = C.MAD_CONSISTENCY,
    accuracy: int = 10_000,
) -> DataFrame:
    """As :func:`mad_scores`, with medians from mergeable sketches, for series of any length.

    The reported median is an input value and the reported MAD one of the
    deviations from it, each within ``1 / accuracy`` of the middle rank;
    ``score`` uses them.  Of two middle deviations the lower is reported unless it is 0.  An even number of values has two middle ones, and
    the exact median is their mean: ``middle_score`` uses such means, so that
    it decides like the exact score on short series too.
    """
    keys = list(keys)

    def middles(column: str, name: str) -> list[Column]:
        """The lower and the upper middle value; the sketch of the negated values gives the upper one."""
        lower = F.percentile_approx(F.col(column), 0.5, accuracy)
        upper = -F.percentile_approx(-F.col(column), 0.5, accuracy)
        return [lower.alias(name), ((lower + upper) / 2).alias(f"_middle_{name}")]

    medians = df.groupBy(*keys).agg(*middles(value, "series_median"))
    deviations = df.join(medians, keys, "left").withColumns(
        {
            "_deviation": F.abs(F.col(value) - F.col("series_median")),
            "_middle_deviation": F.abs(F.col(value) - F.col("_middle_series_median")),
        }
    )
    lower = F.percentile_approx(F.col("_deviation"), 0.5, accuracy)
    upper = -F.percentile_approx(-F.col("_deviation"), 0.5, accuracy)
    reported = F.when(lower == 0, upper).otherwise(lower).alias("mad")
    _, middle = middles("_middle_deviation", "mad")
    scored = deviations.join(deviations.groupBy(*keys).agg(reported, middle), keys, "left")
    return scored.withColumns(
        {
            "score": _score(F.col(value), F.col("series_median"), F.col("mad"), consistency),
            "middle_score": _score(F.col(value), F.col("_middle_series_median"), F.col("_middle_mad"), consistency),
        }
    ).drop("_deviation", "_middle_deviation", "_middle_series_median", "_middle_mad")
