"""Decomposition of free-text measure labels into indicator attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.functions.text import normalize_heading, trimmed

LABEL_ATTRIBUTES = (
    "indicator_code",
    "base_indicator_code",
    "reporting_frequency",
    "care_setting",
    "metric_type",
    "unit",
    "measure_semantics",
)


class UnknownLabelError(ValueError):
    """A label lies outside the vocabulary."""


def _first_match(text: Column, rules, test) -> Column:
    out = None
    for word, value in rules:
        cond = test(text, word)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def _code(column: str, rules) -> Column:
    """The snake-case code of a column that holds one of the rules' values."""
    return _first_match(F.col(column), [(v, normalize_heading(v)) for _, v in rules], lambda c, v: c == v)


def with_label_attributes(df: DataFrame, label: str = "source_indicator_label") -> DataFrame:
    """Add the seven label attributes (NULL where unmatched), computed row by row in the JVM.

    Built in three projections so that each intermediate term is evaluated
    once per row rather than inlined into every attribute.
    """
    low = F.lower(F.col(label))
    step1 = df.withColumns(
        {
            "unit": F.when(low.contains(C.RATE_UNIT_PHRASE), F.lit(C.RATE_UNIT)).otherwise(F.lit(C.COUNT_UNIT)),
            "_rest": trimmed(F.replace(low, F.lit(C.RATE_UNIT_PHRASE), F.lit(""))),
        }
    )
    rest = F.col("_rest")
    step2 = step1.withColumns(
        {
            "reporting_frequency": _first_match(rest, C.FREQUENCY_PREFIXES, lambda t, w: t.startswith(w)),
            "care_setting": _first_match(rest, C.CARE_SETTING_WORDS, lambda t, w: t.contains(w)),
            "metric_type": _first_match(rest, C.METRIC_WORDS, lambda t, w: t.contains(w)),
        }
    )
    metric = F.col("metric_type")
    complete = F.col("reporting_frequency").isNotNull() & F.col("care_setting").isNotNull() & metric.isNotNull()
    step3 = step2.withColumns(
        {
            "measure_semantics": F.when(metric.isin(*C.ADDITIVE_METRICS), F.lit(C.FLOW)).when(
                metric.isNotNull(), F.lit(C.STOCK)
            ),
            "base_indicator_code": F.when(
                complete,
                F.concat_ws(
                    "_",
                    _code("reporting_frequency", C.FREQUENCY_PREFIXES),
                    _code("care_setting", C.CARE_SETTING_WORDS),
                    _code("metric_type", C.METRIC_WORDS),
                ),
            ),
        }
    )
    base = F.col("base_indicator_code")
    code = F.when(F.col("unit") == F.lit(C.RATE_UNIT), F.concat(base, F.lit("_per_million"))).otherwise(base)
    return step3.withColumn("indicator_code", code).drop("_rest")


def decompose_labels(df: DataFrame, label: str = "source_indicator_label") -> DataFrame:
    """One row per distinct label with its attributes."""
    return with_label_attributes(df.select(label).distinct(), label).select(label, *LABEL_ATTRIBUTES)


def unknown_labels(df: DataFrame, label: str = "source_indicator_label") -> DataFrame:
    """Distinct labels missing a frequency, care setting or metric.

    Rows that already have their attributes are not decomposed again.
    """
    if "base_indicator_code" in df.columns:
        return df.where(F.col("base_indicator_code").isNull()).select(label).distinct()
    return decompose_labels(df, label).where(F.col("base_indicator_code").isNull()).select(label)


def require_known_labels(df: DataFrame, label: str = "source_indicator_label") -> None:
    """Fail, naming every one of them, when labels lie outside the vocabulary.

    Validation is an explicit action on the distinct unmatched labels, so it
    cannot be pruned away by the optimizer.
    """
    bad = [r[0] for r in unknown_labels(df, label).collect()]
    if bad:
        raise UnknownLabelError(f"labels outside the vocabulary: {sorted(bad, key=str)}")
