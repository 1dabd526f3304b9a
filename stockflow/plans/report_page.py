"""The static report page: headline figures, focus series, peak ranking, bands and findings.

Every section comes from a report query whose size is bounded by
construction (one row of headlines, a top-k ranking, four bands, at most n
findings, one location's months), so only those few rows reach the driver
to be rendered as HTML.  The page is written as one text file through
Spark, so it lands on the same shared storage as the tables.
"""

from __future__ import annotations

import html

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.operators import reports
from stockflow.plans.warehouse import Warehouse

FIGURE_COLUMNS = ("section", "position", "label", "value")


def _figures(section: str, df: DataFrame, position, label, value) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        position.cast("int").alias("position"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def snapshot_figures(w: Warehouse, focus: str | None = None, defaults: C.ReportDefaults = C.ReportDefaults()) -> DataFrame:
    """The figures behind the page, one row per plotted or tabulated value."""
    focus = focus if focus is not None else reports.busiest_location(w.activity_fact, w.dim_location)
    head = reports.headline_stats(w.activity_fact)

    def item(p: int, label, value):
        return F.struct(F.lit(p).alias("p"), label.alias("l"), value.cast("double").alias("v"))

    headline = head.select(
        F.explode(
            F.array(
                item(1, F.lit("fact rows"), F.col("fact_rows")),
                item(2, F.lit("locations"), F.col("locations")),
                item(3, F.lit("indicators"), F.col("indicators")),
                item(4, F.concat(F.lit("first date "), F.col("first_date").cast("string")), F.lit(None)),
                item(5, F.concat(F.lit("last date "), F.col("last_date").cast("string")), F.lit(None)),
            )
        ).alias("h")
    )
    series = reports.focus_monthly_series(w.monthly_mart, w.dim_location, focus, defaults.occupancy_indicators)
    peaks = reports.top_peaks_with_focus(w.peak_mart, defaults.indicator, focus, defaults.top_k)
    bands = reports.variance_bands(w.activity_fact, defaults.variance_edges)
    findings = reports.denominator_findings(w.reconciliation_mart, defaults.findings)
    # One location's months per indicator: bounded by the calendar span.
    months = F.row_number().over(Window.partitionBy("indicator_code").orderBy("year_month"))
    parts = [
        _figures("headline", headline, F.col("h.p"), F.col("h.l"), F.col("h.v")),
        _figures(
            "focus_series",
            series,
            months,
            F.concat_ws(" ", "indicator_code", "year_month", F.when(F.col("is_peak_month"), F.lit("(peak)"))),
            F.col("monthly_per_100k"),
        ),
        _figures(
            "peak_ranking",
            peaks,
            F.col("rank"),
            F.concat_ws(" ", "location_name", F.concat(F.lit("("), F.col("source_location_code"), F.lit(")"))),
            F.col("peak_per_100k"),
        ),
        _figures("variance_bands", bands, F.col("band_order"), F.col("band"), F.col("pct_of_rows")),
        _figures(
            "denominator_findings",
            findings,
            F.col("position"),
            F.concat_ws(" - ", "location_name", "denominator_agreement"),
            F.col("median_variance_pct"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_TITLES = {
    "headline": "Headline figures",
    "focus_series": "Focus location: monthly occupancy per 100k",
    "peak_ranking": "Peak published rate per 100k",
    "variance_bands": "Published against derived rates: share of rows by gap",
    "denominator_findings": "Largest denominator disagreements (median variance, %)",
}


def render_page(figures: list[dict]) -> str:
    """HTML with one table per section and a bar for each positive value."""
    parts = ["<!doctype html><meta charset='utf-8'><title>Activity report</title>",
             "<style>body{font-family:sans-serif;margin:2em}td{padding:2px 8px}"
             ".bar{background:#4a7bb7;height:10px}</style>"]
    for section, title in _TITLES.items():
        rows = sorted((f for f in figures if f["section"] == section), key=lambda f: (f["position"] or 0, f["label"] or ""))
        top = max([abs(f["value"]) for f in rows if f["value"] is not None] or [1.0]) or 1.0
        parts.append(f"<h2>{html.escape(title)}</h2><table>")
        for f in rows:
            v = f["value"]
            shown = "" if v is None else f"{v:,.2f}"
            plotted = v is not None and section != "headline"
            bar = f"<div class='bar' style='width:{200 * abs(v) / top:.0f}px'></div>" if plotted else ""
            parts.append(f"<tr><td>{html.escape(f['label'] or '')}</td><td>{shown}</td><td>{bar}</td></tr>")
        parts.append("</table>")
    return "\n".join(parts)


def publish_snapshot(spark: SparkSession, w: Warehouse, target: str, focus: str | None = None) -> DataFrame:
    """Write the page under ``target`` (one HTML text file) and return its figures."""
    figures = snapshot_figures(w, focus).persist()
    page = render_page([r.asDict() for r in figures.collect()])
    spark.createDataFrame([(page,)], "value string").coalesce(1).write.mode("overwrite").text(target)
    return figures
