"""Presets: source contracts, label vocabulary, Unknown members and thresholds.

Every operator takes these as parameters; the values here are the defaults
of the hospital-capacity feeds this job was first written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SourceContract:
    """What a landed source must provide before it is staged."""

    source_name: str
    table_name: str
    columns: tuple[str, ...]
    min_rows: int


ACTIVITY = SourceContract(
    "hospital_activity", "activity_raw", ("entity", "iso_code", "date", "indicator", "value"), 500
)
COUNTRIES = SourceContract(
    "country_codes",
    "country_codes",
    ("name", "alpha_2", "alpha_3", "country_code", "region", "sub_region", "intermediate_region"),
    200,
)
POPULATION = SourceContract(
    "population", "population_raw", ("country_name", "country_code", "year", "value"), 15000
)
OVERRIDES = SourceContract(
    "location_overrides",
    "location_overrides",
    (
        "source_code",
        "location_name",
        "location_type",
        "parent_iso_alpha_3",
        "region",
        "sub_region",
        "has_population_data",
    ),
    0,
)
SOURCE_CONTRACTS = (ACTIVITY, COUNTRIES, POPULATION, OVERRIDES)

# The landed tables of a data set folder, in the order they are reported.
LANDED_TABLES = (
    "activity_raw",
    "country_codes",
    "population_raw",
    "location_overrides",
    "manifest_lines",
    "quality_log",
)

# Label vocabulary.  Matching is on the lower-cased label, first rule wins.
RATE_UNIT_PHRASE = "per million"
RATE_UNIT = "Per million"
COUNT_UNIT = "Count"
FREQUENCY_PREFIXES = (("daily", "Daily"), ("weekly", "Weekly"))
CARE_SETTING_WORDS = (("icu", "Intensive care"), ("hospital", "All hospital"))
METRIC_WORDS = (("occupancy", "Occupancy"), ("admissions", "New admissions"))
STOCK = "Stock (point-in-time)"
FLOW = "Flow (period total)"
# Metrics that add up over time (flows); every other metric is a stock.
ADDITIVE_METRICS = ("New admissions",)

# Outlier rule: modified z-score 0.6745 * |x - median| / MAD above a threshold.
MAD_CONSISTENCY = 0.6745
OUTLIER_THRESHOLD = 10.0

# Labels given to blank classifications.
UNCLASSIFIED_REGION = "Unclassified"
NO_INTERMEDIATE_REGION = "Not applicable"
COUNTRY_TYPE = "Country"
COUNTRY_SOURCE = "ISO 3166-1"
OVERRIDE_SOURCE = "config/location_overrides.csv"

UNKNOWN_KEY = -1


@dataclass(frozen=True)
class CoverageRules:
    """Completeness grades: Weekly is Complete at 12%+, Daily at 95%+, Partial at 70%+."""

    weekly_complete: float = 12.0
    daily_complete: float = 95.0
    daily_partial: float = 70.0


@dataclass(frozen=True)
class AgreementRules:
    """Denominator agreement by absolute median variance (percent)."""

    aligned: float = 2.0
    vintage: float = 10.0
    tolerance: float = 5.0


@dataclass(frozen=True)
class ReportDefaults:
    indicator: str = "daily_intensive_care_occupancy"
    top_k: int = 14
    findings: int = 6
    occupancy_indicators: tuple[str, ...] = (
        "daily_intensive_care_occupancy",
        "daily_all_hospital_occupancy",
    )
    variance_edges: tuple[float, ...] = (1.0, 5.0, 10.0)


@dataclass(frozen=True)
class SuiteSettings:
    """Parameters of the declared quality suite that depend on the data."""

    earliest_date: str = "2020-01-01"
    high_water_mark: str = "2024-08-12"
    fact_min_rows: int = 100_000
    fact_max_rows: int = 5_000_000
    min_locations: int = 200
    tolerance_pct: float = 5.0
    tolerance_share: float = 95.0
    exempt_mismatches: tuple[str, ...] = ()
    freshness_days: int = 7
    accepted_semantics: tuple[str, ...] = (STOCK, FLOW, "Unknown")
    accepted_care_settings: tuple[str, ...] = ("Intensive care", "All hospital", "Unknown")
    accepted_location_types: tuple[str, ...] = ("Country", "Sub-national", "Unknown")
    accepted_grades: tuple[str, ...] = ("Complete", "Partial", "Sparse")
    full_volume: bool = True
    extra: dict = field(default_factory=dict)
