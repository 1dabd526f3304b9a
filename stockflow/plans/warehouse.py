"""The warehouse build: staged tables, dimensions, facts and marts over one landed folder.

A :class:`Warehouse` builds each model on first use and writes it as Parquet
under its work folder, so a model with several readers is computed once and
later steps read columnar files with pushdown and pruning.  Rebuilding into
a fresh work folder gives the same tables (build time aside).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.functions.text import clean_text
from stockflow.operators import dimensions, facts, marts
from stockflow.operators.cleaning import any_null, dedupe_activity
from stockflow.operators.headers import require_contract
from stockflow.plans import staging
from stockflow.session import scratch_path
from stockflow.sources.manifest import ingestion_runs
from stockflow.sources.files import changed_files
from stockflow.sources.tables import read_landed, table_path
from stockflow.sources.versions import current_table, replace_table

SOURCES = {c.table_name: c for c in (C.ACTIVITY, C.COUNTRIES, C.POPULATION, C.OVERRIDES)}

# Models of the warehouse, in dependency order, with the attribute holding each.
MODELS = (
    ("stg_hospital_activity", "valid_activity"),
    ("stg_location", "staged_locations"),
    ("stg_population", "valid_population"),
    ("dim_date", "dim_date"),
    ("dim_location", "dim_location"),
    ("dim_indicator", "dim_indicator"),
    ("fct_population_annual", "population_fact"),
    ("fct_hospital_activity", "activity_fact"),
    ("mart_monthly_activity", "monthly_mart"),
    ("mart_peak_pressure", "peak_mart"),
    ("mart_location_coverage", "coverage_mart"),
    ("mart_rate_reconciliation", "reconciliation_mart"),
    ("meta_ingestion_runs", "ingestion_runs"),
)


class Warehouse:
    """Lazily built, materialised models over the landed tables of ``landed_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        landed_dir: str,
        work_dir: str | None = None,
        built_at: dt.datetime | None = None,
        outlier_threshold: float = C.OUTLIER_THRESHOLD,
        staged_activity: DataFrame | None = None,
        staged_dir: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        """``tables`` gives landed tables that are not Parquet datasets of ``landed_dir``."""
        self.spark = spark
        self.landed_dir = landed_dir
        self.tables = dict(tables or {})
        self.work_dir = (work_dir or scratch_path(spark, "warehouse")).rstrip("/")
        self.built_at = built_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.outlier_threshold = outlier_threshold
        self.staged_dir = staged_dir.rstrip("/") if staged_dir else None
        self._written: dict[str, DataFrame] = {}
        if staged_activity is not None:
            # Staged elsewhere (for example incrementally); the models build on it as given.
            self.__dict__["staged_activity"] = staged_activity

    # -- storage -------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def _write(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        if name not in self._written:
            self._written[name] = replace_table(build(), self.path(name), partition_by, check)
        return self._written[name]

    def _stage(self, name: str, build: Callable[[], DataFrame], check=None) -> DataFrame:
        """A staged table: read from ``staged_dir`` when that is given, else built."""
        if self.staged_dir is not None:
            return current_table(self.spark, f"{self.staged_dir}/{name}")
        return self._write(name, build, check=check)

    def stage(self) -> DataFrame:
        """Check every source contract, build all staged tables and return their audit counts."""
        for table, contract in SOURCES.items():
            require_contract(self.landed(table), contract)
        self.staged_tables()
        return self.staging_audit

    def staged_tables(self) -> list[DataFrame]:
        return [self.geography, self.overrides, self.population, self.staged_activity]

    def landed(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_landed(self.spark, self.landed_dir, name)

    # -- staging -------------------------------------------------------------------------
    @cached_property
    def typed_activity(self) -> DataFrame:
        return staging.typed_activity(self.landed("activity_raw"))

    @cached_property
    def staged_arrivals(self) -> DataFrame:
        """Staged activity plus each row's arrival (``row_id``, ``landing_file``) and the arrivals of its key.

        Labels are validated on the written table (one column, distinct), so
        the landed feed is typed and deduplicated only once; an unknown label
        rejects the new table and leaves the earlier one in force.
        """
        def build():
            deduped = dedupe_activity(self.typed_activity)
            return staging.flag_activity(deduped, self.outlier_threshold, keep=staging.ARRIVAL_COLUMNS)

        return self._stage("staged_activity", build, staging.require_known_labels)

    @cached_property
    def deduped_activity(self) -> DataFrame:
        return self.staged_arrivals.select(
            "row_id", "location_name", "source_location_code", "event_date", "source_indicator_label", "metric_value"
        )

    @cached_property
    def staged_activity(self) -> DataFrame:
        return self.staged_arrivals.select(*staging.STAGED_ACTIVITY_COLUMNS)

    @cached_property
    def staging_audit(self) -> DataFrame:
        """Per source: rows in and out, and how many were dropped or flagged."""

        def build():
            countries = self.landed("country_codes")
            population = staging.typed_population(self.landed("population_raw"))
            required = [*staging.POPULATION_KEY, "population"]
            audits = [
                staging.staging_audit(
                    "hospital_activity", self.landed("activity_raw"), self.staged_arrivals, arrivals="arrivals"
                ),
                staging.staging_audit("country_codes", countries, self.geography, clean_text("alpha_3").isNotNull()),
                staging.staging_audit("population", population, self.population, ~any_null(required)),
                staging.staging_audit("location_overrides", self.overrides, self.overrides),
            ]
            return reduce(DataFrame.unionByName, audits).coalesce(1)

        return self._stage("staging_audit", build)

    @cached_property
    def geography(self) -> DataFrame:
        return self._stage("staged_geography", lambda: staging.stage_geography(self.landed("country_codes")))

    @cached_property
    def overrides(self) -> DataFrame:
        return self._stage("staged_overrides", lambda: staging.stage_overrides(self.landed("location_overrides")))

    @cached_property
    def population(self) -> DataFrame:
        def build():
            staged = staging.stage_population(self.landed("population_raw"), self.geography)
            return staging.sorted_by_key(staged, staging.POPULATION_KEY)

        return self._stage("staged_population", build)

    @property
    def valid_activity(self) -> DataFrame:
        return staging.valid_activity(self.staged_activity)

    @property
    def valid_population(self) -> DataFrame:
        return staging.valid_population(self.population)

    @property
    def staged_locations(self) -> DataFrame:
        return staging.conform_locations(self.geography, self.overrides)

    # -- star ----------------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._write("dim_date", lambda: dimensions.dim_date(self.valid_activity))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._write(
            "dim_location", lambda: dimensions.dim_location(self.staged_locations, self.valid_activity)
        )

    @cached_property
    def dim_indicator(self) -> DataFrame:
        return self._write("dim_indicator", lambda: dimensions.dim_indicator(self.valid_activity))

    @cached_property
    def population_fact(self) -> DataFrame:
        return self._write(
            "fct_population_annual", lambda: facts.population_fact(self.valid_population, self.dim_location)
        )

    @property
    def unit_pivot(self) -> DataFrame:
        return facts.pivot_units(self.valid_activity)

    @cached_property
    def activity_fact(self) -> DataFrame:
        def build():
            fact = facts.activity_fact(
                self.unit_pivot,
                self.dim_date,
                self.dim_location,
                self.dim_indicator,
                self.population_fact,
                self.built_at,
            )
            return fact.withColumn("event_year", F.year("event_date"))

        written = self._write("fct_hospital_activity", build, partition_by="event_year")
        return written.select(*facts.FACT_COLUMNS)

    # -- marts ---------------------------------------------------------------------------
    @cached_property
    def monthly_mart(self) -> DataFrame:
        return self._write(
            "mart_monthly_activity",
            lambda: marts.monthly_rollup(self.activity_fact, self.dim_date, self.dim_location, self.dim_indicator),
        )

    @cached_property
    def peak_mart(self) -> DataFrame:
        return self._write(
            "mart_peak_pressure",
            lambda: marts.peak_pressure(self.activity_fact, self.dim_location, self.dim_indicator),
        )

    @cached_property
    def coverage_mart(self) -> DataFrame:
        return self._write(
            "mart_location_coverage",
            lambda: marts.coverage_grades(self.activity_fact, self.dim_location, self.dim_indicator),
        )

    @cached_property
    def reconciliation_mart(self) -> DataFrame:
        return self._write(
            "mart_rate_reconciliation",
            lambda: marts.rate_reconciliation(self.activity_fact, self.dim_location, self.dim_indicator),
        )

    @cached_property
    def ingestion_runs(self) -> DataFrame:
        return self._write("meta_ingestion_runs", lambda: ingestion_runs(self.landed("manifest_lines")))

    def model(self, name: str) -> DataFrame:
        """A model by its warehouse table name (see :data:`MODELS`)."""
        return getattr(self, dict(MODELS)[name])

    def build_all(self) -> dict[str, DataFrame]:
        """Build every model in dependency order."""
        return {name: getattr(self, attr) for name, attr in MODELS}


_OPEN: dict[tuple[str, str], tuple[object, Warehouse]] = {}


def warehouse_for(spark: SparkSession, landed_dir: str) -> Warehouse:
    """The application's warehouse over ``landed_dir``, shared by the queries until a landed file changes."""
    key = (spark.sparkContext.applicationId, landed_dir.rstrip("/"))
    landed = [changed_files(spark, table_path(landed_dir, name)) for name in C.LANDED_TABLES]
    if key not in _OPEN or _OPEN[key][0] != landed:
        _OPEN[key] = landed, Warehouse(spark, landed_dir)
    return _OPEN[key][1]
