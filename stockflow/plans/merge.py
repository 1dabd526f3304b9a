"""Incremental loading of the activity fact.

Newly landed activity goes to the bucketed staged table
(:class:`~stockflow.streaming.store.StagedActivityStore`).  The fact has the same buckets, and only those in
which a value is new or different are computed again and replaced.  All state is in the two tables, so
any process can go on from there.

Every fact row also stores a digest of the keys and populations it was built with.  When a new location list,
population table or indicator changes these, the buckets that have another digest are replaced as well, so the
merged fact always equals a full rebuild, build time aside.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import dimensions, facts
from stockflow.plans import staging
from stockflow.session import materialize
from stockflow.sources.partitions import current_partitions, replace_partitions
from stockflow.sources.tables import read_landed
from stockflow.streaming.store import BUCKET, StagedActivityStore


class Lookups(NamedTuple):
    """What fact rows take from other tables.  Their size follows the reference feeds, not the activity."""

    locations: DataFrame
    indicators: DataFrame
    population: DataFrame

    def digest(self) -> int:
        """Differs when a key or a population does."""
        tables = (
            self.locations.select("location_key", "source_location_code"),
            self.indicators.select("indicator_key", "indicator_code"),
            self.population.select("location_key", "calendar_year", "population"),
        )
        hashed = [t.select(F.xxhash64(F.lit(k), *t.columns).cast("decimal(38,0)").alias("h")) for k, t in enumerate(tables)]
        return reduce(DataFrame.union, hashed).agg(F.xxhash64(F.sum("h"), F.count("h"))).first()[0]


class IncrementalFact:
    """The activity fact under ``root``, loaded in increments of landed activity rows."""

    def __init__(self, spark: SparkSession, landed_dir: str, root: str):
        self.spark = spark
        self.landed_dir = landed_dir
        self.root = root.rstrip("/")
        self.store = StagedActivityStore(spark, f"{self.root}/staged")

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact"

    def fact(self) -> DataFrame:
        """The fact as it stands."""
        rows = current_partitions(self.spark, self.fact_path, BUCKET)
        if rows is None:
            raise FileNotFoundError(f"no fact under {self.root}")
        return rows.where(F.col("date_key").isNotNull()).select(*facts.FACT_COLUMNS)

    def _other_buckets(self, digest: int) -> list[int]:
        """Stored buckets of the fact that were built with other keys or populations."""
        stored = current_partitions(self.spark, self.fact_path, BUCKET)
        if stored is None:
            return []
        return [r[0] for r in stored.where(F.col("lookups") != digest).select(BUCKET).distinct().collect()]

    def merge(self, landed_activity: DataFrame) -> DataFrame:
        """Merge landed rows (activity_raw layout) and return the fact as it now stands.

        The fact is replaced before the staged table, so a merge that was stopped in between is done
        again by the next one.  Merging the same rows again changes nothing.
        """
        upsert = self.store.prepare(landed_activity)
        if upsert is None:
            return self.fact()
        staged = self.store.read_with(upsert)
        lookups = self._lookups(staging.valid_activity(staged))
        digest = lookups.digest()
        buckets = sorted({*upsert.changed, *self._other_buckets(digest)})
        if buckets:
            rows = self._fact_rows(lookups, staged.where(F.col(BUCKET).isin(buckets)), upsert.n_buckets)
            # A bucket that lost all its observations is replaced by this row alone.
            marks = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
            rows = rows.unionByName(marks, allowMissingColumns=True).withColumn("lookups", F.lit(digest))
            replace_partitions(rows, self.fact_path, BUCKET)
        self.store.commit(upsert)
        return self.fact()

    def _lookups(self, activity: DataFrame) -> Lookups:
        def landed(name: str) -> DataFrame:
            return read_landed(self.spark, self.landed_dir, name)

        geography = staging.stage_geography(landed("country_codes"))
        listed = staging.conform_locations(geography, staging.stage_overrides(landed("location_overrides")))
        # Keys follow the location list alone, so the activity need not be searched for codes that report.
        locations = dimensions.dim_location(listed, activity.limit(0))
        population = staging.valid_population(staging.stage_population(landed("population_raw"), geography))
        return Lookups(
            locations,
            materialize(dimensions.dim_indicator(activity), "indicators"),
            materialize(facts.population_fact(population, locations), "population"),
        )

    @staticmethod
    def _fact_rows(lookups: Lookups, staged: DataFrame, n_buckets: int) -> DataFrame:
        activity = staging.valid_activity(staged)
        rows = facts.activity_fact(
            facts.pivot_units(activity),
            dimensions.dim_date(activity),
            lookups.locations,
            lookups.indicators,
            lookups.population,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            keep=("source_location_code", "base_indicator_code"),
        )
        return rows.withColumn(BUCKET, StagedActivityStore.bucket_of(n_buckets))
