"""Sample sheet handling: tumor and normal roles, and tumor-normal pairs."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, when

from karyoflow.operators.sizing import collect_bounded, create_local_dataframe
from karyoflow.operators.tasks import repartition_for_compute

# The sample sheet is broadcast, at about 200 bytes per sample. Raise this limit if memory allows.
MAX_SAMPLES_SETTING = "spark.karyoflow.maxSamples"
DEFAULT_MAX_SAMPLES = 100_000
ROLES = ("tumor", "normal")


class Sample(NamedTuple):
    """One row of a sample sheet. ``normal_id`` is a tumor's matched normal."""

    sample_id: int
    sample_role: str
    normal_id: int | None = None
    case_id: int | None = None
    sex: str | None = None


class Cohort:
    """A sample sheet limited in size by `MAX_SAMPLES_SETTING`, so it is safe to broadcast.

    A pair consists of a tumor and the sample its ``normal_id`` refers to, and is keyed by
    ``tumor_id``. Several tumors may share a normal.
    """

    def __init__(self, spark: SparkSession, samples: Iterable[Sample]):
        self.spark = spark
        self.samples = {
            sample.sample_id: sample
            for sample in sorted(samples, key=lambda sample: sample.sample_id)
        }
        self.tumor_ids = [
            sample_id
            for sample_id, sample in self.samples.items()
            if sample.sample_role == "tumor"
        ]
        self.normal_ids = [
            sample_id
            for sample_id, sample in self.samples.items()
            if sample.sample_role == "normal"
        ]
        normal_by_tumor = {
            tumor_id: self.samples[tumor_id].normal_id for tumor_id in self.tumor_ids
        }
        self.pairs = {
            tumor_id: normal_id
            for tumor_id, normal_id in normal_by_tumor.items()
            if normal_id is not None
        }

    @classmethod
    def from_sheet(cls, sheet: DataFrame) -> "Cohort":
        """Build a cohort from a DataFrame with the columns of `Sample`."""
        return cls(
            sheet.sparkSession,
            map(Sample._make, _collect_sample_rows(sheet.select(*Sample._fields))),
        )

    def with_pairs(self, tumor_ids: Iterable[int]) -> "Cohort":
        """Return a cohort that excludes paired tumors not listed in ``tumor_ids``."""
        excluded_ids = self.pairs.keys() - set(tumor_ids)
        return Cohort(
            self.spark,
            (
                sample
                for sample_id, sample in self.samples.items()
                if sample_id not in excluded_ids
            ),
        )

    def with_samples(self, sample_ids: set[int]) -> "Cohort":
        """Return a cohort that excludes pairs with either sample missing from ``sample_ids``."""
        return self.with_pairs(
            tumor
            for tumor, normal in self.pairs.items()
            if {tumor, normal} <= sample_ids
        )

    @cached_property
    def sheet(self) -> DataFrame:
        """The samples as a DataFrame."""
        schema = "sample_id long, sample_role string, normal_id long, case_id long, sex string"
        return create_local_dataframe(self.spark, self.samples.values(), schema)

    @cached_property
    def members(self) -> DataFrame:
        """Membership table with two rows per pair: ``sample_id``, ``tumor_id``, ``normal_id``, ``is_tumor``."""
        rows = [(tumor, tumor, normal, True) for tumor, normal in self.pairs.items()]
        rows += [(normal, tumor, normal, False) for tumor, normal in self.pairs.items()]
        return create_local_dataframe(
            self.spark,
            rows,
            "sample_id long, tumor_id long, normal_id long, is_tumor boolean",
        )

    def paired(self, df: DataFrame) -> DataFrame:
        """Filter to samples that belong to a pair."""
        return filter_samples(df, {*self.pairs, *self.pairs.values()})

    def per_member(self, df: DataFrame) -> DataFrame:
        """Join with `members`, replicating each sample's rows for every pair it belongs to."""
        return df.join(broadcast(self.members), "sample_id")

    def pair_up(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        value_cols: Sequence[str],
        *extra_aggs: Column,
    ) -> DataFrame:
        """Pivot per-sample counts into ``tumor_<value>`` and ``normal_<value>`` columns.

        Returns one row per ``tumor_id`` and key present in either sample; missing counts are 0.
        ``extra_aggs`` are computed over the rows of both samples.
        """
        sums = [
            F.sum(value_for_role(role, value)).alias(f"{role}_{value}")
            for value in value_cols
            for role in ROLES
        ]
        return (
            self.per_member(counts).groupBy("tumor_id", *keys).agg(*sums, *extra_aggs)
        )


def value_for_role(role: str, value: str) -> Column:
    """Return column ``value`` for rows of the given role, otherwise 0. Use after `Cohort.per_member`."""
    return when(col("is_tumor") == (role == "tumor"), col(value)).otherwise(0)


def filter_samples(df: DataFrame, sample_ids: Iterable[int]) -> DataFrame:
    """Filter to the given samples with a predicate that is pushed down to the scan."""
    return df.filter(col("sample_id").isin(sorted(sample_ids)))


def collect_sample_ids(df: DataFrame) -> list[int]:
    """Collect the distinct ``sample_id`` values in ascending order."""
    return sorted(
        row.sample_id for row in _collect_sample_rows(df.select("sample_id").distinct())
    )


def _collect_sample_rows(df: DataFrame) -> list[Row]:
    limit = int(df.sparkSession.conf.get(MAX_SAMPLES_SETTING, str(DEFAULT_MAX_SAMPLES)))
    return collect_bounded(df, limit, f"samples, the value of {MAX_SAMPLES_SETTING}")


def sequenced_samples(reads: DataFrame, counts: DataFrame) -> list[int]:
    """Return the IDs of samples with reads, skipping the read scan for those in precomputed ``counts``."""
    counted_ids = collect_sample_ids(counts)
    return sorted(
        counted_ids
        + collect_sample_ids(reads.filter(~col("sample_id").isin(counted_ids)))
    )


def replicate_per_sample(df: DataFrame, sample_ids: Iterable[int]) -> DataFrame:
    """Replicate each row once for each of the given `Cohort` samples."""
    return df.withColumn(
        "sample_id", explode(lit(sorted(set(sample_ids))).cast("array<long>"))
    )


def fill_missing_with_zeros(
    values: DataFrame,
    locations: DataFrame,
    keys: Sequence[str],
    sample_ids: Iterable[int],
) -> DataFrame:
    """Return one row per sample and location, filling missing ``values`` with 0."""
    sample_locations = replicate_per_sample(
        repartition_for_compute(locations), sample_ids
    )
    value_cols = [
        name for name in values.columns if name not in sample_locations.columns
    ]
    return sample_locations.join(values, ["sample_id", *keys], "left").fillna(
        0, value_cols
    )


def with_sample_number(df: DataFrame, sample_ids: Iterable[int]) -> DataFrame:
    """Filter to the given `Cohort` samples and add their 0-based index in ``sample_ids`` as ``sample_no``."""
    sample_numbers = create_local_dataframe(
        df.sparkSession, enumerate(sample_ids), "sample_no int, sample_id long"
    )
    return df.join(broadcast(sample_numbers), "sample_id")


def with_pair_values(df: DataFrame, pair_values: DataFrame) -> DataFrame:
    """Broadcast and left-join a table with at most one row per ``tumor_id`` of a `Cohort`."""
    return df.join(broadcast(pair_values), "tumor_id", "left")
