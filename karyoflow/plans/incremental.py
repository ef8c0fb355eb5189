"""Incrementally updated tables for the variant catalog and the read depths at its loci."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from karyoflow.functions.contigs import bin_index
from karyoflow.operators.catalog import mentions_intron
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.range_join import LocusIndex
from karyoflow.operators.tasks import repartition_for_memory
from karyoflow.sources import vcf
from karyoflow.sources.tables import SCHEMAS
from karyoflow.storage.batches import AppendTable, MergeTable
from karyoflow.storage.scratch import materialize, scratch_scope

# Width of the start-position bins used to pre-aggregate reads per sample and load.
_START_BIN_SIZE = 256


class CatalogStore:
    """A variant catalog stored at ``path`` that accepts updates regardless of their order or batching.

    The most recently published update wins for each variant. A withdrawal is kept as a tombstone
    (a row with null ``line_text``), so a late-arriving older update cannot restore the variant.
    """

    _SCHEMA = "variant_id string, published_at timestamp_ntz, update_id long, line_text string"

    def __init__(self, spark: SparkSession, path: str):
        self._entries = MergeTable(spark, f"{path}/entries", self._SCHEMA, self._latest)
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", f"{SCHEMAS['vcf_updates']}, problem string"
        )

    def load(self, batch_id: str, lines: DataFrame) -> bool:
        """Parse VCF lines and load their records, unless this batch has already been applied."""
        records = vcf.parse_records(lines).select(
            "variant_id",
            lit(None).cast("timestamp_ntz").alias("published_at"),
            lit(None).cast("long").alias("update_id"),
            "line_text",
        )
        return self._entries.merge(batch_id, records)

    def update(self, batch_id: str, updates: DataFrame) -> bool:
        """Upsert valid updates and quarantine invalid ones, unless this batch has already been applied."""
        change_kind = col("change_kind")
        problem = (
            when(col("variant_id") == vcf.MISSING, "no_id")
            .when(change_kind == "withdraw", None)
            .when(change_kind != "put", "unknown_kind")
            .when(col("line_text").isNull() | ~vcf.is_record(), "malformed_line")
            .when(vcf.field("ID") != col("variant_id"), "other_id")
        )
        checked_updates = updates.withColumn("problem", problem)
        self.quarantine.append(
            batch_id, checked_updates.filter(col("problem").isNotNull())
        )
        valid_updates = checked_updates.filter(col("problem").isNull())
        entries = valid_updates.withColumn(
            "line_text", when(change_kind == "put", col("line_text"))
        )
        return self._entries.merge(batch_id, self._winners(entries))

    def read(self) -> DataFrame:
        """Return the current records with their ``update_id`` and a ``kept`` flag for non-intronic variants."""
        return vcf.parse_records(self._entries.read()).select(
            "variant_id",
            "contig",
            "start_pos",
            "end_pos",
            "line_text",
            (~mentions_intron()).alias("kept"),
            "update_id",
        )

    @staticmethod
    def _winners(updates: DataFrame) -> DataFrame:
        latest = F.max(struct("published_at", "update_id", "line_text"))
        return (
            updates.groupBy("variant_id")
            .agg(latest.alias("winner"))
            .select("variant_id", "winner.*")
        )

    @classmethod
    def _latest(cls, entries: DataFrame) -> DataFrame:
        updates = entries.filter(col("update_id").isNotNull())
        base_records = entries.filter(col("update_id").isNull())
        has_id = col("variant_id") != vcf.MISSING
        # Records without an ID cannot be updated, and would skew the join because they all share one key.
        unchanged = base_records.filter(has_id).join(updates, "variant_id", "left_anti")
        return unchanged.unionByName(base_records.filter(~has_id)).unionByName(
            cls._winners(updates)
        )


def split_update_batches(updates: DataFrame, n_batches: int) -> dict[str, DataFrame]:
    """Split an update log into batches of consecutive ``update_id`` ranges, each named after its range."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return {}
    batch_size = (max_id - min_id) // n_batches + 1
    ranges = [
        (start, min(start + batch_size - 1, max_id))
        for start in range(min_id, max_id + 1, batch_size)
    ]
    return {
        f"updates_{low}_{high}": updates.filter(col("update_id").between(low, high))
        for low, high in ranges
    }


class DepthStore:
    """Per-sample depth at fixed loci, stored at ``path`` and updated by one load of reads per day."""

    _SCHEMA = "sample_id long, contig string, pos long, depth long, n_loads long, last_load date"

    def __init__(self, spark: SparkSession, path: str, loci: LocusIndex):
        self._loci = loci
        self._table = MergeTable(spark, path, self._SCHEMA, self._add_up)

    def applied_loads(self) -> list[date]:
        """Return the dates of the loads already merged into the table."""
        return sorted(map(date.fromisoformat, self._table.applied()))

    def add_load(self, load_date: date, reads: DataFrame) -> bool:
        """Merge one day's complete load unless it has already been applied. No other reads are reprocessed."""
        return self._table.merge(
            load_date.isoformat(),
            self._depths(reads.withColumn("last_load", lit(load_date))),
        )

    def add_loads(
        self, reads: DataFrame, date_col: str = "loaded_at"
    ) -> Sequence[date]:
        """Merge all pending daily loads in date order, and return their dates.

        Each day's load must be complete when submitted. All pending loads are aggregated in one pass.
        If ``date_col`` is a partition column, applied loads are skipped by partition pruning; if it is a
        timestamp, they are scanned and filtered out.
        """
        dated_reads = reads.withColumn("last_load", col(date_col).cast("date"))
        with scratch_scope(reads.sparkSession):
            new_depths = self._depths(
                dated_reads.filter(~col("last_load").isin(self.applied_loads()))
            )
            staged_depths = materialize(new_depths, partition_by=["last_load"])
            load_dates = sorted(
                load_date
                for (load_date,) in staged_depths.select("last_load")
                .distinct()
                .collect()
            )
            for load_date in load_dates:
                self._table.merge(
                    load_date.isoformat(),
                    staged_depths.filter(col("last_load") == load_date),
                )
        return load_dates

    def _depths(self, reads: DataFrame) -> DataFrame:
        """Compute depths, pre-aggregating by start bin to avoid shuffling one row per read and locus."""
        bin_keys = ["sample_id", "contig", "start_bin", "last_load"]
        depth_keys = ["sample_id", *LOCUS_KEYS, "last_load"]
        spans = reads.withColumn(
            "start_bin", bin_index("start_pos", _START_BIN_SIZE)
        ).select(*bin_keys, "start_pos", "end_pos")
        partial_counts = (
            self._loci.covering(repartition_for_memory(spans, *bin_keys))
            .groupBy(*bin_keys, "pos")
            .count()
        )
        by_locus = repartition_for_memory(
            partial_counts.drop("start_bin"), *depth_keys
        ).groupBy(*depth_keys)
        return by_locus.agg(F.sum("count").alias("depth"), lit(1).alias("n_loads"))

    def read(self) -> DataFrame:
        """Return ``depth`` per sample and locus, with the count and latest date of the contributing loads."""
        return self._table.read()

    @staticmethod
    def _add_up(depths: DataFrame) -> DataFrame:
        by_locus = repartition_for_memory(depths, "sample_id", *LOCUS_KEYS).groupBy(
            "sample_id", *LOCUS_KEYS
        )
        return by_locus.agg(
            F.sum("depth").alias("depth"),
            F.sum("n_loads").alias("n_loads"),
            F.max("last_load").alias("last_load"),
        )
