"""Streaming jobs over alignment rows.

Hourly totals per sample are small enough for Spark's state store. State per locus, fragment or
row is unbounded, so it is stored in tables instead and the executors stay stateless.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    make_dt_interval,
    row_number,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from karyoflow.functions import cigar
from karyoflow.functions.alignments import is_mapped
from karyoflow.functions.contigs import bin_index
from karyoflow.functions.ratios import log_ratio
from karyoflow.operators.cohort import Cohort, filter_samples
from karyoflow.operators.depth import LOCUS_KEYS, depth_at
from karyoflow.operators.ordering import TILE_SIZE
from karyoflow.operators.range_join import LocusIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import LookupTable
from karyoflow.operators.targets import RANGE_COLUMNS, Targets
from karyoflow.sources.tables import SCHEMAS
from karyoflow.storage.batches import AppendTable, MergeTable
from karyoflow.streaming.job import StreamJob, keep_latest_by

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SPAN_COLUMNS = ["sample_id", "contig", "start_pos", "end_pos", "loaded_at"]
# Hours since the epoch, or 0 for null timestamps. Needed because Spark cannot skip files by the timestamp itself.
_EPOCH_HOUR_EXPR = (
    "coalesce(timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', sequenced_at), 0)"
)
# For batches up to this many rows, broadcast the join keys to avoid shuffling the stored rows.
_SMALL_BATCH = 50_000


class LiveLogR(StreamJob):
    """Track depth and logR at fixed loci. Depths are stored per sample, so sample pairs can change at any time."""

    input_schema = SCHEMAS["aligned_reads"]

    def __init__(
        self, spark: SparkSession, path: str, loci: LocusIndex, cohort: Cohort
    ):
        super().__init__(spark, path)
        self._loci = loci
        self._cohort = cohort
        schema = "sample_id long, contig string, pos long, depth long, loaded_at timestamp_ntz"
        self._depths = MergeTable(spark, f"{path}/depths", schema, self._add_up)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return mapped_reads(stream_df).select(*_SPAN_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._depths.merge(
            str(batch_id),
            depth_at(batch_df, self._loci, F.max("loaded_at").alias("loaded_at")),
        )

    def result(self) -> DataFrame:
        last_loaded_at = F.max("loaded_at").alias("last_loaded_at")
        return self._cohort.pair_up(
            self._depths.read(), LOCUS_KEYS, ["depth"], last_loaded_at
        ).select(
            "tumor_id",
            *LOCUS_KEYS,
            log_ratio().alias("log_r"),
            "tumor_depth",
            "normal_depth",
            "last_loaded_at",
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("sample_id", *LOCUS_KEYS).agg(
            F.sum("depth").alias("depth"), F.max("loaded_at").alias("loaded_at")
        )


class ReadLanding(StreamJob):
    """Ingest alignment rows into a table, deduplicating on all columns except ``loaded_at``.

    The table is partitioned by sample and sequencing day, and sorted by hour. Each batch is compared
    only with stored rows for the same samples and hours, since a duplicate has the original's hour no
    matter how late it arrives. Rows with a unique checksum are new and are written without a shuffle.
    The remaining rows are compared column by column.
    """

    input_schema = SCHEMAS["aligned_reads"]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = self.input_schema.replace(
            "loaded_at timestamp_ntz", "day long, hour long"
        )
        self._rows = AppendTable(
            spark,
            f"{path}/reads",
            schema,
            partition_by=["sample_id", "day"],
            sort_by=["hour"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("loaded_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in self._rows.applied():
            self._rows.append(str(batch_id), self._news(batch_df))

    def result(self) -> DataFrame:
        return self._rows.read().drop("day", "hour")

    def _news(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct rows in a batch that are not already stored."""
        incoming_df = batch_df.withColumn("hour", expr(_EPOCH_HOUR_EXPR)).withColumn(
            "day", bin_index("hour", 24)
        )
        existing_df, pruning_cols = self._rows.read().select(*incoming_df.columns), [
            "sample_id",
            "day",
            "hour",
        ]
        n_rows, *distinct_values = incoming_df.agg(
            count("*"), *map(collect_set, pruning_cols)
        ).first()
        for name, values in zip(pruning_cols, distinct_values, strict=True):
            existing_df = existing_df.filter(col(name).isin(values))
        incoming_df, existing_df = (
            df.withColumn("checksum", xxhash64(*batch_df.columns))
            for df in (incoming_df, existing_df)
        )
        checksums_df = (
            incoming_df.select("checksum").distinct()
            if n_rows <= _SMALL_BATCH
            else self._repeated(incoming_df, existing_df)
        )
        checksums_df = LookupTable(checksums_df).side
        candidates_df, matches_df = (
            df.join(checksums_df, "checksum", "left_semi")
            for df in (incoming_df, existing_df)
        )
        return incoming_df.join(checksums_df, "checksum", "left_anti").union(
            candidates_df.subtract(matches_df)
        )

    @staticmethod
    def _repeated(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the checksums that an incoming row shares with any other incoming or existing row."""
        combined_df = incoming_df.select("checksum", lit(True).alias("arrived")).union(
            existing_df.select("checksum", lit(False))
        )
        flagged_df = combined_df.groupBy("checksum").agg(
            (F.max("arrived") & (count("*") > 1)).alias("is_repeated")
        )
        return flagged_df.filter("is_repeated").select("checksum")


class HourlyYield(StreamJob):
    """Count rows, mapped reads, covered bases and late arrivals per sample and hour of ``sequenced_at``."""

    input_schema = SCHEMAS["aligned_reads"]
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after_hours: int = 2,
        state_partitions: int = 8,
    ):
        super().__init__(spark, path)
        self._late_after_hours = late_after_hours
        self._state_partitions = state_partitions
        schema = (
            "sample_id long, hour_start timestamp_ntz, n_rows long, n_mapped long, covered_bases long, n_late long, "
            "batch_no long"
        )
        self._hours = MergeTable(
            spark, f"{path}/hours", schema, keep_latest_by(["sample_id", "hour_start"])
        )

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        # A query captures this setting when it starts, and every partition writes state files after
        # every batch. A partition count sized for the reads would be far too high for these aggregates.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(_SHUFFLE_PARTITIONS, self._state_partitions)
        try:
            return super().start(stream_df, **trigger)
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        late_cutoff = col("sequenced_at") + make_dt_interval(
            hours=lit(self._late_after_hours)
        )
        return (
            stream_df.withColumn(
                "span", when(is_mapped(), cigar.contig_span()).otherwise(0)
            )
            .groupBy("sample_id", window("sequenced_at", "1 hour"))
            .agg(
                count("*").alias("n_rows"),
                count_if(col("span") > 0).alias("n_mapped"),
                F.sum("span").alias("covered_bases"),
                count_if(col("loaded_at") > late_cutoff).alias("n_late"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumns(
            {"hour_start": col("window.start"), "batch_no": lit(batch_id)}
        )
        if not self._hours.merge(str(batch_id), updates_df):
            # Spark commits a batch's state as its rows are computed, so a retried batch must still be evaluated.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self._hours.read().drop("batch_no")


class TargetReadiness(StreamJob):
    """Track the distinct fragment count per sample and target, and when it reached the ``enough`` threshold.

    A target's status consists of its count and its earliest ``enough`` fragments. To identify new fragments,
    each batch is compared only with those stored for the same samples and genome tiles.
    """

    input_schema = SCHEMAS["aligned_reads"]
    _PLACE = ["sample_id", *RANGE_COLUMNS]
    _PLACE_SCHEMA = "sample_id long, contig string, range_start long, range_end long"

    def __init__(
        self, spark: SparkSession, path: str, targets: Targets, enough: int = 10
    ):
        super().__init__(spark, path)
        self._targets = targets
        self._index = targets.index
        self._enough = enough
        status_schema = f"{self._PLACE_SCHEMA}, read_name string, loaded_at timestamp_ntz, n_new long"
        sort_cols = ["tile", *RANGE_COLUMNS]
        self._fragments = AppendTable(
            spark,
            f"{path}/fragments",
            f"{status_schema}, tile int",
            ["sample_id"],
            sort_cols,
        )
        self._status = MergeTable(spark, f"{path}/status", status_schema, self._combine)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return mapped_reads(stream_df).select(*_SPAN_COLUMNS, "read_name")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in self._fragments.applied():
            self._fragments.append(str(batch_id), self._news(batch_df))
        updates_df = self._fragments.read_batch(str(batch_id))
        self._status.merge(str(batch_id), self._summarize(updates_df, updates_df))

    def result(self) -> DataFrame:
        ready_at = when(count("loaded_at") == self._enough, F.max("loaded_at"))
        status = self._status.read().groupBy(*self._PLACE)
        status = status.agg(
            F.sum("n_new").alias("n_fragments"), ready_at.alias("ready_at")
        )
        return self._targets.per_target(status).select(
            "sample_id", "target_id", "n_fragments", "ready_at"
        )

    def _news(self, batch_df: DataFrame) -> DataFrame:
        """Return fragments that are new to a target (``n_new`` = 1) or predate the stored load time (``n_new`` = 0)."""
        fragment_keys = [*self._PLACE, "read_name"]
        tile = F.hash("contig", bin_index("range_start", TILE_SIZE))
        incoming_df = self._index.overlapping(batch_df).select(
            *fragment_keys, "loaded_at"
        )
        n_rows, sample_ids, tiles = incoming_df.agg(
            count("*"), collect_set("sample_id"), collect_set(tile)
        ).first()
        pruned_df = filter_samples(self._fragments.read(), sample_ids).filter(
            col("tile").isin(tiles)
        )
        existing_df = pruned_df.select(
            *fragment_keys, col("loaded_at").alias("known_at")
        )
        if n_rows <= _SMALL_BATCH:
            existing_df = existing_df.join(
                LookupTable(incoming_df.select(*fragment_keys)).side,
                fragment_keys,
                "left_semi",
            )
        combined_df = incoming_df.withColumn("arrived", lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        min_exprs = (
            F.min(name).alias(name) for name in ("arrived", "loaded_at", "known_at")
        )
        earliest_df = (
            combined_df.groupBy(*fragment_keys).agg(*min_exprs).filter("arrived")
        )
        is_new = col("known_at").isNull()
        updates_df = earliest_df.filter(is_new | (col("loaded_at") < col("known_at")))
        return updates_df.withColumns({"n_new": is_new.cast("long"), "tile": tile})

    def _summarize(self, df: DataFrame, fragments_df: DataFrame) -> DataFrame:
        """Return, per target, one row with only the ``n_new`` total and one for each of its earliest distinct fragments."""
        counts_df = df.groupBy(*self._PLACE).agg(F.sum("n_new").alias("n_new"))
        # Spark pushes the rank limit down into each task, so high-depth targets stay cheap.
        rank = row_number().over(
            Window.partitionBy(*self._PLACE).orderBy("loaded_at", "read_name")
        )
        ranked_df = fragments_df.select(
            *self._PLACE, "read_name", "loaded_at", rank.alias("rank")
        )
        return (
            ranked_df.filter(col("rank") <= self._enough)
            .drop("rank")
            .unionByName(counts_df, allowMissingColumns=True)
        )

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge summaries. With few rows per target, one shuffle by target covers both deduplication and ranking."""
        partitioned_df = summaries_df.filter(col("loaded_at").isNotNull()).repartition(
            *self._PLACE
        )
        fragments_df = partitioned_df.groupBy(*self._PLACE, "read_name").agg(
            F.min("loaded_at").alias("loaded_at")
        )
        return self._summarize(summaries_df, fragments_df)
