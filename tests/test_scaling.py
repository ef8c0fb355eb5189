"""Tests for physical plan properties that affect scalability but do not show in results on small data."""

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, to_date, when, xxhash64

from karyoflow.errors import TooManyRowsError
from karyoflow.operators.cohort import MAX_SAMPLES_SETTING, collect_sample_ids
from karyoflow.operators.depth import depth_at
from karyoflow.operators.range_join import SPAN_BIN_SIZE, LocusIndex, SpanIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import (
    BROADCAST_BYTES_KEY,
    DEFAULT_BROADCAST_BYTES,
    collect_bounded,
    create_local_dataframe,
)
from karyoflow.operators.targets import Targets
from karyoflow.plans.incremental import CatalogStore, DepthStore
from karyoflow.plans.vcf_files import loci_from_vcf
from karyoflow.queries import alleles, coverage, loci, logr, quality
from karyoflow.sources.tables import SCHEMAS
from karyoflow.sources.text import read_lines
from karyoflow.storage import scratch
from karyoflow.storage.scratch import CHECKPOINT_SETTING, materialize, scratch_path
from karyoflow.streaming.reads import ReadLanding, TargetReadiness
from tests.support.frames import (
    LOCI_SCHEMA,
    NOON,
    RANGES_SCHEMA,
    alignments,
    read,
    vcf_line,
)
from tests.support.metrics import output_rows


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        logr.tumor_normal_logr,
        logr.smoothed_logr,
        coverage.depth_track,
        alleles.allelic_imbalance_regions,
        quality.approx_hot_windows,
    ],
)
def test_query_scans_reads_once_and_avoids_unscalable_operators(
    spark, configure, odd_dir, query
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(query(spark, odd_dir))
    assert len(re.findall(r"FileScan parquet .*aligned_reads", plan)) == 1
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python|MapInArrow", plan)


def test_genomic_sort_shuffles_only_tile_aggregates_to_single_partition(
    spark, configure, odd_dir
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(loci.genomic_sort(spark, odd_dir))
    (exchange_child,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert re.search(r"HashAggregate\(keys=\[_block#\d+\]", exchange_child)
    assert len(re.findall(r"FileScan parquet .*aligned_reads", plan)) == 1


def test_depth_scan_prunes_columns_and_pushes_down_sample_filter(
    spark, configure, odd_dir
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    (scan,) = re.findall(
        r"FileScan parquet .*aligned_reads.*",
        get_final_plan(logr.tumor_normal_logr(spark, odd_dir)),
    )
    assert (
        "ReadSchema: struct<sample_id:bigint,flag:int,contig:string,start_pos:bigint,cigar:string>"
        in scan
    )
    assert "In(sample_id" in scan.partition("PushedFilters")[2]


def test_loci_above_broadcast_threshold_use_skew_join(spark, configure):
    start = when(col("id") % 3 == 0, 0).otherwise(col("id") * 100)
    reads = spark.range(0, 60_000, 1, 8).withColumns(
        {
            "sample_id": xxhash64("id"),
            "contig": lit("1"),
            "start_pos": start,
            "end_pos": start + 9,
        }
    )
    sites = create_local_dataframe(
        spark, [("1", pos) for pos in range(0, 50_000, 50)], LOCI_SCHEMA
    )
    assert "BroadcastHashJoin" in get_final_plan(depth_at(reads, LocusIndex(sites)))

    configure(
        {
            BROADCAST_BYTES_KEY: "1000",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        depth_at(reads, LocusIndex(sites))
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "samples")) == 3
    with pytest.raises(TooManyRowsError, match="more than 3 samples"):
        collect_bounded(spark.range(4), 3, "samples")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_local_session_uses_local_scratch_without_setting_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert scratch._shared_folder(
        SimpleNamespace(sparkContext=context, conf={})
    ).startswith("file:")


def test_loci_from_vcf_cleans_up_scratch_files(spark, tmp_path):
    (tmp_path / "a.vcf").write_text(vcf_line("1", 5))
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING).removeprefix("file:"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    loci_from_vcf(spark, f"{tmp_path}/a.vcf", f"{tmp_path}/out")
    assert set(checkpoint_dir.glob("*/*")) == paths_before


def test_sample_limit_is_configurable(spark, configure):
    configure({MAX_SAMPLES_SETTING: "2"})
    with pytest.raises(TooManyRowsError, match=MAX_SAMPLES_SETTING):
        collect_sample_ids(spark.range(3).toDF("sample_id"))


def test_text_split_metadata_is_not_broadcast_above_threshold(
    spark, configure, tmp_path
):
    (tmp_path / "a.txt").write_text("line")
    configure({BROADCAST_BYTES_KEY: "0"})
    assert "Broadcast" not in get_final_plan(read_lines(spark, f"{tmp_path}/a.txt"))


def test_records_without_id_bypass_join_with_updates(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    lines = [
        ("a.vcf", n, vcf_line("1", 5, name="." if n else "v1")) for n in range(100)
    ]
    store.load("release", create_local_dataframe(spark, lines, SCHEMAS["vcf_lines"]))
    store.update(
        "a",
        create_local_dataframe(
            spark, [(1, "v2", "withdraw", None, NOON)], SCHEMAS["vcf_updates"]
        ),
    )
    with output_rows(spark, "", "LeftAnti") as join_row_counts:
        assert len(store.read().collect()) == 100
    assert join_row_counts == [1]


def test_depth_track_evaluates_lead_window_once(spark, odd_dir):
    assert (
        len(
            re.findall(
                r"Window \[.*lead\(",
                get_final_plan(coverage.depth_track(spark, odd_dir)),
            )
        )
        == 1
    )


def test_range_join_generates_few_rows_per_match(spark):
    start = col("id") * 37
    contig = lit("1").alias("contig")
    index = LocusIndex(spark.range(2000).select(contig, (col("id") * 100).alias("pos")))
    reads = spark.range(5000).select(
        contig, start.alias("start_pos"), (start + 100).alias("end_pos")
    )
    with output_rows(spark, "Generate") as generated_row_counts:
        assert len(index.covering(reads).collect()) == 5000
    assert 5000 <= sum(generated_row_counts) <= 3 * 5000


def test_ten_million_genome_wide_spans_fit_default_broadcast_threshold(spark):
    start = col("id") * 310
    one_percent_df = spark.range(100_000).withColumns(
        {"contig": lit("1"), "start_pos": start, "end_pos": start + 1}
    )
    index = SpanIndex(
        one_percent_df.withColumn("contig_length", lit(10**10)), ["contig_length"]
    )
    assert 100 * index._lookup.measures["n_bytes"] < DEFAULT_BROADCAST_BYTES


def test_span_index_clips_reads_to_union_of_spans(spark):
    bin_size = SPAN_BIN_SIZE
    spans = [
        (0, 5),
        (2, 3),
        (5, 8),
        (9, 9),
        (10, 12),
        (10, 12),
        (bin_size - 2, 2 * bin_size + 1),
    ]
    reads = [
        (1, 11),
        (8, 10),
        (bin_size - 5, bin_size + 3),
        (2 * bin_size, 3 * bin_size),
    ]
    spans, reads_df = (
        create_local_dataframe(
            spark, [("1", *span) for span in intervals], RANGES_SCHEMA
        )
        for intervals in (spans, reads)
    )
    clipped = sorted(row[1:] for row in SpanIndex(spans).clip(reads_df).collect())
    assert clipped == [
        (1, 8),
        (10, 11),
        (bin_size - 2, bin_size),
        (bin_size, bin_size + 3),
        (2 * bin_size, 2 * bin_size + 1),
    ]


@pytest.mark.parametrize("kind", [ReadLanding, TargetReadiness])
def test_small_batch_history_scan_does_not_grow_with_unrelated_batches(
    spark, configure, tmp_path, kind
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    targets = Targets(
        create_local_dataframe(
            spark,
            [(n, str(n), 0, 5, None) for n in range(30)],
            SCHEMAS["capture_targets"],
        )
    )
    job = kind(spark, str(tmp_path), *[targets] * (kind is TargetReadiness))

    def process_batch(batch_id, *contig_ids):
        rows = [
            read(
                contig=str(contig_id),
                read_name=str(n),
                sequenced_at=NOON + timedelta(hours=contig_id),
            )
            for contig_id in contig_ids
            for n in range(50)
        ]
        job.store(job.transform(alignments(spark, rows).coalesce(1)), batch_id)

    def count_rows_scanned_on_redelivery(batch_id):
        with output_rows(spark, "Scan parquet", tmp_path.name) as scan_row_counts:
            process_batch(batch_id, 0, 29)
        return sum(scan_row_counts)

    def count_rows_scanned_without_compaction(batch_id):
        # A batch occasionally also compacts the status table, but two consecutive batches never both do.
        return min(map(count_rows_scanned_on_redelivery, (batch_id, batch_id + 1)))

    process_batch(0, 0)
    process_batch(1, 29)
    assert count_rows_scanned_without_compaction(2) == 100
    for batch_id in range(4, 24):
        process_batch(batch_id, batch_id)
    rows_before = sorted(job.result().collect())
    assert (
        count_rows_scanned_without_compaction(24) == 100
        and sorted(job.result().collect()) == rows_before
    )


def test_daily_load_skips_already_loaded_partitions(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    alignments_df = alignments(
        spark, [read(loaded_at=NOON + timedelta(days=n % 3)) for n in range(30)]
    )
    alignments_df.withColumn("day", to_date("loaded_at")).write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/loads")
    reads = mapped_reads(spark.read.parquet(f"{tmp_path}/loads"))
    store = DepthStore(
        spark,
        f"{tmp_path}/depths",
        LocusIndex(create_local_dataframe(spark, [("1", 5)], LOCI_SCHEMA)),
    )
    days = [NOON.date(), NOON.date(), NOON.date() + timedelta(days=2)]
    assert [store.add_load(day, reads.filter(col("day") == day)) for day in days] == [
        True,
        False,
        True,
    ]
    with output_rows(spark, "Scan parquet", "/loads") as scan_row_counts:
        store.add_loads(reads, "day")
    assert scan_row_counts == [10] and store.read().first()[3:5] == (30, 3)
