"""Tests for shuffle volume, output size and per-task load in jobs that process all reads."""

import gzip

from pyspark.sql.functions import broadcast, col, lit, sha2

from karyoflow.operators.range_join import LocusIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.targets import Targets
from karyoflow.plans.incremental import DepthStore
from karyoflow.plans.logr import whole_genome_runs
from karyoflow.sinks.sam import write_sam
from karyoflow.sources.sam import read_sam
from karyoflow.sources.tables import SCHEMAS
from karyoflow.storage.scratch import materialize
from karyoflow.streaming.reads import ReadLanding, TargetReadiness
from tests.support.frames import (
    NORMAL,
    TUMOR,
    alignments,
    make_single_pair_cohort,
    read,
)
from tests.support.metrics import stages


def generate_reads(spark, start, end):
    """Generate and materialize reads spaced 20 positions apart, with synthetic names and sequences."""
    read_name = col("id").cast("string")
    overrides = {
        "read_name": read_name,
        "start_pos": col("id") * 20,
        "seq": sha2(read_name, 512),
    }
    df = spark.range(start, end, 1, 1).crossJoin(broadcast(alignments(spark, [read()])))
    return materialize(df.withColumns(overrides).drop("id"))


def test_landing_large_batch_shuffles_only_duplicate_candidates(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("karyoflow.streaming.reads._SMALL_BATCH", 100, raising=False)
    # The checksum ignores nulls, so these two distinct rows collide.
    colliding_df = alignments(spark, [read(seq="A"), read(qual="A")])
    first_batch = generate_reads(spark, 0, 3000).union(colliding_df.filter("seq = 'A'"))
    second_batch = (
        generate_reads(spark, 2990, 6000).union(colliding_df).union(colliding_df)
    )
    job = ReadLanding(spark, str(tmp_path))
    with stages(spark) as stage_metrics:
        for batch_id, batch in enumerate([first_batch, second_batch]):
            job.store(job.transform(batch), batch_id)
    assert job.result().count() == job.result().distinct().count() == 6002
    assert sum(stage.shuffleWriteBytes() for stage in stage_metrics) < 40 * 6000


def test_readiness_shuffles_each_fragment_once_per_large_batch(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr("karyoflow.streaming.reads._SMALL_BATCH", 100, raising=False)
    targets = Targets(
        create_local_dataframe(
            spark, [(7, "1", 0, 200_000, None)], SCHEMAS["capture_targets"]
        )
    )
    job = TargetReadiness(spark, str(tmp_path), targets)
    first_batch = generate_reads(spark, 0, 3000)
    second_batch = generate_reads(spark, 2000, 5000)
    configure(
        {
            "spark.karyoflow.broadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    job.store(job.transform(first_batch), 0)
    with stages(spark) as stage_metrics:
        job.store(job.transform(second_batch), 1)
    assert job.result().first().n_fragments == 5000
    assert sum(stage.shuffleWriteRecords() for stage in stage_metrics) < 6100


def test_sam_parts_are_compressed_and_start_with_sequence_dictionary(spark, tmp_path):
    reads = generate_reads(spark, 0, 3000)
    contig_dicts = create_local_dataframe(
        spark, [(TUMOR, "1", 99)], SCHEMAS["contig_dicts"]
    )
    path = write_sam(reads, contig_dicts, str(tmp_path)).first().path
    compressed = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("*/part-*"))
    )
    decompressed = gzip.decompress(compressed)
    assert decompressed.startswith(b"@SQ\tSN:1\tLN:99\n") and len(
        compressed
    ) < 0.6 * len(decompressed)
    columns = ["read_name", "start_pos", "seq"]
    assert sorted(read_sam(spark, path, TUMOR).select(columns).collect()) == sorted(
        reads.select(columns).collect()
    )


def max_mean_shuffle_rows_per_task(stage_metrics):
    """Return the highest per-stage mean of shuffle records read per task."""
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stage_metrics)


def test_whole_genome_rows_per_task_do_not_grow_with_read_count(spark, monkeypatch):
    bytes_per_task = 200_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "karyoflow.operators.tasks._GROUPED_BYTES_PER_TASK",
        bytes_per_task,
        raising=False,
    )
    contig_lengths = create_local_dataframe(
        spark, [(NORMAL, "1", 10**12)], SCHEMAS["contig_dicts"]
    )
    rows_per_task = []
    for n_reads in (2000, 8000):
        reads = mapped_reads(
            generate_reads(spark, 0, n_reads).withColumn(
                "start_pos", col("start_pos") * 1024
            )
        )
        with stages(spark) as stage_metrics:
            assert (
                len(
                    whole_genome_runs(
                        reads, contig_lengths, make_single_pair_cohort(spark)
                    ).toArrow()
                )
                == n_reads
            )
        rows_per_task.append(max_mean_shuffle_rows_per_task(stage_metrics))
    assert rows_per_task[1] < 1.5 * rows_per_task[0]


def test_depth_store_rows_per_task_do_not_grow_with_read_count(
    spark, monkeypatch, tmp_path
):
    bytes_per_task = 200_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "karyoflow.operators.tasks._GROUPED_BYTES_PER_TASK",
        bytes_per_task,
        raising=False,
    )
    loci = LocusIndex(
        spark.range(8000).select(
            lit("1").alias("contig"), (col("id") * 20).alias("pos")
        )
    )
    rows_per_task = []
    for n_reads in (2000, 8000):
        store = DepthStore(spark, f"{tmp_path}/{n_reads}", loci)
        reads = mapped_reads(generate_reads(spark, 0, n_reads))
        with stages(spark) as stage_metrics:
            store.add_loads(reads)
        assert store.read().filter("depth = 1 AND n_loads = 1").count() == n_reads
        rows_per_task.append(max_mean_shuffle_rows_per_task(stage_metrics))
    assert rows_per_task[1] < 1.5 * rows_per_task[0]
