"""Test that restarted stateful jobs match an uninterrupted run, regardless of the failure point."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from karyoflow.operators.cohort import Cohort, Sample
from karyoflow.operators.range_join import LocusIndex, RangeIndex, VariantIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.targets import Targets
from karyoflow.plans.cohort_run import CohortRun
from karyoflow.plans.incremental import CatalogStore, DepthStore
from karyoflow.queries import streams
from karyoflow.sinks.tracks import LOGR_OUTPUT
from karyoflow.sources.bam import FILE_SCHEMA
from karyoflow.sources.tables import SCHEMAS
from karyoflow.storage.batches import MergeTable
from karyoflow.storage.scratch import scratch_scope
from karyoflow.streaming.deliveries import LiveAlleleCounts
from karyoflow.streaming.job import StreamJob
from karyoflow.streaming.reads import (
    HourlyYield,
    LiveLogR,
    ReadLanding,
    TargetReadiness,
)
from tests.support import bam
from tests.support.compare import (
    assert_same_rows,
    approx_rows,
    collect_sorted,
    run_query,
)
from tests.support.frames import (
    LOCI_SCHEMA,
    NOON,
    NORMAL,
    RANGES_SCHEMA,
    TUMOR,
    alignments,
    make_single_pair_cohort,
    read,
    snapshot_folder,
    text_lines,
    vcf_line,
)

LATER = NOON + timedelta(days=1)


def test_merge_table_applies_each_batch_once_and_compacts(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        "key long, n long",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    assert collect_sorted(table.read()) == []
    applied = [
        table.merge(
            f"a/{n}.x", create_local_dataframe(spark, [(0, 1), (n, 1)], table.schema)
        )
        for n in (1, 2, 2, 3, 4, 5, 1)
    ]
    assert applied == [True, True, False, True, True, True, False]
    assert "snapshot" in [batch.kind for batch in table.batches()]
    assert collect_sorted(table.read()) == [
        (0, 5),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_cohort_run_keeps_completed_pairs_and_replaces_partial_output(
    spark, tmp_path, stop_at_rename
):
    cohort = Cohort(
        spark,
        [
            *(Sample(sample_id, "tumor", 1) for sample_id in (2, 3)),
            Sample(4, "tumor", 9),
        ],
    )
    reads = mapped_reads(
        alignments(
            spark,
            [read(1, "2"), read(2, "2"), read(2, "10"), read(3, "2"), read(3, "2")],
        )
    )
    requested_ranges = RangeIndex(
        create_local_dataframe(spark, [("2", 8, 50), ("10", 0, 1)], RANGES_SCHEMA)
    )
    with stop_at_rename(2):
        CohortRun(cohort, str(tmp_path)).advance(
            reads, requested_ranges, pairs_per_step=1
        )
    # Simulate the partial output of an interrupted rename on a store that copies one file at a time.
    (tmp_path / "3" / LOGR_OUTPUT).mkdir(parents=True)
    (tmp_path / "3" / LOGR_OUTPUT / "part-00000").write_text("chr2:8\t1.")
    completed_snapshot = snapshot_folder(tmp_path / "2")

    resumed = CohortRun(cohort, str(tmp_path))
    with pytest.raises(RuntimeError, match="not finished"):
        resumed.write_manifest()
    assert resumed.advance(reads, requested_ranges) == [3, 4]

    assert snapshot_folder(tmp_path / "2") == completed_snapshot
    assert text_lines(tmp_path / "3" / LOGR_OUTPUT) == [
        "chr2:8\t1.0\t2.0\t1.0",
        "chr2:9\t1.0\t2.0\t1.0",
    ]
    assert collect_sorted(resumed.write_manifest()) == [
        (2, 1, 3, 1, 3, 2, "chr2:8", "chr10:0"),
        (3, 1, 2, 0, 4, 2, "chr2:8", "chr2:9"),
        (4, 9, 0, 0, 0, 0, None, None),
    ]


def test_catalog_ignores_stale_updates_and_replayed_batches(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    lines = [
        ("a.vcf", line_no, vcf_line("1", 5, name=name))
        for line_no, name in enumerate(["v1", "v1", "v2"])
    ]
    first_batch = create_local_dataframe(
        spark,
        [(1, "v1", "withdraw", None, LATER), (2, "v2", "put", "cut off", NOON)],
        SCHEMAS["vcf_updates"],
    )
    second_batch = create_local_dataframe(
        spark,
        [(3, "v1", "put", vcf_line("1", 9, name="v1"), NOON)],
        SCHEMAS["vcf_updates"],
    )
    store.load("release", create_local_dataframe(spark, lines, SCHEMAS["vcf_lines"]))

    applied = [
        store.update(*batch)
        for batch in [
            ("a", first_batch),
            ("b", second_batch),
            ("a", first_batch),
            ("c", second_batch),
        ]
    ]

    assert applied == [True, True, False, True]
    assert collect_sorted(store.read(), "variant_id", "update_id") == [("v2", None)]
    assert collect_sorted(store.quarantine.read(), "update_id", "problem") == [
        (2, "malformed_line")
    ]


def test_interrupted_load_leaves_committed_depths_unchanged(
    spark, tmp_path, stop_at_rename
):
    store = DepthStore(
        spark,
        str(tmp_path),
        LocusIndex(create_local_dataframe(spark, [("1", 5), ("1", 15)], LOCI_SCHEMA)),
    )
    reads = mapped_reads(
        alignments(spark, [read(), read(), read(cigar="20M", loaded_at=LATER)])
    )
    with stop_at_rename(2):
        store.add_loads(reads)
    assert collect_sorted(store.read()) == [(TUMOR, "1", 5, 2, 1, date(2024, 1, 1))]

    assert store.add_loads(reads) == [date(2024, 1, 2)]
    assert store.add_loads(reads) == []
    assert collect_sorted(store.read()) == [
        (TUMOR, "1", 5, 3, 2, date(2024, 1, 2)),
        (TUMOR, "1", 15, 1, 1, date(2024, 1, 2)),
    ]


def deliver_with_restarts(job, first_batch, second_batch, stop_at_rename, n_tables=1):
    """Process two batches. The second fails before the last table update, fails after it, then succeeds."""
    input_dir = f"{job.path}/inbox"
    first_batch.write.parquet(f"{input_dir}/first")
    job.watch(input_dir).awaitTermination()
    first_result = collect_sorted(job.result())

    second_batch.write.parquet(f"{input_dir}/second")
    with stop_at_rename(n_tables):
        job.watch(input_dir).awaitTermination()
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job, "store", store_then_fail)
        job.watch(input_dir).awaitTermination()
    job.watch(input_dir).awaitTermination()
    return first_result, collect_sorted(job.result())


def test_live_logr(spark, tmp_path, stop_at_rename):
    job = LiveLogR(
        spark,
        str(tmp_path),
        LocusIndex(create_local_dataframe(spark, [("1", 5)], LOCI_SCHEMA)),
        make_single_pair_cohort(spark),
    )
    batches = alignments(spark, [read(loaded_at=LATER)]), alignments(
        spark, [read(), read(NORMAL)]
    )
    assert deliver_with_restarts(job, *batches, stop_at_rename) == (
        [(TUMOR, "1", 5, None, 1, 0, LATER)],
        [(TUMOR, "1", 5, 1.0, 2, 1, LATER)],
    )


def test_read_landing(spark, tmp_path, stop_at_rename):
    distinct_reads = [
        read(sequenced_at=None),
        read(sequenced_at=None, seq="null"),
        read(sequenced_at=None, qual="null"),
    ]
    batches = alignments(
        spark, [{**distinct_reads[0], "loaded_at": LATER}]
    ), alignments(spark, distinct_reads * 2)
    first_result, final_result = deliver_with_restarts(
        ReadLanding(spark, str(tmp_path)), *batches, stop_at_rename
    )
    assert len(first_result) == 1
    assert Counter(final_result) == Counter(
        tuple(row.values())[:-1] for row in distinct_reads
    )


def test_hourly_yield(spark, tmp_path, stop_at_rename):
    late_and_undated = [read(loaded_at=LATER, flag=4), read(sequenced_at=None)]
    batches = alignments(spark, [read()]), alignments(spark, late_and_undated)
    assert deliver_with_restarts(
        HourlyYield(spark, str(tmp_path)), *batches, stop_at_rename
    ) == (
        [(TUMOR, NOON, 1, 1, 10, 0)],
        [(TUMOR, NOON, 2, 1, 10, 1)],
    )


def test_target_readiness(spark, tmp_path, stop_at_rename):
    targets = Targets(
        create_local_dataframe(
            spark,
            [(7, "1", 0, 5, None), (8, "2", 0, 5, None)],
            SCHEMAS["capture_targets"],
        )
    )
    first_batch = [
        read(read_name="a"),
        read(read_name="b", loaded_at=LATER),
        read(contig="2"),
    ]
    second_batch = [read(read_name="b"), read(read_name="c", loaded_at=LATER)]
    job = TargetReadiness(spark, str(tmp_path), targets, enough=2)
    assert deliver_with_restarts(
        job,
        alignments(spark, first_batch),
        alignments(spark, second_batch),
        stop_at_rename,
        n_tables=2,
    ) == (
        [(TUMOR, 7, 2, LATER), (TUMOR, 8, 1, None)],
        [(TUMOR, 7, 3, NOON), (TUMOR, 8, 1, None)],
    )


def test_live_allele_counts(spark, tmp_path, stop_at_rename):
    (tmp_path / "good.bam").write_bytes(
        bam.encode([("1", 99)], [read(cigar="1M", seq=base) for base in "ACCG"])
    )
    (tmp_path / "bad.bam").write_bytes(b"")
    file_events = [
        (file_id, TUMOR, f"{tmp_path}/{name}.bam")
        for file_id, name in enumerate(["good", "good", "bad"])
    ]
    sites = VariantIndex(
        create_local_dataframe(
            spark, [("1", 0, "A", "C")], f"{LOCI_SCHEMA}, ref string, alt string"
        )
    )
    job = LiveAlleleCounts(spark, f"{tmp_path}/job", sites)
    batches = create_local_dataframe(
        spark, file_events[:1], FILE_SCHEMA
    ), create_local_dataframe(spark, file_events * 2, FILE_SCHEMA)
    assert deliver_with_restarts(job, *batches, stop_at_rename, n_tables=2) == (
        [(TUMOR, "1", 0, 4, 1, 2, 2 / 3)],
        [(TUMOR, "1", 0, 8, 2, 4, 2 / 3)],
    )
    assert collect_sorted(job.quarantine(), "file_id") == [(2,)]


def test_stream_allele_counts_from_study_bam_files(spark, data_dir):
    sites = {
        row[:2]: row[2:]
        for row in run_query(data_dir, "SELECT contig, pos, ref, alt FROM snp_sites")
    }
    pileups = {}
    for _, sample_id, _, records in bam.read_intact_files(data_dir):
        for record in filter(bam.end_of, records):
            contig = record["contig"].removeprefix("chr")
            for pos, base in enumerate(
                bam.get_aligned_bases(record), start=record["start_pos"]
            ):
                if (contig, pos) in sites:
                    pileups.setdefault((sample_id, contig, pos), []).append(base)
    expected = []
    for key, bases in pileups.items():
        ref, alt = map(bases.count, sites[key[1:]])
        expected.append(
            (*key, len(bases), ref, alt, alt / (ref + alt) if ref + alt else None)
        )
    assert collect_sorted(
        streams.stream_bam_allele_counts(spark, data_dir)
    ) == approx_rows(expected)


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_interrupted_streaming_query_resumes_from_same_directory(
    spark, odd_dir, tmp_path, name
):
    query = getattr(streams, name)
    original_watch = StreamJob.watch
    should_succeed = iter([True, False])

    def fail_on_second_watch(job, input_dir):
        if not next(should_succeed):
            raise RuntimeError("stopped by the test")
        return original_watch(job, input_dir)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ), scratch_scope(spark):
        patch.setattr(StreamJob, "watch", fail_on_second_watch)
        query(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        query(spark, odd_dir, str(tmp_path)).toArrow(), query(spark, odd_dir).toArrow()
    )
