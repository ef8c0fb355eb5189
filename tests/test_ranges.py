"""Test range joins and interval operations against explicitly enumerated positions."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from karyoflow.operators.depth import depth_at, pair_depth_at
from karyoflow.operators.intervals import UNBOUNDED_END, merge_ranges
from karyoflow.operators.ordering import TILE_SIZE
from karyoflow.operators.range_join import (
    LocusIndex,
    RangeIndex,
    join_distinct_overlaps,
)
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.plans.coverage import depth_track
from tests.support.compare import collect_sorted
from tests.support.frames import (
    LOCI_SCHEMA,
    NORMAL,
    RANGES_SCHEMA,
    TUMOR,
    alignments,
    make_single_pair_cohort,
    read,
)

few_examples_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
tile_boundary_ranges = st.lists(
    st.builds(
        lambda contig, start, width: (contig, start, start + width),
        st.sampled_from("12"),
        st.integers(TILE_SIZE - 25, TILE_SIZE + 15),
        st.integers(0, 12),
    ),
    min_size=8,
    max_size=20,
    unique=True,
)


def expand_to_positions(ranges):
    return [
        (contig, pos) for contig, start, end, *_ in ranges for pos in range(start, end)
    ]


def ranges_to_reads(spark, ranges, sample_id=TUMOR):
    rows = [
        read(sample_id, contig, start, f"{end - start}M")
        for contig, start, end in ranges
    ]
    return mapped_reads(alignments(spark, rows))


@few_examples_settings
@given(ranges=tile_boundary_ranges)
def test_merged_ranges_cover_each_position_once_and_are_not_adjacent(spark, ranges):
    merged = collect_sorted(
        merge_ranges(create_local_dataframe(spark, ranges * 2, RANGES_SCHEMA))
    )
    assert expand_to_positions(merged) == sorted(set(expand_to_positions(ranges)))
    assert all(
        left[0] != right[0] or left[2] < right[1]
        for left, right in zip(merged, merged[1:])
    )
    assert sum(row[3] for row in merged) == 2 * sum(
        start < end for _, start, end in ranges
    )


@few_examples_settings
@given(ranges=tile_boundary_ranges, bin_width=st.sampled_from([1, 7, 512]))
def test_range_join_and_sweep_line_depths_match(spark, ranges, bin_width):
    expected = Counter(expand_to_positions(ranges))
    reads = ranges_to_reads(spark, ranges)
    loci = create_local_dataframe(
        spark,
        expand_to_positions(
            [(contig, TILE_SIZE - 30, TILE_SIZE + 30) for contig in "112"]
        ),
        LOCI_SCHEMA,
    )
    joined = collect_sorted(depth_at(reads, LocusIndex(loci, bin_width=bin_width)))
    assert {(contig, pos): depth for _, contig, pos, depth in joined} == expected
    runs = collect_sorted(depth_track(reads).drop("sample_id"))
    assert {
        locus: run[3] for run in runs for locus in expand_to_positions([run])
    } == expected


def test_constant_depth_run_spans_multiple_tiles(spark):
    reads = ranges_to_reads(
        spark,
        [
            ("1", 5, 2 * TILE_SIZE),
            ("1", 2 * TILE_SIZE, 4 * TILE_SIZE + 1),
            ("1", 3 * TILE_SIZE, 3 * TILE_SIZE + 2),
        ],
    )
    assert collect_sorted(depth_track(reads), "start_pos", "end_pos", "depth") == [
        (5, 3 * TILE_SIZE, 1),
        (3 * TILE_SIZE, 3 * TILE_SIZE + 2, 2),
        (3 * TILE_SIZE + 2, 4 * TILE_SIZE + 1, 1),
    ]


def test_range_index_returns_each_overlap_once_for_any_width(spark):
    ranges = [("1", 1020, 1020 + 10**power) for power in range(0, 19, 3)] + [
        ("1", 0, UNBOUNDED_END),
        ("2", 0, 9),
        ("1", 7, 7),
    ]
    spans = [
        ("1", start, start + width)
        for start in (0, 1019, TILE_SIZE - 5, 2**30 - 1, 2**41)
        for width in (1, 2, 5000)
    ]
    result_df = RangeIndex(
        create_local_dataframe(spark, ranges, RANGES_SCHEMA)
    ).overlapping(create_local_dataframe(spark, spans, RANGES_SCHEMA))
    assert collect_sorted(
        result_df, "start_pos", "end_pos", "range_start", "range_end"
    ) == sorted(
        (start, end, range_start, range_end)
        for contig, start, end in spans
        for range_contig, range_start, range_end in ranges
        if contig == range_contig and max(start, range_start) < min(end, range_end)
    )


def test_read_overlapping_multiple_ranges_is_returned_once(spark):
    ranges = [
        ("1", TILE_SIZE + start, TILE_SIZE + end)
        for start, end in [(-9, -4), (-9, -4), (-7, -6), (-5, 3), (1, 2), (8, 9)]
    ]
    spans = [
        ("1", TILE_SIZE + start, TILE_SIZE + start + width)
        for start in range(-14, 12)
        for width in (1, 4, 30)
    ] * 2
    result_df = join_distinct_overlaps(
        create_local_dataframe(spark, spans, RANGES_SCHEMA),
        create_local_dataframe(spark, ranges, RANGES_SCHEMA),
    )
    covered = set(expand_to_positions(ranges))
    assert collect_sorted(result_df) == sorted(
        span for span in spans if covered.intersection(expand_to_positions([span]))
    )


def test_swapping_samples_negates_logr(spark):
    high_coverage = [("1", 0, 4), ("1", 1, 4), ("1", 2, 4), ("1", 2, 4)]
    low_coverage = [("1", 0, 3)]
    loci = LocusIndex(
        create_local_dataframe(spark, expand_to_positions([("1", 0, 5)]), LOCI_SCHEMA)
    )

    def compute_logr(tumor, normal):
        reads = ranges_to_reads(spark, tumor, TUMOR).union(
            ranges_to_reads(spark, normal, NORMAL)
        )
        return [
            value
            for _, value in collect_sorted(
                pair_depth_at(reads, loci, make_single_pair_cohort(spark)),
                "pos",
                "log_r",
            )
        ]

    assert compute_logr(high_coverage, low_coverage) == [0, 1, 2, None]
    assert compute_logr(low_coverage, high_coverage) == [0, -1, -2, None]
    assert compute_logr(high_coverage, high_coverage) == [0, 0, 0, 0]
