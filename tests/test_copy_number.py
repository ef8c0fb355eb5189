"""Test copy-number queries that cannot be expressed in SQL against brute-force results or ground truth."""

import numpy as np
import pytest

from karyoflow.operators.cohort import Cohort, Sample
from karyoflow.operators.principal import leading_eigenvector
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.targets import Targets
from karyoflow.plans import copy_number as plans
from karyoflow.plans import denoising, purity
from karyoflow.queries import copy_number
from karyoflow.sources.fasta import parse_genome_records
from karyoflow.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.brute_force import group_by_keys
from tests.support.compare import approx_rows, collect_sorted, run_query
from tests.support.frames import POINTS_SCHEMA, alignments, read

CENTERED_POINTS_QUERY = """
    SELECT tumor_id, contig, start_pos, end_pos, target_id, centered_log_r FROM target_points ORDER BY ALL
"""


def test_segment_logr(spark, data_dir):
    expected = []
    for key, points in group_by_keys(
        run_query(data_dir, CENTERED_POINTS_QUERY), 2
    ).items():
        starts, ends, _, values = zip(*points)
        for segment_no, segment in enumerate(
            brute_force.segments(values, 0.7), start=1
        ):
            expected.append(
                (
                    *key,
                    segment_no,
                    min(starts[segment]),
                    max(ends[segment]),
                    len(values[segment]),
                    np.mean(values[segment]),
                )
            )
    assert collect_sorted(copy_number.segment_logr(spark, data_dir)) == approx_rows(
        expected
    )


def test_segment_logr_baf(spark, data_dir):
    query = "SELECT tumor_id, contig, pos, log_r, abs(baf - 0.5) FROM informative_sites ORDER BY ALL"
    expected = []
    for key, sites in group_by_keys(run_query(data_dir, query), 2).items():
        for segment in brute_force.segments(
            [(log_r, 4 * baf_deviation) for _, log_r, baf_deviation in sites], 2.3
        ):
            positions, log_r, baf_deviation = zip(*sites[segment])
            expected.append(
                (
                    *key,
                    positions[0],
                    positions[-1],
                    len(positions),
                    np.mean(log_r),
                    np.mean(baf_deviation),
                )
            )
    assert collect_sorted(copy_number.segment_logr_baf(spark, data_dir)) == approx_rows(
        expected
    )


def test_call_copy_states(spark, data_dir):
    expected = []
    for (tumor_id, _), points in group_by_keys(
        run_query(data_dir, CENTERED_POINTS_QUERY), 2
    ).items():
        states = brute_force.find_optimal_states(
            [point[3] for point in points],
            {"neutral": 0, "loss": -0.7, "gain": 0.5},
            0.37,
        )
        expected += [
            (tumor_id, *point[2:], state) for point, state in zip(points, states)
        ]
    assert collect_sorted(copy_number.call_copy_states(spark, data_dir)) == approx_rows(
        expected
    )


def compute_gc_fits(rows):
    for (tumor_id,), points in group_by_keys(rows, 1).items():
        _, gc, log_r = np.array(points).T
        design = np.vander(gc, min(len(set(gc)), 3))
        fitted = design @ np.linalg.lstsq(design, log_r)[0]
        yield from (
            (tumor_id, *point, value, point[2] - value)
            for point, value in zip(points, fitted)
        )


def test_gc_corrected_logr(spark, data_dir):
    query = """
        SELECT tumor_id, target_id, avg((genome_base IN ('G', 'C'))::INTEGER), log_r
        FROM target_points JOIN target_bases USING (target_id, contig) JOIN genome_bases USING (contig, pos)
        WHERE genome_base IN ('A', 'C', 'G', 'T')
        GROUP BY ALL
    """
    assert collect_sorted(
        copy_number.gc_corrected_logr(spark, data_dir)
    ) == approx_rows(compute_gc_fits(run_query(data_dir, query)))


def test_gc_fit_with_too_few_distinct_gc_values(spark):
    gc_counts = {
        1: [1],
        2: [1, 1, 1],
        3: [1, 7],
        4: [1, 1, 7, 7, 7],
        5: [1, 3, 7],
        6: [1, 3, 3, 7, 9],
    }
    rows = [
        (tumor_id, 10 * tumor_id + n, gc / 10, n * n / 7)
        for tumor_id, counts in gc_counts.items()
        for n, gc in enumerate(counts)
    ]
    records = [
        (
            target_id,
            f">1:{10 * target_id}-{10 * target_id + 10}\n{'G' * round(10 * gc):A<10}",
        )
        for _, target_id, gc, _ in rows
    ]
    points_df = create_local_dataframe(
        spark,
        [
            (tumor_id, target_id, "1", 10 * target_id, 10 * target_id + 10, log_r)
            for tumor_id, target_id, _, log_r in rows
        ],
        POINTS_SCHEMA,
    )
    genome = parse_genome_records(
        create_local_dataframe(spark, records, SCHEMAS["fasta_records"])
    )
    targets = Targets(points_df.drop("tumor_id", "log_r"))
    assert collect_sorted(
        denoising.gc_corrected_logr(points_df, targets, genome)
    ) == approx_rows(compute_gc_fits(rows))


def test_pca_denoised_logr(spark, data_dir):
    roles = dict(
        run_query(
            data_dir,
            "SELECT sample_id, sample_role FROM sample_sheet SEMI JOIN mapped_reads USING (sample_id)",
        )
    )
    target_ids = [
        target_id
        for (target_id,) in run_query(
            data_dir,
            "SELECT target_id FROM valid_targets JOIN autosomes USING (contig)",
        )
    ]
    counts = {row[:2]: row[2] for row in run_query(data_dir, "FROM target_counts")}
    log_counts = {
        sample_id: np.log2(
            [counts.get((sample_id, target_id), 0) + 1 for target_id in target_ids]
        )
        for sample_id in roles
    }
    profiles = {
        sample_id: values - values.mean() for sample_id, values in log_counts.items()
    }
    normals = np.array(
        [profiles[sample_id] for sample_id in roles if roles[sample_id] == "normal"]
    )
    first_component = np.linalg.svd(normals - normals.mean(axis=0))[2][0]
    residuals = {
        sample_id: profiles[sample_id] - normals.mean(axis=0)
        for sample_id in roles
        if roles[sample_id] == "tumor"
    }
    assert collect_sorted(
        copy_number.pca_denoised_logr(spark, data_dir)
    ) == approx_rows(
        (sample_id, *values)
        for sample_id, residual in residuals.items()
        for values in zip(
            target_ids,
            residual,
            residual - (residual @ first_component) * first_component,
        )
    )


@pytest.mark.parametrize("normal_ids", [[], [1, 3]])
def test_pca_without_variance_among_normals(spark, normal_ids):
    counts = {1: [2, 4, 0], 3: [8, 14, 2], 2: [5, 1, 1]}
    rows = [
        read(sample_id, "1", 100 * target_id)
        for sample_id in counts
        for target_id, count in enumerate(counts[sample_id])
        for _ in range(count)
    ]
    targets = Targets(
        create_local_dataframe(
            spark,
            [(n, "1", 100 * n, 100 * n + 5, None) for n in range(3)],
            SCHEMAS["capture_targets"],
        )
    )
    cohort = Cohort(
        spark,
        [
            Sample(2, "tumor"),
            *(Sample(normal_id, "normal") for normal_id in normal_ids),
        ],
    )
    actual = denoising.pca_denoised_logr(
        mapped_reads(alignments(spark, rows)), targets, cohort
    ).collect()
    assert len(actual) == (3 if normal_ids else 0)
    assert all(row.denoised_log_r == row.log_r != 0 for row in actual)


def assert_valid_levels(clusters_df, get_max_sse):
    for points in group_by_keys(
        collect_sorted(clusters_df, "tumor_id", "log_r", "level_no", "center"), 1
    ).values():
        values, levels, centers = np.array(points).T
        assert sorted(set(levels)) == list(range(1, min(len(set(values)), 4) + 1))
        assert (np.diff(levels) >= 0).all() and len(set(zip(values, levels))) == len(
            set(values)
        )
        assert centers == pytest.approx(
            [values[levels == level].mean() for level in levels]
        )
        assert (
            abs(values - centers)
            <= abs(values[:, None] - np.unique(centers)).min(axis=1) + 0.01
        ).all()
        assert ((values - centers) ** 2).sum() <= get_max_sse(values) + 1e-9


def test_copy_level_clusters_are_optimal(spark, data_dir):
    clusters_df = copy_number.copy_level_clusters(spark, data_dir)
    points = run_query(data_dir, "SELECT tumor_id, target_id, log_r FROM target_points")
    assert collect_sorted(clusters_df, "tumor_id", "target_id", "log_r") == approx_rows(
        points
    )
    assert_valid_levels(
        clusters_df, lambda values: brute_force.min_clustering_sse(values, 4)
    )


def test_cluster_copy_levels_with_few_close_or_many_values(spark):
    rng = np.random.default_rng(0)
    many_values = rng.choice(
        [-1, 0, 1, 2], 6000, p=[0.1, 0.85, 0.045, 0.005]
    ) + rng.normal(0, 0.1, 6000)
    log_r_by_tumor = [
        [0.0],
        [1.0, 1.0, 2.0],
        [0.0, 1e-7, 2e-7, 3e-7, 3e-7],
        many_values.tolist(),
    ]
    rows = [
        (tumor_id, target_id, "1", 0, 1, value)
        for tumor_id, values in enumerate(log_r_by_tumor)
        for target_id, value in enumerate(values)
    ]
    clusters_df = plans.cluster_copy_levels(
        create_local_dataframe(spark, rows, POINTS_SCHEMA)
    )
    assert_valid_levels(
        clusters_df, lambda values: ((values - values.round()) ** 2).sum()
    )


def test_pooled_copy_levels_are_within_ten_percent_of_optimal_sse(spark):
    rng = np.random.default_rng(2)
    tight_clusters = np.append(
        rng.choice([0, 1e-3, 2e-3], 4000) + rng.normal(0, 1e-4, 4000), 5.0
    )
    log_r_by_tumor = [
        rng.normal(0, 0.4, 4000),
        rng.standard_cauchy(4000).clip(-9, 9),
        tight_clusters,
    ]
    rows = [
        (tumor_id, target_id, "1", 0, 1, value)
        for tumor_id, values in enumerate(log_r_by_tumor)
        for target_id, value in enumerate(values)
    ]
    clusters_df = plans.cluster_copy_levels(
        create_local_dataframe(spark, rows, POINTS_SCHEMA)
    )
    assert_valid_levels(
        clusters_df, lambda values: 1.1 * brute_force.min_clustering_sse(values, 4)
    )


def test_leading_eigenvector_matches_svd_for_wide_matrix(spark):
    matrix = np.random.default_rng(3).normal(size=(12, 5000))
    entries = [(row, column, value) for (row, column), value in np.ndenumerate(matrix)]
    matrix_df = create_local_dataframe(
        spark, entries, "target long, column int, value double"
    )
    eigenvalue, eigenvector = leading_eigenvector(matrix_df, "target", 5000)
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    assert (eigenvalue, abs(eigenvector @ components[0])) == pytest.approx(
        (singular_values[0] ** 2, 1), rel=1e-10
    )


def test_assigns_integer_copy_numbers_to_every_segment(spark, data_dir):
    segments_df = copy_number.allele_specific_copy_number(spark, data_dir)
    rows = collect_sorted(
        segments_df,
        "tumor_id",
        "purity",
        "ploidy",
        "n_sites",
        "major_copies",
        "minor_copies",
    )
    sites_per_fit = [
        (fit[0], sum(segment[0] for segment in segments))
        for fit, segments in group_by_keys(rows, 3).items()
    ]
    assert sites_per_fit == run_query(
        data_dir,
        "SELECT tumor_id, count(*) FROM informative_sites GROUP BY 1 ORDER BY 1",
    )
    assert all(
        0 < tumor_purity <= 1 and major >= minor >= 0
        for _, tumor_purity, _, _, major, minor in rows
    )


def fit_simulated(spark, ground_truth, depth=35):
    rng = np.random.default_rng(1)
    rows = []
    for tumor_id, (tumor_purity, contig_copies) in ground_truth.items():
        for contig, copies in enumerate(contig_copies, start=1):
            for pos in range(200):
                ref, alt = rng.poisson(
                    depth * (1 - tumor_purity + tumor_purity * rng.permutation(copies))
                ).tolist()
                rows.append(
                    (
                        tumor_id,
                        str(contig),
                        pos,
                        ref + alt,
                        int(rng.poisson(60)),
                        ref,
                        alt,
                    )
                )
    counts_schema = "tumor_depth long, normal_depth long, tumor_ref_count long, tumor_alt_count long"
    sites_df = create_local_dataframe(
        spark, rows, f"tumor_id long, contig string, pos long, {counts_schema}"
    )
    segments = purity.allele_specific_copy_number(
        plans.segment_logr_baf(sites_df)
    ).collect()
    assert sum(segment.n_sites for segment in segments) == len(rows)
    return segments


NEAR_DIPLOID = [(1, 1)] * 6 + [(1, 0), (2, 1), (2, 0), (1, 0), (3, 1), (2, 1)]


def test_recovers_purity_ploidy_and_copy_numbers_of_simulated_tumors(spark):
    near_tetraploid = [(2, 2)] * 4 + [
        (2, 1),
        (2, 1),
        (2, 0),
        (3, 2),
        (3, 1),
        (1, 1),
        (2, 1),
        (4, 2),
    ]
    near_hexaploid = [(3, 3)] * 5 + [
        (4, 3),
        (3, 2),
        (4, 2),
        (5, 3),
        (4, 0),
        (3, 2),
        (5, 2),
    ]
    ground_truth = {
        1: (0.45, NEAR_DIPLOID),
        2: (0.9, NEAR_DIPLOID),
        3: (0.7, near_tetraploid),
        4: (1.0, [(1, 1)] * 12),
    }
    ground_truth[5] = (0.8, near_hexaploid)
    for segment in fit_simulated(spark, ground_truth):
        tumor_purity, contig_copies = ground_truth[segment.tumor_id]
        assert (segment.major_copies, segment.minor_copies) == contig_copies[
            int(segment.contig) - 1
        ]
        assert segment.purity == pytest.approx(tumor_purity, abs=0.03)
        assert segment.ploidy == pytest.approx(
            np.sum(contig_copies) / len(contig_copies), abs=0.1
        )
        assert segment.goodness_of_fit > 0.9
        assert not segment.at_search_limit and (
            segment.tumor_id == 5 or not segment.is_ambiguous
        )


def test_recovers_low_purity_tumor_and_flags_out_of_range_ploidy(spark):
    high_ploidy = [(5, 4)] * 4 + [
        (8, 0),
        (9, 0),
        (7, 1),
        (6, 3),
        (5, 0),
        (7, 2),
        (4, 4),
        (6, 1),
    ]
    for segment in fit_simulated(
        spark, {1: (0.15, NEAR_DIPLOID), 2: (0.9, high_ploidy * 2)}, depth=100
    ):
        if segment.tumor_id == 1:
            assert segment.purity == pytest.approx(0.15, abs=0.02)
            assert (segment.major_copies, segment.minor_copies) == NEAR_DIPLOID[
                int(segment.contig) - 1
            ]
        else:
            assert segment.at_search_limit or segment.is_ambiguous
