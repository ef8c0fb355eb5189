"""Test models and randomized algorithms for holdout accuracy, error bounds and reproducibility."""

import random

import pytest
from pyspark.sql.functions import col, when

from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.plans import models
from karyoflow.plans.quality import downsample
from karyoflow.queries import alleles, copy_number, quality
from karyoflow.sources.tables import SCHEMAS, read_table
from tests.support.brute_force import group_by_keys
from tests.support.compare import approx_rows, sort_rows, collect_sorted, run_query
from tests.support.frames import POINTS_SCHEMA


def accuracy(rows, predict):
    return sum(predict(row) == row.label for row in rows) / len(rows)


def genotype_by_rule(row):
    frequency = row.alt_count / (row.ref_count + row.alt_count)
    return (frequency >= 0.1) + (frequency > 0.9)


def state_by_rule(row):
    return "loss" if row.log_r < -0.3 else "gain" if row.log_r > 0.3 else "neutral"


def test_genotype_model(spark, data_dir):
    query = """
        SELECT sample_id, contig, pos, ref_count, alt_count, called, pos % 5 = 0
        FROM site_counts JOIN sample_sheet USING (sample_id) LEFT JOIN (
            SELECT sample_id, regexp_replace(contig, '^chr', '') AS contig, pos, min(alt_copies) AS called
            FROM array_genotypes WHERE alt_copies IN (0, 1, 2) GROUP BY 1, 2, 3 HAVING count(DISTINCT alt_copies) = 1
        ) USING (sample_id, contig, pos)
        WHERE sample_role = 'normal' AND allele_depth > 0
    """
    rows = alleles.genotype_model(spark, data_dir).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(run_query(data_dir, query))
    assert all(row.predicted in (0, 1, 2) and 0 <= row.confidence <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out and row.label is not None]
    assert (
        accuracy(held_out, lambda row: row.predicted)
        >= accuracy(held_out, genotype_by_rule) - 0.04
    )


def test_copy_state_model(spark, data_dir):
    query = """
        SELECT tumor_id, target_id, centered_log_r, ['loss', 'neutral', 'gain'][sign(copies - 2) + 2], start_pos % 5 = 0
        FROM target_points LEFT JOIN (
            SELECT sample_id AS tumor_id, target_id, min(copies) AS copies
            FROM assay_copies a GROUP BY ALL HAVING count(DISTINCT a.copies) = 1
        ) USING (tumor_id, target_id)
    """
    rows = copy_number.copy_state_model(spark, data_dir).collect()
    assert sort_rows(row[:5] for row in rows) == approx_rows(run_query(data_dir, query))
    assert all(row.predicted in models.COPY_STATES for row in rows)
    labelled = [row for row in rows if row.label is not None]
    assert (
        accuracy(labelled, lambda row: row.predicted)
        >= accuracy(labelled, state_by_rule) - 0.05
    )


def test_model_outperforms_rule_on_noisy_data_without_label_leakage(spark):
    rng = random.Random(0)
    copies = [1 + target // 60 % 3 for target in range(900)]
    rows = [
        (1, key, "1", key, key + 1, (count - 2) / 2 + rng.gauss(0, 0.35))
        for key, count in enumerate(copies)
    ]
    points = create_local_dataframe(spark, rows, POINTS_SCHEMA)
    true_labels = create_local_dataframe(
        spark, [(1, *label) for label in enumerate(copies)], SCHEMAS["assay_copies"]
    )
    corrupted_labels = true_labels.withColumn(
        "copies", when(col("target_id") % 5 == 0, 9).otherwise(col("copies"))
    )

    result = models.copy_state_model(points, true_labels)
    corrupted_result = models.copy_state_model(points, corrupted_labels)

    assert result.learned and result.n_held_out == 180
    assert result.accuracy > 0.9 > result.rule_accuracy
    assert collect_sorted(result.rows, "target_id", "predicted") == collect_sorted(
        corrupted_result.rows, "target_id", "predicted"
    )


def test_genotype_model_falls_back_to_rule_without_labels(spark):
    schema = "sample_id long, contig string, pos long, ref_count long, alt_count long"
    counts = create_local_dataframe(
        spark, [(1, "1", 1, 9, 0), (1, "1", 2, 4, 5), (1, "1", 5, 0, 1)], schema
    )
    result = models.genotype_model(
        counts, create_local_dataframe(spark, [], SCHEMAS["array_genotypes"])
    )
    assert (result.learned, result.accuracy) == (False, None)
    assert collect_sorted(result.rows, "pos", "predicted") == [(1, 0), (2, 1), (5, 2)]


def test_library_complexity_is_within_five_percent(spark, data_dir):
    query = """
        SELECT sample_id, count(*), count(DISTINCT read_name), count(DISTINCT (contig, start_pos, end_pos, flag & 16))
        FROM mapped_reads GROUP BY ALL ORDER BY ALL
    """
    estimates = collect_sorted(quality.approx_library_complexity(spark, data_dir))
    for estimate, exact in zip(estimates, run_query(data_dir, query), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_downsampling_keeps_a_quarter_of_fragments_with_all_their_reads(
    spark, data_dir, tmp_path
):
    sampled_fragments = collect_sorted(
        quality.downsample_reads(spark, data_dir, str(tmp_path))
    )
    assert set(sampled_fragments) <= set(
        run_query(
            data_dir,
            "SELECT sample_id, read_name, count(*) FROM aligned_reads GROUP BY ALL",
        )
    )

    sampled_keys = {row[:2] for row in sampled_fragments}
    query = "SELECT sample_id, grouping(contig), contig, read_name FROM aligned_reads GROUP BY 1, 4, ROLLUP (contig)"
    for (sample_id, *_), names in group_by_keys(run_query(data_dir, query), 3).items():
        assert (
            abs(
                sum((sample_id, *name) in sampled_keys for name in names)
                - len(names) / 4
            )
            <= 2.5 * len(names) ** 0.5
        )

    source_df = read_table(spark, data_dir, "aligned_reads")
    written = collect_sorted(spark.read.parquet(str(tmp_path / "reads")))
    assert written == [
        row for row in collect_sorted(source_df) if (row[1], row[0]) in sampled_keys
    ]
    assert written == collect_sorted(downsample(source_df.repartition(5), 0.25))
