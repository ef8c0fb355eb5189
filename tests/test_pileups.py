"""Test pileup callbacks and row-level alignment validation."""

import pytest
from pyspark.sql.functions import array, struct

from karyoflow.functions.ratios import log_ratio
from karyoflow.operators.depth import pair_depth_at
from karyoflow.operators.pileups import (
    count_reads,
    flat_map_pileups,
    flat_map_pileups_in_python,
    pair_pileups,
)
from karyoflow.operators.range_join import LocusIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.plans.quality import validate_alignments
from karyoflow.sources.fasta import parse_genome_records
from karyoflow.sources.tables import SCHEMAS
from tests.support.compare import collect_sorted
from tests.support.frames import (
    LOCI_SCHEMA,
    NORMAL,
    TUMOR,
    alignments,
    make_single_pair_cohort,
    read,
)


@pytest.fixture
def reads(spark):
    tumor_reads = [read(TUMOR, cigar="1M1D1M", seq="Ag", qual="I5")] * 3000
    return mapped_reads(
        alignments(
            spark, [*tumor_reads, read(NORMAL, start_pos=2, cigar="1S2M", seq="TCN")]
        )
    )


@pytest.fixture
def loci(spark):
    return create_local_dataframe(spark, [("1", pos) for pos in range(6)], LOCI_SCHEMA)


def test_logr_callback_matches_builtin(spark, reads, loci):
    def callback(tumor, normal, _):
        depths = count_reads(tumor), count_reads(normal)
        return array(struct(log_ratio(*depths), *depths))

    result_df = flat_map_pileups(
        pair_pileups(reads, loci, make_single_pair_cohort(spark)), callback
    )
    assert collect_sorted(result_df) == collect_sorted(
        pair_depth_at(reads, LocusIndex(loci), make_single_pair_cohort(spark))
    )


def test_python_callback_receives_aggregated_and_empty_pileups(spark, reads, loci):
    def callback(tumor, normal, genome_base):
        for element in tumor + normal:
            if element["base"] != genome_base:
                yield {**element, "sizes": f"{len(tumor)}/{len(normal)}"}

    genome = parse_genome_records(
        create_local_dataframe(spark, [(1, ">1\nACGT")], SCHEMAS["fasta_records"])
    )
    pileups = pair_pileups(reads, loci, make_single_pair_cohort(spark), genome)
    result_df = flat_map_pileups_in_python(
        pileups, callback, "base string, base_quality int, n_reads long, sizes string"
    )
    assert collect_sorted(result_df) == [
        (TUMOR, "1", 1, None, None, 3000, "1/0"),
        (TUMOR, "1", 2, "C", None, 1, "1/1"),
        (TUMOR, "1", 3, None, None, 1, "0/1"),
    ]


def test_validation_accepts_or_quarantines_rows_unchanged(spark, tmp_path):
    valid_rows = [
        read(contig="chr1"),
        read(flag=4, cigar="*"),
        read(NORMAL, "anywhere"),
    ]
    invalid_rows = {
        "no_position": read(start_pos=-1, cigar=None),
        "bad_cigar": read(contig="2", cigar="10S"),
        "unknown_contig": read(contig="2"),
        "overrun": read(start_pos=1, seq="A"),
        "bad_seq": read(seq="A", qual="II"),
        "bad_qual": read(qual="I"),
    }
    input_df = alignments(spark, [*valid_rows, *invalid_rows.values()])
    validate_alignments(
        input_df,
        create_local_dataframe(spark, [(TUMOR, "1", 10)], SCHEMAS["contig_dicts"]),
        str(tmp_path),
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/accepted").drop("verdict")
    ) == collect_sorted(alignments(spark, valid_rows))
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert {row.verdict: row[:-1] for row in quarantined} == {
        verdict: tuple(row.values()) for verdict, row in invalid_rows.items()
    }
