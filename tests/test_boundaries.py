"""Boundary-value tests for each job, using tiny studies with hand-computed expected results."""

import pytest

from karyoflow.queries import alleles, catalog, coverage, logr, quality, steps
from tests.support import bam, odd_study
from tests.support.compare import approx_rows, collect_sorted
from tests.support.frames import NOON, NORMAL, TUMOR, read, vcf_line

SAMPLE_SHEET = [(NORMAL, 7, "normal", None, "XY"), (TUMOR, 7, "tumor", NORMAL, "XX")]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, reads=(), vcf=(), **tables):
        tables = {
            "sample_sheet": SAMPLE_SHEET,
            "aligned_reads": [tuple(row.values()) for row in reads],
            **tables,
        }
        odd_study.write(
            tmp_path,
            {
                "vcf_lines": [("a.vcf", n, line) for n, line in enumerate(vcf, 1)],
                **tables,
            },
        )
        return collect_sorted(query(spark, str(tmp_path)))

    return run_query


def make_pileup(sample_id, pos, bases, contig="1", **overrides):
    return [read(sample_id, contig, pos, "1M", seq=base, **overrides) for base in bases]


def make_paired_pileups(sample_ids, bases_by_pos):
    """Build reads for two samples from one pair of base strings per position, starting at position 0."""
    return [
        row
        for pos, pair in enumerate(bases_by_pos)
        for n in (0, 1)
        for row in make_pileup(sample_ids[n], pos, pair[n])
    ]


def test_record_count_includes_pair_without_reads(run):
    reads = [
        *make_pileup(TUMOR, 0, "A"),
        *make_pileup(NORMAL, 0, "A"),
        *make_pileup(TUMOR, 1, "A"),
    ]
    sample_sheet = [
        *SAMPLE_SHEET,
        (4, 8, "tumor", 3, None),
        (5, 9, "tumor", None, None),
    ]
    actual = run(
        steps.record_count, reads, [vcf_line("1", 1, "AAA")], sample_sheet=sample_sheet
    )
    assert actual == [(TUMOR, 2, 1), (4, 0, 0)]


def test_strip_chr_covers_all_eight_inputs(run):
    assert run(
        steps.strip_chr,
        [read(contig="chr1"), read(contig="chr1"), read(contig=None)],
        [vcf_line("Chr2", 1), "chr9 cut off"],
        array_genotypes=[(NORMAL, "chrchr3", 0, 1)],
        bam_files=[
            (1, TUMOR, "a.bam", bam.encode([("chr4", 9)], []), NOON),
            (2, TUMOR, "b.bam", b"", NOON),
        ],
        capture_targets=[(1, "5", 0, 1, None)],
        contig_dicts=[(NORMAL, "chr6", 9)],
        fasta_records=[(1, ">chr7:0-1 note\nA"), (2, "untitled")],
        loci_lines=[("a.txt", 1, "chr8:1-2, chr8, 8:5-3")],
    ) == [
        ("aligned_reads", "chr1", 2, "1"),
        ("array_genotypes", "chrchr3", 1, "chr3"),
        ("bam_files", "chr4", 1, "4"),
        ("capture_targets", "5", 1, "5"),
        ("contig_dicts", "chr6", 1, "6"),
        ("fasta_records", "chr7", 1, "7"),
        ("loci_lines", "chr8", 2, "8"),
        ("vcf_lines", "Chr2", 1, "Chr2"),
    ]


def test_infer_sex_at_y_ratio_threshold(run):
    targets = [
        (1, "1", 0, 5, None),
        (2, "2", 0, 5, None),
        (3, "chrX", 0, 5, None),
        (4, "Y", 0, 5, None),
    ]
    reads = [
        *make_pileup(NORMAL, 0, "A" * 20),
        *make_pileup(TUMOR, 0, "A" * 22),
        *make_pileup(NORMAL, 4, "A" * 5, "X"),
    ]
    reads += [
        *make_pileup(NORMAL, 0, "A", "Y"),
        *make_pileup(TUMOR, 0, "A", "Y"),
        *make_pileup(TUMOR, 5, "A", "Y"),
    ]
    assert run(quality.infer_sex, reads, capture_targets=targets) == approx_rows(
        [(NORMAL, 0.5, 0.1, "XY", "XY", False), (TUMOR, 0.0, 1 / 11, "XX", "XX", False)]
    )


def test_sample_concordance_at_genotype_thresholds(run):
    # (normal, tumor) genotypes by position: (1, 1), (0, 2), (0, 1), (no call, 0).
    bases_by_pos = [
        ("A" * 9 + "C", "A" + "C" * 9),
        ("A" * 10, "C" * 10),
        ("A" * 10 + "C", "AC" * 5),
        ("A" * 9, "A" * 10),
    ]
    reads = make_paired_pileups((NORMAL, TUMOR), bases_by_pos)
    actual = run(
        quality.sample_concordance, reads, [vcf_line("1", pos) for pos in (1, 2, 3, 4)]
    )
    assert actual == approx_rows([(NORMAL, TUMOR, 3, 1, 1, 1 / 3, True, True)])


def test_contamination_includes_sites_at_baf_threshold(run):
    bases_by_pos = ["AA" + "C" * 8, "AAA" + "C" * 8, "C" * 9, "C" * 20, "C" * 10]
    lines = [
        vcf_line("1", pos, info=info)
        for pos, info in enumerate(["AF=0.5"] * 3 + ["AF=0.75", "."], 1)
    ]
    reads = [
        row
        for pos, bases in enumerate(bases_by_pos)
        for row in make_pileup(TUMOR, pos, bases)
    ]
    assert run(quality.contamination_estimate, reads, lines) == approx_rows(
        [(TUMOR, 2, 2, 10.0, 0.2)]
    )


def test_somatic_candidates_at_each_threshold(run):
    tumor, normal = "CCC" + "A" * 27, "C" + "A" * 49
    bases_by_pos = [
        (tumor, normal),
        (tumor + "A", normal),
        (tumor, normal[:-1]),
        ("GGG", "A" * 10),
        ("GGG", "A" * 9),
    ]
    reads = make_paired_pileups((TUMOR, NORMAL), bases_by_pos)
    reads += [
        *make_pileup(TUMOR, 5, "TT"),
        *make_pileup(TUMOR, 5, "T", mapq=19),
        *make_pileup(NORMAL, 5, "A" * 10),
    ]
    assert run(
        alleles.somatic_candidates,
        reads,
        [vcf_line("1", 1)],
        fasta_records=[(1, ">1\naaaaaa")],
    ) == [
        (TUMOR, "1", 0, "C", "A", 3, 30, 1, 50, True),
        (TUMOR, "1", 3, "G", "A", 3, 3, 0, 10, False),
    ]


def test_nearest_target_at_boundaries_and_ties(run):
    targets = [
        (5, "1", 10, 20, "left"),
        (3, "1", 29, 40, None),
        (1, "1", 24, 24, "empty"),
    ]
    lines = [*(vcf_line("1", pos + 1) for pos in (9, 19, 20, 24)), vcf_line("2", 1)]
    assert run(catalog.nearest_target, vcf=lines, capture_targets=targets) == [
        ("1", 9, 5, "left", 1),
        ("1", 19, 5, "left", 0),
        ("1", 20, 5, "left", 1),
        ("1", 24, 3, None, 5),
        ("2", 0, None, None, None),
    ]


def test_fragments_are_counted_once_at_base_quality_threshold(run):
    # Phred+33 encodes quality 20 as "5" and quality 19 as "4".
    base_calls = ["aA5", "aA5", "bC5", "bA4", "cA5", "cC5", "dG5", "eC4", "fC5"]
    reads = [
        read(cigar="1M", read_name=name, seq=base, qual=qual)
        for name, base, qual in base_calls
    ]
    actual = run(alleles.fragment_allele_counts, reads, [vcf_line("1", 1)])
    assert actual == approx_rows([(TUMOR, "1", 0, 1, 2, 1, 1, 2 / 3)])


def test_target_coverage_counts_uncovered_bases(run):
    reads = [
        *[read(start_pos=8, cigar="4M")] * 9,
        read(start_pos=11, cigar="1M1D"),
        read(start_pos=14),
    ]
    actual = run(
        coverage.target_coverage,
        reads,
        capture_targets=[(1, "1", 10, 14, None), (2, "2", 0, 1, None)],
    )
    assert actual == approx_rows(
        [(TUMOR, 1, 10, 5.0, 0, 10, 1), (TUMOR, 2, 0, 0.0, 0, 0, 0)]
    )


def test_sex_adjustment_uses_matched_normal_sex(run):
    reads = [
        row
        for contig in "1Xy"
        for row in make_pileup(TUMOR, 0, "AA", contig)
        + make_pileup(NORMAL, 0, "A", contig)
    ]
    assert run(
        logr.sex_adjusted_logr, reads, [vcf_line(contig, 1) for contig in "1Xy"]
    ) == [
        (TUMOR, "1", 0, "XY", 1.0, 1.0),
        (TUMOR, "X", 0, "XY", 1.0, 0.0),
        (TUMOR, "y", 0, "XY", 1.0, 0.0),
    ]


def test_mark_duplicates_matches_on_unclipped_ends(run):
    # Phred+33 encodes quality 15 as "0" and quality 14 as "/".
    reads = [
        *[read(read_name="a", start_pos=10, cigar="2M", qual="0/", flag=1024)] * 2,
        read(read_name="a", start_pos=50, cigar="2M", flag=16),
        read(read_name="b", start_pos=13, cigar="1H2S2M", qual="0"),
        read(read_name="b", start_pos=40, cigar="5S8M3S1H", flag=16),
        read(read_name="b", start_pos=90, flag=2048, qual="III"),
        read(read_name="c", start_pos=10, cigar="2M", qual="II"),
    ]
    assert run(quality.mark_duplicates, reads) == [
        (TUMOR, "a", 15, 2, "a", False),
        (TUMOR, "b", 15, 2, "a", True),
        (TUMOR, "c", 80, 1, "c", False),
    ]
