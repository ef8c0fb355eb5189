"""Test column expressions against hand-computed values."""

from pyspark.sql.functions import struct

from karyoflow.functions import cigar, contigs, ratios, text
from karyoflow.operators.sizing import create_local_dataframe


def evaluate(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_strip_chr_removes_only_one_lowercase_prefix(spark):
    cases = {
        "chr1": "1",
        "1": "1",
        "chrchr1": "chr1",
        "Chr1": "Chr1",
        "chr": "",
        "1chr": "1chr",
        None: None,
    }
    assert evaluate(spark, contigs.strip_chr("value"), cases) == list(cases.values())


def test_contig_ranks(spark):
    cases = {
        "1": 1,
        "007": 7,
        "x": 23,
        "Y": 24,
        "M": 25,
        "mT": 25,
        "1234567890": None,
        "1\n": None,
        "-1": None,
        "": None,
    }
    assert evaluate(spark, contigs.contig_rank("value"), cases) == list(cases.values())


def test_contig_order_breaks_rank_ties_by_name(spark):
    names = ["1", "2", "10", "23", "X", "x", "Y", "M", "MT", "999999999", "Un", "decoy"]
    df = create_local_dataframe(
        spark, [(name,) for name in sorted(names)], "contig string"
    )
    assert [
        row.contig for row in df.orderBy(*contigs.contig_order()).collect()
    ] == names


def test_locus_labels_round_trip(spark):
    loci = [("1", 0), ("chr1", 5), ("HLA-A*01:01", 9_999_999_999), ("", 3)]
    parsed = struct(*contigs.parse_locus_label(contigs.locus_label()))
    assert evaluate(spark, parsed, loci, "contig string, pos long") == loci


def test_cigar_lengths(spark):
    cases = {
        "100M": (100, 100),
        "8M2D12M": (22, 20),
        "3S8M2I9M4H": (17, 22),
        "5=1X4=15N1P10M": (35, 20),
    }
    lengths = struct(cigar.contig_span("value"), cigar.read_length("value"))
    assert evaluate(spark, lengths, cases) == list(cases.values())


def test_invalid_or_zero_span_cigars_do_not_consume_reference(spark):
    cases = ["", "*", "M", "10", "10m", "10M\n", "10S", "0M5I", "1234567890M", "5M3"]
    assert evaluate(
        spark, cigar.consumes_reference("value"), [*cases, "000000001D"]
    ) == [False] * len(cases) + [True]


def test_cigar_span_of_very_long_read(spark):
    expression = struct(cigar.consumes_reference("value"), cigar.contig_span("value"))
    assert evaluate(spark, expression, ["999999999N1I" * 30_000]) == [
        (True, 999_999_999 * 30_000)
    ]


def test_cigar_blocks(spark):
    blocks = evaluate(
        spark, cigar.contig_blocks("value"), ["7M", "2S3M1I0M2D4=", "2M1I" * 5000]
    )
    assert blocks[:2] == [[(0, 7, 0)], [(0, 3, 2), (3, 2, None), (5, 4, 6)]]
    assert blocks[2] == [(2 * i, 2, 3 * i) for i in range(5000)]


def test_log_ratio_uses_float_division_and_is_null_at_zero_depth(spark):
    depths = [(3, 2), (1, 2), (4, 4), (0, 1), (1, 0), (0, 0)]
    formatted = evaluate(
        spark,
        text.value_text(ratios.log_ratio()),
        depths,
        "tumor_depth long, normal_depth long",
    )
    assert formatted == ["0.5849625007211562", "-1.0", "0.0", "NA", "NA", "NA"]


def test_baf_at_genotype_thresholds_is_heterozygous(spark):
    counts = [(10, 0), (10, 1), (9, 1), (1, 9), (1, 10), (0, 0)]
    genotypes = evaluate(
        spark, ratios.alt_copies(ratios.baf()), counts, "ref_count long, alt_count long"
    )
    assert genotypes == [0, 0, 1, 1, 2, None]


def test_format_count_avoids_scientific_notation(spark):
    assert evaluate(
        spark, text.format_count("value"), [12, 120_000_000], "value long"
    ) == ["12.0", "120000000.0"]
