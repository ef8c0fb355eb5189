"""Tests that text sources and sinks preserve line order across splits and part files and never overwrite output."""

import gzip
import random

import pytest
from pyspark.sql.functions import col, lit, when

from karyoflow.errors import InvalidLociError
from karyoflow.operators.genome import CHUNK_SIZE
from karyoflow.operators.range_join import VariantIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.plans import exports, vcf_files
from karyoflow.sinks.text import write_text
from karyoflow.sinks.tracks import write_loci
from karyoflow.sources.fasta import read_genome
from karyoflow.sources.loci import read_loci
from karyoflow.sources.text import read_lines
from tests.support.compare import collect_sorted
from tests.support.frames import (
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

MANY_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
HEADER = ["##fileformat=VCFv4.2", "##INFO=<ID=INT>", "#CHROM\tPOINT"]
RECORDS = [
    vcf_line("chr1", 900 - n, info=["INT", "GENE=HINT1", "AF=0.1"][n % 3])
    for n in range(600)
]


@pytest.fixture
def catalog(tmp_path):
    path = tmp_path / "my catalog+1.vcf"
    path.write_text("\n".join([*HEADER, *RECORDS, "cut off"]) + "\n")
    return str(path)


def test_lines_are_numbered_across_splits_parts_and_compression(
    spark, configure, tmp_path
):
    configure(MANY_TASKS_CONF)
    lines = [f"{i}\r5′ " * (i % 7) for i in range(900)] + ["long" * 2000, "last"]
    (tmp_path / "a [1].txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.gz").write_bytes(
        b"".join(gzip.compress(f"{line}\n".encode()) for line in lines)
    )
    (tmp_path / "c").mkdir()
    for part, start in enumerate(range(0, len(lines), 400)):
        (tmp_path / f"c/part-{part:05}").write_bytes(
            "".join(f"{line}\n" for line in lines[start : start + 400]).encode()
        )
    assert collect_sorted(read_lines(spark, str(tmp_path))) == [
        (name, *numbered_line)
        for name in ("a [1].txt", "b.gz", "c")
        for numbered_line in enumerate(lines, start=1)
    ]


def test_line_numbers_are_stable_when_split_size_changes(spark, configure, catalog):
    configure(MANY_TASKS_CONF)
    lines = read_lines(spark, catalog)
    configure({"spark.sql.files.maxPartitionBytes": "777"})
    assert collect_sorted(lines, "line_no", "line_text") == list(
        enumerate(text_lines(catalog), start=1)
    )
    assert all(path.endswith(".parquet") for path in lines.inputFiles())


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/*.vcf")


@pytest.mark.parametrize("single_file", [False, True])
def test_outputs_are_sorted_across_part_files(spark, configure, tmp_path, single_file):
    configure(MANY_TASKS_CONF)
    number = col("id") * 7919 % 3000
    df = spark.range(3000).withColumns(
        {"number": number, "key": when(number % 3 == 0, "a/b=%").otherwise("c")}
    )
    output_names = {"a/b=%": "thirds", "c": "deep/others", "unused": "empty"}

    count = write_text(
        df,
        str(tmp_path),
        output_names,
        "key",
        ["number"],
        col("number").cast("string"),
        single_file,
    )

    assert count == 3000
    assert text_lines(tmp_path / "thirds") == [str(n) for n in range(0, 3000, 3)]
    assert text_lines(tmp_path / "deep/others") == [
        str(n) for n in range(3000) if n % 3
    ]
    assert text_lines(tmp_path / "empty") == []
    assert all(
        (tmp_path / name).is_file() == single_file for name in output_names.values()
    )
    assert single_file or len(list(tmp_path.glob("deep/others/part-*"))) > 1
    assert not list(tmp_path.glob("_staging*"))


@pytest.mark.parametrize("concurrent_writers", ["0", "2"])
def test_sort_order_is_preserved_across_spills(
    spark, configure, tmp_path, concurrent_writers
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.maxConcurrentOutputFileWriters": concurrent_writers,
        }
    )
    df = spark.range(100_000).select((col("id") * 7919 % 100_000).alias("number"))
    number = col("number")
    write_text(
        df,
        str(tmp_path),
        {key: str(key) for key in range(7)},
        number % 7,
        [number],
        number.cast("string"),
    )
    assert all(
        text_lines(tmp_path / str(key)) == [str(n) for n in range(key, 100_000, 7)]
        for key in range(7)
    )
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == concurrent_writers
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_vcf_filtering_is_idempotent(spark, configure, catalog, tmp_path, single_file):
    configure(MANY_TASKS_CONF)
    (filtered_path,) = vcf_files.write_filtered_vcf(
        spark, catalog, f"{tmp_path}/out", single_file
    )
    (refiltered_path,) = vcf_files.write_filtered_vcf(
        spark, filtered_path, f"{tmp_path}/out", single_file
    )
    assert (
        text_lines(filtered_path)
        == text_lines(refiltered_path)
        == [HEADER[0], HEADER[2], *RECORDS[2::3], "cut off"]
    )
    with pytest.raises(FileExistsError):
        vcf_files.write_filtered_vcf(spark, catalog, f"{tmp_path}/out", single_file)


def test_loci_from_vcf_resumes_after_crash_and_skips_completed_outputs(
    spark, catalog, tmp_path, stop_at_rename
):
    (tmp_path / "second.vcf").write_text(vcf_line("X", 5, "ACG", "A,T") + "\n")
    sources = [catalog, f"{tmp_path}/second.vcf"]
    output_dir = tmp_path / "out"
    with stop_at_rename(2):
        vcf_files.loci_from_vcf(spark, sources, str(output_dir))
    (completed_path,) = output_dir.glob("*.loci.txt")
    mtime_before = completed_path.stat().st_mtime_ns

    first_path, second_path = vcf_files.loci_from_vcf(spark, sources, str(output_dir))

    assert completed_path.stat().st_mtime_ns == mtime_before
    assert text_lines(first_path) == [
        f"chr1:{899 - n}-{900 - n}," for n in range(2, 600, 3)
    ]
    assert text_lines(second_path) == ["X:4-7,", "X:4-7,"]
    malformed_df = spark.read.parquet(*map(str, (output_dir / "_malformed").iterdir()))
    assert collect_sorted(malformed_df) == [("my catalog+1.vcf", 604, "cut off")]
    snapshot_before = snapshot_folder(output_dir)
    vcf_files.loci_from_vcf(spark, sources, str(output_dir))
    assert snapshot_folder(output_dir) == snapshot_before


def test_loading_variants_quarantines_malformed_lines(spark, catalog, tmp_path):
    assert vcf_files.load_variants(spark, catalog, f"{tmp_path}/out").count() == len(
        RECORDS
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("my catalog+1.vcf", 604, "cut off")
    ]


def test_loci_round_trip_and_inline_parsing(spark, tmp_path):
    ranges = [("10", 5, 9), ("2", 70, 80), ("X", 0, 1)]
    write_loci(
        create_local_dataframe(spark, ranges, RANGES_SCHEMA),
        str(tmp_path),
        {0: "loci.txt"},
        lit(0),
    )
    assert text_lines(tmp_path / "loci.txt") == ["2:70-80,", "10:5-9,", "X:0-1,"]
    loci_df = read_loci(spark, f"{tmp_path}/loci.txt", " chrY ,", strict=True)
    assert collect_sorted(loci_df, "contig", "start_pos", "end_pos") == [
        *ranges,
        ("Y", 0, None),
    ]
    with pytest.raises(InvalidLociError, match="20:300"):
        read_loci(spark, inline="20:100-200, 20:300", strict=True)


def test_read_genome_reassembles_chromosome_across_splits(spark, configure, tmp_path):
    configure({**MANY_TASKS_CONF, "spark.sql.files.maxPartitionBytes": "50000"})
    rng = random.Random(0)
    genome = {"1": "".join(rng.choices("ACGTacgtN", k=210_500)), "2": "ACGT"}
    fasta_text = "".join(
        f">chr{name} made up\r\n"
        + "".join(
            bases[offset : offset + 3] + "\r\n" for offset in range(0, len(bases), 3)
        )
        for name, bases in genome.items()
    )
    (tmp_path / "genome.fa").write_bytes(fasta_text.encode())
    assert collect_sorted(read_genome(spark, f"{tmp_path}/genome.fa")) == [
        (name, offset, bases[offset : offset + CHUNK_SIZE].upper().ljust(CHUNK_SIZE))
        for name, bases in genome.items()
        for offset in range(0, len(bases), CHUNK_SIZE)
    ]


def test_track_and_matrix_exports_match_expected_text(spark, tmp_path):
    rows = [read(TUMOR, "10", 5, "1M", seq=base) for base in "ACCC"]
    rows += [read(NORMAL, contig, 5, "1M", seq="A") for contig in ("10", "2")]
    reads = mapped_reads(alignments(spark, rows))
    cohort = make_single_pair_cohort(spark)
    sites = VariantIndex(
        create_local_dataframe(
            spark,
            [("2", 5, "A", "C"), ("10", 5, "A", "C")],
            "contig string, pos long, ref string, alt string",
        )
    )

    counts = exports.write_metrics(reads, sites, cohort, f"{tmp_path}/metrics")
    exports.write_caller_inputs(reads, sites, cohort, f"{tmp_path}/caller")
    exports.write_logr_matrix(
        exports.logr_matrix(reads, sites, cohort), cohort, str(tmp_path)
    )

    assert list(counts.values()) == [2, 2, 2]
    outputs = [marker.parent for marker in tmp_path.rglob("_SUCCESS")]
    assert {
        str(output.relative_to(tmp_path)): text_lines(output) for output in outputs
    } == {
        "metrics/2/tumor_logR.txt": ["chr2:5\tNA", "chr10:5\t2.0"],
        "metrics/2/tumor_readDepth.txt": ["chr2:5\t0.0", "chr10:5\t4.0"],
        "metrics/2/normal_readDepth.txt": ["chr2:5\t1.0", "chr10:5\t1.0"],
        "caller/2/tumor_logR.txt": ["chr2:5\tNA", "chr10:5\t2.0"],
        "caller/2/normal_logR.txt": ["chr2:5\t0.0", "chr10:5\t0.0"],
        "caller/2/tumor_BAF.txt": ["chr2:5\tNA", "chr10:5\t0.75"],
        "caller/2/normal_BAF.txt": ["chr2:5\t0.0", "chr10:5\t0.0"],
        "tumor_logR_matrix.txt": ["locus\t2", "chr2:5\tNA", "chr10:5\t2.0"],
        "normal_logR_matrix.txt": ["locus\t2", "chr2:5\t0.0", "chr10:5\t0.0"],
    }
