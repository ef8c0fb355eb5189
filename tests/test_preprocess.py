"""Test the preprocessing job end to end through the Python API and the CLI."""

import json
import math
from collections import Counter

import pytest

from karyoflow import cli
from karyoflow.errors import DamagedFileError, InvalidLociError
from karyoflow.plans.preprocess import PreprocessOptions, preprocess
from karyoflow.queries import bam as queries
from karyoflow.queries import steps
from karyoflow.sinks.tracks import LOGR_OUTPUT
from tests.support import bam
from tests.support.compare import approx_rows, collect_sorted, run_query
from tests.support.frames import read, snapshot_folder, text_lines, vcf_line

CONTIGS = [("chrX", 100), ("chr10", 100), ("chr2", 100)]
LOCI = "2:10-13, 2:11-12, 2:50-50, 10:5-6, X:7-8, X:90-91"
LINES = [
    "chr2:10\t0.5849625007211562\t3.0\t2.0",
    "chr2:11\t0.0\t2.0\t2.0",
    "chr2:12\t-1.0\t1.0\t2.0",
    "chr10:5\tNA\t1.0\t0.0",
    "chrX:7\tNA\t0.0\t1.0",
]


@pytest.fixture
def folder(tmp_path):
    """Write a tumor BAM with a duplicate, a deletion and an unmapped read, and a normal BAM with a soft clip."""
    samples = {
        "tumor": [
            ("2", 10, "3M", 0),
            ("2", 10, "1M", 1024),
            ("2", 9, "1M1D1M", 0),
            ("2", 10, "3M", 4),
            ("10", 5, "1M", 0),
        ],
        "normal": [("2", 10, "3M", 0), ("2", 10, "2S3M", 0), ("X", 7, "1M", 0)],
    }
    for name, rows in samples.items():
        records = [
            read(0, "chr" + contig, start, cigar, flag=flag)
            for contig, start, cigar, flag in rows
        ]
        (tmp_path / f"{name}.bam").write_bytes(bam.encode(CONTIGS, records))
    return tmp_path


def run(spark, folder, out_dir="out", **options):
    report = preprocess(
        spark,
        f"{folder}/tumor*.bam",
        f"{folder}/normal.bam",
        f"{folder}/{out_dir}",
        PreprocessOptions(**options),
    )
    lines = text_lines(folder / out_dir / LOGR_OUTPUT)
    assert report.n_rows == len(lines)
    return report, lines


def test_accepts_inline_loci_and_refuses_to_overwrite(spark, folder):
    assert run(spark, folder, loci=LOCI)[1] == LINES
    before = snapshot_folder(folder)
    with pytest.raises(FileExistsError):
        run(spark, folder, loci="X")
    assert snapshot_folder(folder) == before


def test_defaults_to_whole_genome_without_loci(spark, folder):
    expected = ["chr2:9\tNA", *("\t".join(line.split("\t")[:2]) for line in LINES)]
    assert run(spark, folder, with_depths=False)[1] == expected


def test_contig_lengths_from_sequence_dict_or_reads(spark, folder):
    (folder / "genome.dict").write_text("@HD\tVN:1.6\n@SQ\tSN:2\tLN:11\n")
    assert (
        run(spark, folder, "a", sequence_dict=f"{folder}/genome.dict")[1][1:]
        == LINES[:1]
    )
    assert run(spark, folder, "b", lengths_from_reads=True)[1][1:] == [
        *LINES[:3],
        LINES[4],
    ]


def test_catalog_run_reports_quarantined_records_and_reuses_loci_file(spark, folder):
    records = [
        ("chr2", 11, "AC"),
        ("2", 13, "A", "C", "INT"),
        ("X", 8, "A" * 94),
        ("7", 1),
        ("10", 6, "A", "C,G"),
    ]
    (folder / "catalog.vcf").write_text(
        "\n".join(["#CHROM", *(vcf_line(*record) for record in records), "cut off"])
    )
    (folder / "tumor2.bam").write_bytes((folder / "tumor.bam").read_bytes()[:-1])

    report, lines = run(spark, folder, vcf=f"{folder}/catalog.vcf")

    assert lines == [LINES[0], LINES[1], LINES[3]]
    loci_file = folder / "out/catalog_loci.txt"
    assert text_lines(loci_file) == [
        "chr2:10-12,",
        "X:7-101,",
        "7:0-1,",
        "10:5-6,",
        "10:5-6,",
    ]
    assert collect_sorted(
        spark.read.parquet(report.set_aside), "problem", "detail"
    ) == [
        ("damaged_file", "no end-of-file block"),
        ("malformed_line", "cut off"),
        ("overrun", "X:7-101"),
        ("unknown_contig", "7:0-1"),
    ]
    assert sum(report.n_set_aside.values()) == 4

    (folder / "catalog.vcf").write_text("#CHROM\n")
    assert (
        run(spark, folder, "again", vcf=folder / "catalog.vcf", loci_file=loci_file)[1]
        == lines
    )


def test_restart_after_writing_loci_file_still_reports_malformed_lines(
    spark, folder, stop_at_rename
):
    (folder / "catalog.vcf").write_text(vcf_line("2", 11) + "\ncut off")
    with stop_at_rename(2):
        run(spark, folder, vcf=f"{folder}/catalog.vcf")
    assert (folder / "out/catalog_loci.txt").exists()
    report, lines = run(spark, folder, vcf=f"{folder}/catalog.vcf")
    assert report.n_set_aside["malformed_line"] == 1 and lines == LINES[:1]


def test_reads_sam_bam_and_bgzipped_catalog_from_default_viewfs(
    spark, configure, folder
):
    records = [
        (0, "2", 11, "3M"),
        (0, "chr2", 11, "2S3M"),
        (4, "*", 0, "*"),
        (0, "2", 11, "broken"),
    ]
    lines = [
        "\t".join(map(str, ["r", *record[:3], 60, record[3], "*", 0, 0, "A", "*"]))
        for record in records
    ]
    (folder / "normal.sam").write_text("\n".join(["@HD\tVN:1.6", *lines, "cut off"]))
    catalog = "\n".join([vcf_line("2", 11, "AAA"), vcf_line("2", 14)])
    (folder / "catalog.vcf.bgz").write_bytes(bam.compress(catalog.encode(), 9))
    configure(
        {
            "fs.viewfs.mounttable.lab.link./study": folder.as_uri(),
            "fs.defaultFS": "viewfs://lab/",
        }
    )
    report = preprocess(
        spark,
        "/study/tumor.bam",
        "/study/normal.sam",
        "/study/out",
        PreprocessOptions(vcf="/study/*.vcf.bgz"),
    )
    assert text_lines(folder / "out" / LOGR_OUTPUT) == LINES[:3]
    assert collect_sorted(
        spark.read.parquet(report.set_aside), "problem", "line_no"
    ) == [
        ("faulty_alignment", 5),
        ("faulty_alignment", 6),
        ("overrun", 2),
    ]


@pytest.mark.parametrize("content", [b"not\na catalog", bytes(range(256))])
def test_raises_on_unreadable_catalog(spark, folder, content):
    (folder / "catalog.vcf").write_bytes(content)
    with pytest.raises(DamagedFileError):
        run(spark, folder, vcf=f"{folder}/catalog.vcf")


@pytest.mark.parametrize("token", ["2:9-3", "7:1-2", "2:99-101"])
def test_strict_mode_reports_invalid_token_and_writes_no_output(spark, folder, token):
    with pytest.raises(InvalidLociError, match=token):
        run(spark, folder, loci=f"X, {token}", strict=True)
    assert not (folder / "out").exists()


def test_raises_when_sample_has_no_intact_file(spark, folder):
    (folder / "normal.bam").write_bytes(b"")
    with pytest.raises(DamagedFileError):
        run(spark, folder)


def test_cli_preprocess(spark, folder, capsys):
    (folder / "loci.txt").write_text(LOCI.replace(" ", "\n  ") + ",\n\n")
    arguments = f"preprocess --tumor {folder}/tumor.bam --normal {folder}/normal.bam --loci-file {folder}/loci.txt"
    cli.main([*arguments.split(), "--out-dir", f"{folder}/out"])
    assert json.loads(capsys.readouterr().out)["n_rows"] == len(LINES)
    assert text_lines(folder / "out" / LOGR_OUTPUT) == LINES

    with pytest.raises(SystemExit, match="1"):
        cli.main([*arguments.split(), "--out-dir", f"{folder}/out"])
    assert "refusing to overwrite" in capsys.readouterr().err


def test_cli_cohort(spark, folder, capsys):
    (folder / "files.csv").write_text(
        f"file_id,sample_id,path\n1,5,{folder}/tumor.bam\n2,4,file://{folder}/normal.bam\n"
    )
    (folder / "sheet.csv").write_text(
        "sample_id,case_id,sample_role,normal_id,sex\n4,1,normal,,\n5,1,tumor,4,\n6,1,tumor,4,\n"
    )
    cli.main(
        f"cohort --files {folder}/files.csv --sample-sheet {folder}/sheet.csv --out-dir {folder}/out".split()
    )
    assert json.loads(capsys.readouterr().out)["skipped_pairs"] == [6]
    assert text_lines(folder / "out/5" / LOGR_OUTPUT)[1:] == LINES


def test_cli_loci_filter_vcf_and_ingest(spark, folder, capsys):
    def run_cli(arguments):
        cli.main(arguments.split())
        return json.loads(capsys.readouterr().out)

    lines = [vcf_line("1", 5, info="INT"), vcf_line("1", 6, info="GENE=HINT1")]
    (folder / "a.vcf").write_text("\n".join(lines))
    (folder / "files.csv").write_text(
        f"file_id,sample_id,path\n1,5,{folder}/tumor.bam\n2,5,{folder}/a.vcf\n"
    )

    (loci_path,) = run_cli(
        f"loci {folder}/a.vcf --intron-match flag --out-dir {folder}/loci"
    )["outputs"]
    (filtered_path,) = run_cli(
        f"filter-vcf {folder}/a.vcf --parts --intron-match flag --out-dir {folder}/vcf"
    )["outputs"]

    assert (text_lines(loci_path), text_lines(filtered_path)) == (["1:5-6,"], lines[1:])
    assert run_cli(f"ingest --files {folder}/files.csv --out-dir {folder}/reads") == {
        "n_files": 2,
        "n_damaged": 1,
    }


def expected_lines(data_dir, spans):
    def genome_sort_key(locus):
        name = locus[0]
        return (
            int(name)
            if name.isdigit()
            else {"X": 23, "Y": 24, "M": 25, "MT": 25}.get(name.upper(), math.inf)
        ), locus

    lengths, depths = {}, {}
    for _, sample_id, contigs, records in bam.read_intact_files(data_dir):
        for name, length in contigs:
            key = sample_id, name.removeprefix("chr")
            lengths[key] = max(length, lengths.get(key, 0))
        depths.setdefault(sample_id, Counter()).update(
            (record["contig"].removeprefix("chr"), pos)
            for record in filter(bam.end_of, records)
            for pos in range(record["start_pos"], bam.end_of(record))
        )
    for tumor_id, normal_id in run_query(
        data_dir, "SELECT tumor_id, normal_id FROM pairs"
    ):
        if tumor_id in depths and normal_id in depths:
            tumor, normal = depths[tumor_id], depths[normal_id]
            ranges = {}
            for contig, start, end in spans:
                length = lengths.get((normal_id, contig), 0)
                if end is None or end <= length:
                    ranges.setdefault(contig, []).append(
                        range(start, length if end is None else end)
                    )
            loci = [
                locus
                for locus in tumor | normal
                if any(locus[1] in span for span in ranges.get(locus[0], []))
            ]
            for line_no, locus in enumerate(sorted(loci, key=genome_sort_key), start=1):
                log_r = (
                    math.log2(tumor[locus] / normal[locus])
                    if tumor[locus] and normal[locus]
                    else None
                )
                yield tumor_id, line_no, "chr{}:{}".format(*locus), log_r, tumor[
                    locus
                ], normal[locus]


def test_preprocess_study(spark, data_dir):
    spans = run_query(
        data_dir, "SELECT contig, start_pos, end_pos FROM vcf_records WHERE kept"
    )
    assert collect_sorted(queries.preprocess(spark, data_dir)) == approx_rows(
        expected_lines(data_dir, spans)
    )


def test_preprocess_study_from_loci(spark, data_dir):
    spans = run_query(
        data_dir,
        "SELECT contig, start_pos, end_pos FROM loci_tokens WHERE kind <> 'malformed'",
    )
    expected = [line[:4] for line in expected_lines(data_dir, spans)]
    assert collect_sorted(queries.preprocess_from_loci(spark, data_dir)) == approx_rows(
        expected
    )


def test_write_logr_from_stored_reads(spark, odd_dir, tmp_path):
    query = """
        SELECT tumor_id, row_number() OVER (PARTITION BY tumor_id ORDER BY contig_rank NULLS LAST, contig, pos),
            'chr' || contig || ':' || pos, log_r, tumor_depth, normal_depth
        FROM catalog_logr JOIN contig_ranks USING (contig)
    """
    assert collect_sorted(
        steps.write_logr(spark, odd_dir, str(tmp_path))
    ) == approx_rows(run_query(odd_dir, query))
    written = [
        (int(pair_dir.name), line)
        for pair_dir in tmp_path.iterdir()
        for line in text_lines(pair_dir / LOGR_OUTPUT)
    ]
    assert collect_sorted(
        steps.tsv_line(spark, odd_dir), "tumor_id", "line_text"
    ) == sorted(written)
