"""Test the parallel BAM scan against a reference reader. The corrupt files are synthetic."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col

from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.plans.ingest import ReadStore
from karyoflow.queries import bam as queries
from karyoflow.queries import steps
from karyoflow.sources.bam import FILE_SCHEMA, list_bam_files, scan_bam
from karyoflow.sources.sam import read_sam, read_sequence_dictionary
from tests.support import bam
from tests.support.compare import sort_rows, collect_sorted, run_query
from tests.support.frames import read

CONTIGS = [("chr1", 5000), ("chrX", 900)]


def values(records):
    return sort_rows(tuple(record[name] for name in bam.FIELDS) for record in records)


def write_and_scan(spark, folder, contents, **options):
    for name, content in contents.items():
        (folder / f"{name}.bam").write_bytes(content)
    return scan_bam(list_bam_files(spark, str(folder), sample_id=1), **options)


def random_records(count):
    rng = random.Random(count)
    tags = [b"", b"NMC\x01XAZRGZfake\0", b"XBBs\x02\0\0\0RGZ\0XHH1F\0XFf\0\0\0\0"]
    records = []
    for index in range(count):
        read_length = rng.choice([1, 2, 75, 100, 100, 100, 4001])
        seq = "".join(rng.choices("ACGTN=", k=read_length))
        qual = rng.choice(["".join(rng.choices("!5I~", k=read_length)), None])
        overrides = {
            "seq": seq,
            "qual": qual,
            "read_group": rng.choice(["a", "", None]),
            "tags": rng.choice(tags),
        }
        records.append(
            read(
                1,
                rng.choice(CONTIGS)[0],
                index,
                f"{read_length}M3D",
                read_name=f"r{index}",
                **overrides,
            )
        )
    return records


def test_decodes_hand_encoded_record(spark, tmp_path):
    header = "42414d01 00000000 01000000 03000000 323000 e8030000"
    fixed_fields = "36000000 00000000 07000000 03 1e 4912 0200 1000 03000000 ffffffff ffffffff 00000000"
    variable_fields = "723100 14000000 20000000 1280 001e28 52475a 616200"
    scan = write_and_scan(
        spark,
        tmp_path,
        {"hand": bam.compress(bytes.fromhex(header + fixed_fields + variable_fields))},
    )
    assert collect_sorted(scan.alignments(), *bam.FIELDS) == [
        ("r1", 16, "20", 7, 30, "1S2M", "ACT", "!?I", "ab")
    ]
    assert collect_sorted(
        scan.dictionaries(), "header_index", "contig", "contig_length"
    ) == [(0, "20", 1000)]


@pytest.mark.parametrize("split_bytes", [150, 4000, 10**8])
def test_reads_each_record_once_for_any_split_size(spark, tmp_path, split_bytes):
    records = random_records(150)
    many_contigs = CONTIGS + [(f"decoy{index}", index) for index in range(400)]
    header_with_empty_blocks = (
        bam.compress(bam.encode_header(CONTIGS)) + bam.END_BLOCK * 20
    )
    contents = {
        "tiny blocks": bam.encode(CONTIGS, records, 61),
        "long header": bam.encode(many_contigs, records, 2000),
        "full blocks": bam.encode(CONTIGS, records, 65536),
        "joined": header_with_empty_blocks
        + b"".join(
            bam.compress(bam.encode_record(record, CONTIGS)) for record in records
        ),
    }
    scan = write_and_scan(spark, tmp_path, contents, split_bytes=split_bytes)
    assert collect_sorted(scan.alignments(), *bam.FIELDS) == values(
        records * len(contents)
    )


def test_splits_ignore_records_and_blocks_embedded_in_tags(spark, tmp_path):
    fake_records = (
        bam.encode_record(read(contig="chr1", read_name="imitation"), CONTIGS) * 15
    )
    records = []
    for payload in (fake_records, bam.compress(fake_records) * 6):
        records += [
            read(
                contig="chr1", tags=b"XXBC" + struct.pack("<i", len(payload)) + payload
            ),
            *random_records(3),
        ]
    data = bam.encode_header(CONTIGS) + b"".join(
        bam.encode_record(record, CONTIGS) for record in records
    )
    scan = write_and_scan(
        spark, tmp_path, {"stored": bam.compress(data, 300, level=0)}, split_bytes=400
    )
    assert collect_sorted(scan.alignments(), *bam.FIELDS) == values(records)


def test_scan_reads_files_only_once(spark, tmp_path):
    records = random_records(50)
    scan = write_and_scan(spark, tmp_path, {"a": bam.encode(CONTIGS, records)})
    for file in tmp_path.glob("*.bam"):
        file.write_bytes(b"")
    assert scan.alignments().count() == len(records)


def test_rare_encodings(spark, tmp_path):
    cigar_tag = b"CGBI" + struct.pack("<iIII", 3, 1 << 4, 5 << 4 | 2, 2 << 4)
    long_cigar_read = read(contig="chr1", cigar="3S8N", seq="ACG", tags=cigar_tag)
    other_reads = [
        read(contig="chrX", cigar="2M", seq="AC", qual="Iğ"),
        read(contig=None, start_pos=None, cigar=None, flag=4),
    ]
    scan = write_and_scan(
        spark, tmp_path, {"rare": bam.encode(CONTIGS, [long_cigar_read, *other_reads])}
    )
    assert collect_sorted(scan.alignments(), *bam.FIELDS) == values(
        [{**long_cigar_read, "cigar": "1M5D2M"}, *other_reads]
    )


@pytest.mark.parametrize("split_bytes", [700, 10**8])
def test_corrupt_files_are_skipped_and_reported(spark, tmp_path, split_bytes):
    records = random_records(40)
    valid_bam = bam.encode(CONTIGS, records)
    body = b"".join(bam.encode_record(record, CONTIGS) for record in records)
    data = bam.encode_header(CONTIGS) + body
    corrupt_bams = {
        "empty": b"",
        "cut off": valid_bam[:-40],
        "no header": bam.END_BLOCK,
        "other format": bam.compress(b"##fileformat=VCFv4.2\n"),
        "hole": valid_bam[:3000] + valid_bam[3050:],
        "wrong checksum": valid_bam[:-36] + b"\0\0\0\0" + valid_bam[-32:],
        "half a record": bam.compress(data[:-5]),
        "stray bytes": bam.compress(data + b"\0\0"),
        "zeros": bam.compress(data + bytes(40) + body),
        "unknown contig": bam.compress(bam.encode_header(CONTIGS[:1]) + body),
        "endless tag": bam.encode(
            CONTIGS, [read(contig="chr1", tags=b"XAZabc"), *records]
        ),
    }
    scan = write_and_scan(
        spark, tmp_path, {"good": valid_bam, **corrupt_bams}, split_bytes=split_bytes
    )
    assert sorted(
        row.path.rsplit("/")[-1] for row in scan.damaged().collect()
    ) == sorted(f"{name}.bam" for name in corrupt_bams)
    assert collect_sorted(scan.alignments(), *bam.FIELDS) == values(records)
    assert scan.dictionaries().count() == len(CONTIGS)


def test_random_corruption_is_handled_consistently_across_split_sizes(spark, tmp_path):
    rng = random.Random(0)
    records = [record for record in random_records(30) if len(record["seq"]) < 80]
    data = bam.encode_header(CONTIGS) + b"".join(
        bam.encode_record(record, CONTIGS) for record in records
    )

    def corrupt_bytes(content):
        offset = rng.randrange(len(content))
        return (
            content[:offset]
            + rng.randbytes(rng.choice([1, 1, 1, 0, 4]))
            + content[offset + 1 :]
        )

    contents = [bam.compress(corrupt_bytes(data), 200) for _ in range(500)]
    contents += [corrupt_bytes(bam.compress(data, 200)) for _ in range(200)]
    unsplit_scan = write_and_scan(spark, tmp_path, dict(enumerate(contents)))
    split_scan = write_and_scan(spark, tmp_path, {}, split_bytes=250)

    assert 0 < unsplit_scan.damaged().count() < len(contents)
    assert collect_sorted(unsplit_scan.damaged(), "path") == collect_sorted(
        split_scan.damaged(), "path"
    )
    assert collect_sorted(unsplit_scan.alignments()) == collect_sorted(
        split_scan.alignments()
    )
    unsplit_scan.alignments().toArrow().validate(full=True)


def test_ingest_alignments(spark, data_dir):
    expected = []
    for file_id, sample_id, _, records in bam.read_intact_files(data_dir):
        for record in records:
            name, flag, contig, start, *rest = record.values()
            normalized_contig = contig and contig.removeprefix("chr")
            expected.append(
                (
                    file_id,
                    sample_id,
                    name,
                    flag,
                    normalized_contig,
                    start,
                    bam.end_of(record),
                    *rest,
                )
            )
    assert collect_sorted(queries.ingest_alignments(spark, data_dir)) == sort_rows(
        expected
    )


def test_read_alignments(spark, odd_dir):
    roles = dict(run_query(odd_dir, "SELECT sample_id, sample_role FROM sample_sheet"))
    assert collect_sorted(steps.read_alignments(spark, odd_dir)) == sort_rows(
        (sample_id, file_id, *record.values(), roles[sample_id])
        for file_id, sample_id, _, records in bam.read_intact_files(odd_dir)
        for record in records
    )


def test_read_contigs(spark, data_dir):
    min_indexes, file_counts = {}, Counter()
    for _, sample_id, contigs, _ in bam.read_intact_files(data_dir):
        entries = [
            (sample_id, name.removeprefix("chr"), length) for name, length in contigs
        ]
        file_counts.update(set(entries))
        min_indexes.update(
            {
                entry: min(entries.index(entry), min_indexes.get(entry, len(entries)))
                for entry in entries
            }
        )
    assert collect_sorted(queries.read_contigs(spark, data_dir)) == sorted(
        (*key, min_indexes[key], file_counts[key]) for key in min_indexes
    )


def test_ingest_is_resumable_and_idempotent(spark, tmp_path, stop_at_rename):
    valid_bam = bam.encode(CONTIGS, [read(contig="chr1"), read(contig="chrX")])
    for file_id, content in enumerate([valid_bam, valid_bam[:-1], valid_bam]):
        (tmp_path / f"{file_id}.bam").write_bytes(content)
    files_df = create_local_dataframe(
        spark,
        [(file_id, 7, f"{tmp_path}/{file_id}.bam") for file_id in (0, 1, 2, 2)],
        FILE_SCHEMA,
    )
    store = ReadStore(spark, str(tmp_path / "store"))

    assert store.ingest(files_df.filter(col("file_id") < 2), files_per_step=1) == 2
    with stop_at_rename(1):
        store.ingest(files_df)
    assert store.reads().count() == 2
    assert store.ingest(files_df) == 1
    assert store.ingest(files_df) == 0

    assert collect_sorted(store.reads(), "file_id", "contig") == [
        (0, "1"),
        (0, "X"),
        (2, "1"),
        (2, "X"),
    ]
    assert collect_sorted(store.quarantine(), "file_id", "problem") == [
        (1, "no end-of-file block")
    ]
    assert len(list(tmp_path.glob("store/*/sample_id=7/contig=X"))) == 2


def test_sam_reader_returns_same_columns_as_bam(spark, tmp_path):
    path = tmp_path / "reads.sam"
    path.write_bytes(
        b"@HD\tVN:1.6\n@SQ\tLN:1000\tSN:chr20\r\n"
        b"r1\t16\tchr20\t8\t30\t1S2M\t*\t0\t0\tACT\t!?I\tNM:i:0\tRG:Z:ab\r\n"
        b"r2\t4\t*\t0\t0\t*\t*\t0\t0\t*\t*\n"
    )
    assert collect_sorted(read_sam(spark, str(path), 1), *bam.FIELDS) == [
        ("r1", 16, "chr20", 7, 30, "1S2M", "ACT", "!?I", "ab"),
        ("r2", 4, None, None, 0, None, None, None, None),
    ]
    assert collect_sorted(read_sequence_dictionary(spark, str(path))) == [
        ("chr20", 1000)
    ]
