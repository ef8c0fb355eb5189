"""A small synthetic study covering the edge cases that the jobs must handle.

Its reads span bin, chunk and tile boundaries, and its text inputs are deliberately malformed.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from karyoflow.operators.ordering import TILE_SIZE
from karyoflow.sources.tables import SCHEMAS
from tests.support import bam
from tests.support.frames import vcf_line

ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
SAMPLE_SHEET = [
    (1, 10, "normal", None, "XY"),
    (2, 10, "tumor", 1, "XX"),
    (3, 10, "tumor", 1, None),
    (4, 11, "normal", 1, "male"),
    (5, 11, "tumor", 4, "XX"),
    (6, 12, "tumor", None, "XY"),
    (-7, 13, "tumor", 99, None),
    (8, 14, "tumor", 8, "xy"),
    (9, 15, "Normal", None, "XX"),
    (10, 16, "normal", None, "XX"),
    (11, 17, "normal", None, None),
    (12, 17, "tumor", 11, None),
]
SEQUENCED_SAMPLE_IDS = [1, 2, 3, 4, 5, 6, -7, 8, 9, 10, 99]
HIGH_COVERAGE_REGIONS = [
    ("1", 0),
    ("1", TILE_SIZE - 90),
    ("2", 2 * TILE_SIZE - 60),
    ("10", 9930),
    ("X", 950),
    ("Y", 400),
]
LOW_COVERAGE_REGIONS = [
    (name, 480)
    for name in (
        "x",
        "y",
        "M",
        "MT",
        "mt",
        "23",
        "01",
        "chr1",
        "Un_9",
        "HLA-A*01:01",
        "",
        "é",
    )
]
REGION_LENGTH = 160
CIGARS = ["40M"] * 8 + [
    "5S35M",
    "10M3D30M",
    "12M2I26M",
    "9M70N31M",
    "3H20=1X19=",
    "0M020M1P20M",
    "2D40M",
]
BAD_CIGARS = [
    None,
    "",
    "*",
    "40",
    "40m",
    "40M\n",
    "40S",
    "0M",
    "1234567890M",
    "20M4Q16M",
    "٤0M",
]
FLAGS = [0, 16, 99, 147] * 6 + [4, 256, 512, 1024, 2048]
# Daylight saving time starts on this date in the session time zone.
START_TIME = datetime(2024, 3, 10)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    reads = _generate_reads(rng)
    targets = _targets()
    return {
        "aligned_reads": _corrupt_reads(reads, rng),
        "bam_files": _make_bam_files(reads),
        "sample_sheet": SAMPLE_SHEET,
        "contig_dicts": _make_contig_dicts(),
        "vcf_lines": _make_vcf_lines(),
        "vcf_updates": _make_updates(),
        "loci_lines": _make_loci_lines(),
        "fasta_records": _make_fasta_records(),
        "capture_targets": targets,
        "array_genotypes": [
            (
                sample_id,
                prefix + contig,
                pos,
                rng.choice(
                    [_get_copy_count(sample_id, contig, pos)] * 20 + [None, 0, 7]
                ),
            )
            for sample_id in (1, 4, 2)
            for contig, pos in _sites()
            for prefix in ("chr", "chr")
        ],
        "assay_copies": [
            (tumor_id, target[0], rng.choice([None, 0, 2, 2, 2, 5]))
            for tumor_id in (2, 2, 5, 6)
            for target in targets
        ],
    }


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every study table to Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [
                (column.split()[0], ARROW_TYPES[column.split()[1]])
                for column in columns.split(", ")
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _get_base(contig: str, pos: int, shift: int = 0) -> str:
    return "ACGT"[(random.Random(f"{contig}:{pos}").randrange(4) + shift) % 4]


def _bases(contig: str, start: int, end: int) -> str:
    return "".join(_get_base(contig, pos) for pos in range(start, end))


def _sites() -> list[tuple[str, int]]:
    return [
        (contig, pos)
        for contig, start in HIGH_COVERAGE_REGIONS + LOW_COVERAGE_REGIONS
        for pos in range(start, start + REGION_LENGTH + 60)
        if pos % 8 == 0
    ]


def _get_copy_count(sample_id: int, contig: str, pos: int) -> int:
    return random.Random(f"{abs(sample_id) > 3}:{contig}:{pos}").choice([0, 1, 1, 1, 2])


def _generate_reads(rng: random.Random) -> list[dict]:
    reads = []
    for sample_id in SEQUENCED_SAMPLE_IDS:
        for contig, start in HIGH_COVERAGE_REGIONS + LOW_COVERAGE_REGIONS:
            ref_bases = _bases(contig, start, start + REGION_LENGTH + 120)
            alt_fractions = {}
            for pos in range(start, start + len(ref_bases)):
                if pos % 8 == 0:
                    het_fraction = 0.88 if sample_id == 2 and contig != "10" else 0.5
                    alt_fractions[pos] = [0, het_fraction, 0.97][
                        _get_copy_count(sample_id, contig, pos)
                    ]
                elif pos % 37 == 0 and sample_id in (2, 5):
                    alt_fractions[pos] = 0.4
            for _ in range(
                rng.randrange(70, 130)
                if (contig, start) in HIGH_COVERAGE_REGIONS
                else rng.randrange(4)
            ):
                read_start = rng.choice(
                    [start + rng.randrange(REGION_LENGTH)] * 15
                    + [start, start + 50, start + 90]
                )
                cigar, pos, seq = rng.choice(CIGARS), read_start, ""
                for length, op in bam.parse_cigar(cigar):
                    for base_pos in range(pos, pos + length) if op in "MIS=X" else []:
                        seq += (
                            _get_base(contig, base_pos, 1)
                            if rng.random() < alt_fractions.get(base_pos, 0.002)
                            else ref_bases[base_pos - start]
                        )
                    pos += length if op in "MDN=X" else 0
                qual = "".join(rng.choice("IIIII54#") for _ in seq)
                mapq = rng.choice([60] * 12 + [0, 19, 20, 254, 255])
                read_group = rng.choice(["a", "b", "", None])
                values = [
                    f"r{rng.randrange(400)}",
                    rng.choice(FLAGS),
                    "chr" + contig,
                    read_start,
                    mapq,
                    cigar,
                    seq,
                    qual,
                    read_group,
                ]
                reads.append(
                    {
                        "sample_id": sample_id,
                        **dict(zip(bam.FIELDS, values, strict=True)),
                    }
                )
    return reads


def _corrupt_reads(reads: list[dict], rng: random.Random) -> list[tuple]:
    rows = []
    for read in reads:
        sequenced_at = START_TIME + timedelta(
            minutes=rng.randrange(300), microseconds=rng.choice([0, 0, 1])
        )
        loaded_at = sequenced_at + timedelta(
            hours=rng.choice([0, 2, 2, 3, 30]), microseconds=rng.choice([0, 1])
        )
        row = {**read, "sequenced_at": sequenced_at, "loaded_at": loaded_at}
        if row["sample_id"] == 4:
            row["contig"] = row["contig"].removeprefix("chr")
        corruptions = [
            {"cigar": rng.choice(BAD_CIGARS)},
            {"cigar": "20M5000N20M"},
            {"start_pos": rng.choice([None, -1, -30])},
            {
                "seq": rng.choice(
                    [
                        None,
                        "",
                        read["seq"][:9],
                        read["seq"].lower(),
                        "ßN" + read["seq"][2:],
                    ]
                )
            },
            {"qual": rng.choice([None, "", read["qual"][:9], "é" + read["qual"][1:]])},
            {rng.choice(["contig", "mapq", "sequenced_at"]): None},
        ]
        if rng.random() < 0.08:
            row.update(rng.choice(corruptions))
        duplicate_overrides = [
            {},
            {"loaded_at": loaded_at + timedelta(days=2)},
            {"sequenced_at": sequenced_at + timedelta(microseconds=1)},
        ]
        rows += (
            [row, {**row, **rng.choice(duplicate_overrides)}]
            if rng.random() < 0.05
            else [row]
        )
    column_names = [
        column.split()[0] for column in SCHEMAS["aligned_reads"].split(", ")
    ]
    return [tuple(row[name] for name in column_names) for row in rows]


def _get_contig_lengths(sample_id: int) -> list[tuple[str, int]]:
    lengths = {
        "1": TILE_SIZE + (40 if sample_id == 4 else 9000),
        "2": 3 * TILE_SIZE,
        "10": 10_000,
        "X": 2000,
        "MT": 560,
    }
    return [
        ("chr" + contig, lengths.get(contig, 900))
        for contig in dict(HIGH_COVERAGE_REGIONS + LOW_COVERAGE_REGIONS)
        if contig != "Y" or sample_id != 4
    ]


def _make_contig_dicts() -> list[tuple]:
    rows = [
        (sample_id, contig, length)
        for sample_id in (1, 2, 4, 5, 11)
        for contig, length in _get_contig_lengths(sample_id)[: 9 + sample_id]
    ]
    return [*rows, (1, "10", 10_020), (1, "empty", 0), (77, "MT", 700)]


def _make_bam_files(reads: list[dict]) -> list[tuple]:
    files = []
    for sample_id in (1, 2, 3, 4, 5, 6):
        contigs = _get_contig_lengths(sample_id)
        sample_reads = [
            read
            for read in reads
            if read["sample_id"] == sample_id and read["contig"] in dict(contigs)
        ]
        unmapped_read = {
            **sample_reads[0],
            "flag": 4,
            "contig": None,
            "start_pos": None,
            "cigar": None,
            "seq": None,
            "qual": None,
        }
        files.append(
            (
                sample_id,
                "same name.bam",
                bam.encode(
                    contigs, [*sample_reads[:150], sample_reads[0], unmapped_read]
                ),
            )
        )
        files.append(
            (
                sample_id,
                "../up.bam",
                bam.encode(
                    [("10", 10_030), *contigs[::-1], ("X", 2000)],
                    sample_reads[150:],
                    300,
                ),
            )
        )
    valid_bam = files[0][2]
    bit_flipped_bam = valid_bam[:900] + bytes([valid_bam[900] ^ 1]) + valid_bam[901:]
    corrupt_bams = [
        valid_bam[:-28],
        valid_bam[: len(valid_bam) // 2],
        bit_flipped_bam,
        b"",
        bam.END_BLOCK,
        b"not a BAM file",
    ]
    files += [
        (sample_id, "same name.bam", content)
        for sample_id in (1, 11)
        for content in corrupt_bams
    ]
    files += [
        (12, "only header.bam", bam.encode(_get_contig_lengths(12), [])),
        files[2],
    ]
    return [
        (100 + index, *file, START_TIME + timedelta(hours=index))
        for index, file in enumerate(files)
    ]


def _make_vcf_lines() -> list[tuple]:
    info_fields = [
        "AF=0.3",
        "AF=0.05",
        "AF=0.95;AF=0.2",
        "AF=0.04",
        "XAF=0.5;AF=.",
        "AF=0.5,0.1",
        "AF=0.2;INT",
        "AF=0.6;int",
    ]
    snv_lines = [
        vcf_line(
            "chr" + contig,
            pos + 1,
            _get_base(contig, pos),
            _get_base(contig, pos, 1),
            info_fields[index % 8],
            f"v{index}",
        )
        for index, (contig, pos) in enumerate(_sites())
    ]
    edge_case_lines = [
        vcf_line(
            "1",
            9,
            _get_base("1", 8).lower(),
            _get_base("1", 8, 1).lower(),
            "AF=0.9",
            "v1",
        ),
        vcf_line("1", 17, _get_base("1", 16), _get_base("1", 16, 2)),
        vcf_line(
            "1",
            30,
            _get_base("1", 29, 1),
            _get_base("1", 29) + ",<DEL>,.,,ß",
            "A=1;;.;B;A=2=3;=x;C=",
        )
        + "\tGT\t0/1",
        vcf_line(
            "1", TILE_SIZE - 3, _bases("1", TILE_SIZE - 4, TILE_SIZE + 4), "A", "INTRON"
        ),
        vcf_line(
            "1", TILE_SIZE - 3, _bases("1", TILE_SIZE - 4, TILE_SIZE + 4), "A", ""
        ),
        vcf_line("10", "0000009995", _bases("10", 9994, 10_040), "A"),
        vcf_line("10", 9000, "ACGTN" * 500),
        vcf_line("2", 9_999_999_999),
        vcf_line(" 1", 45),
        vcf_line("1,2", 46),
        vcf_line("1", 50, info="GENE=HINT1"),
        vcf_line("1", 51, info="INT=0"),
        vcf_line("1", 52, info="INT\r"),
        vcf_line("1", 53, info="NOTE=5′\rend"),
        *(
            vcf_line("1", pos)
            for pos in (0, "00", -4, "1e3", "12345678901", "١٢", " 5")
        ),
        vcf_line("", 5),
        vcf_line("1", 5, ref=""),
        vcf_line("1", 5, ref="AR"),
        "1\t5\t.\tA\tC\t.\tINT",
        "",
        " ",
        "#" + vcf_line("1", 60),
    ]
    header = [
        "##fileformat=VCFv4.2",
        "##INFO=<ID=INT>",
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tPOINT",
    ]
    files = {
        "main.vcf": header + snv_lines,
        "_../é [1]*%2F+.vcf.gz": edge_case_lines + snv_lines[:5] + edge_case_lines[:2],
        "": ["INT"],
        "blank": [""],
    }
    return [
        (name, 3 * index - 5, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_updates() -> list[tuple]:
    changes = [
        ("v1", "withdraw", None, 5),
        ("v2", "put", vcf_line("1", 7, name="v2"), 3),
        ("v3", "put", vcf_line("1", 7, name="v4"), 3),
        ("v4", "put", None, 3),
        ("v5", "PUT", vcf_line("1", 7, name="v5"), 3),
        (".", "withdraw", None, 3),
        ("new", "put", vcf_line("chr2", 7, "AC", info="INT", name="new"), 1),
        ("v6", "withdraw", vcf_line("1", 7, name="v6"), 2),
        ("v2", "put", vcf_line("1", 8, name="v2"), 3),
        ("v7", "put", "#" + vcf_line("1", 7, name="v7"), 9),
        ("gone", "withdraw", None, 1),
        ("v6", "put", vcf_line("1", 9, name="v6"), 4),
        ("v1", "put", vcf_line("1", 7, name="v1"), 4),
    ]
    return [
        (index, *change, START_TIME + timedelta(days=day))
        for index, (*change, day) in enumerate(changes)
    ]


def _make_loci_lines() -> list[tuple]:
    files = {
        "a.txt": [
            "1:0-10, chr1:10-20,\t1: 5 - 7 ,,",
            "",
            f"1:{TILE_SIZE - 20}-{TILE_SIZE},1:{TILE_SIZE}-{TILE_SIZE + 30}, 1:{TILE_SIZE + 35}-{TILE_SIZE + 60}",
            "1:50-50,1:60-55,1:70,:1-2,1:1–2,1:1-12345678901,HLA-A*01:01:1-2",
            "X:9\n60-10\r00,1:0-10",
        ],
        ".b c.txt": [
            f"2:5-{5 * TILE_SIZE}",
            "MT, chrMT, MT:3-9, Un_9, empty, nowhere, chr",
            "10:9990-10025,Y:0-9999999999",
        ],
    }
    return [
        (name, 10 * index, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_fasta_records() -> list[tuple]:
    def format_record(
        header: str, bases: str, width: int = 60, newline: str = "\n"
    ) -> str:
        return newline.join(
            [
                header,
                *(
                    bases[offset : offset + width]
                    for offset in range(0, len(bases), width)
                ),
            ]
        )

    records = [
        format_record(">1:100-104", "NNnß"),
        format_record(">chr1 first\tpart", _bases("1", 0, 150)),
        "ACGT\nACGT",
        format_record(
            f">1:{TILE_SIZE - 700}-{TILE_SIZE}",
            _bases("1", TILE_SIZE - 700, TILE_SIZE + 600).lower(),
            7,
            "\r\n",
        ),
        format_record(">10:9-5", "ACGT"),
        format_record(">10:8000-10100", _bases("10", 8000, 10_100), 5000) + "\n\n",
        format_record(">10:9990-10200", "G" * 210),
        ">2:5-9",
        " >X\nACGT",
        ">X:998-1010\nAC GT\n>A\tC\nGT",
        format_record(
            f">chr2:{2 * TILE_SIZE - 40}-{2 * TILE_SIZE + 60}",
            _bases("2", 2 * TILE_SIZE - 40, 2 * TILE_SIZE + 60),
        ),
    ]
    return list(enumerate([*records, records[1]], start=-3))[::-1]


def _targets() -> list[tuple]:
    intervals = [
        (
            ("chr" if offset % 50 else "") + contig,
            start + offset,
            start + offset + 22,
            f"G{contig}-{offset // 75}",
        )
        for contig, start in HIGH_COVERAGE_REGIONS
        for offset in range(0, REGION_LENGTH + 25, 25)
    ]
    intervals += [
        ("1", 0, 22, "twin"),
        ("1", 3, 9, None),
        ("1", 10, 120, "G1-0"),
        ("1", 500, 3000, "G2-0"),
        ("1", 30, 30, "empty"),
        ("1", 60, 40, "reversed"),
        ("1", -5, 20, "negative"),
        ("3", 100, 200, "uncovered"),
        ("x", 490, 496, ""),
        ("x", 513, 520, ""),
        ("MT", 7 * TILE_SIZE, 7 * TILE_SIZE + 5, "far"),
    ]
    return [(1000 - index, *target) for index, target in enumerate(intervals)]
