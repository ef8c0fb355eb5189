"""Record-by-record reference BAM writer and reader, independent of the library implementation."""

import gzip
import io
import re
import struct
import zlib

from tests.support.compare import run_query

END_BLOCK = bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")
FIELDS = [
    "read_name",
    "flag",
    "contig",
    "start_pos",
    "mapq",
    "cigar",
    "seq",
    "qual",
    "read_group",
]
_CIGAR_OPERATIONS = "MIDNSHP=X"
_BASE_LETTERS = "=ACMGRSVTWYHKDBN"
_TAG_SIZES = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}


def parse_cigar(cigar):
    valid_cigar = (
        cigar if re.fullmatch(r"([0-9]{1,9}[MIDNSHP=X])+", cigar or "") else ""
    )
    return [(int(length), op) for length, op in re.findall(r"(\d+)(\D)", valid_cigar)]


def end_of(record):
    """Return the exclusive end position of a mapped record, otherwise None."""
    span = sum(length for length, op in parse_cigar(record["cigar"]) if op in "MDN=X")
    has_position = (
        record["contig"] is not None
        and record["start_pos"] is not None
        and record["start_pos"] >= 0
    )
    return (
        record["start_pos"] + span
        if has_position and span and not record["flag"] & 4
        else None
    )


def get_aligned_bases(record):
    """Return a mapped record's base at each reference position it spans, or a dash where it has none."""
    seq = record["seq"] or ""
    cigar_ops = parse_cigar(record["cigar"])
    bases, query_pos = "", 0
    for length, op in cigar_ops:
        bases += (
            seq[query_pos : query_pos + length]
            if op in "M=X"
            else "-" * length * (op in "DN")
        )
        query_pos += length * (op in "MIS=X")
    return (
        bases if query_pos == len(seq) else "-" * (end_of(record) - record["start_pos"])
    )


def encode_header(contigs):
    text = b"@HD\tVN:1.6\n"
    entries = b"".join(
        struct.pack("<i", len(name.encode()) + 1)
        + name.encode()
        + b"\0"
        + struct.pack("<i", length)
        for name, length in contigs
    )
    return (
        b"BAM\1"
        + struct.pack("<i", len(text))
        + text
        + struct.pack("<i", len(contigs))
        + entries
    )


def encode_record(record, contigs):
    """Serialize a record with the keys in `FIELDS`. Optional raw ``tags`` are written before the read group."""
    name = record["read_name"].encode() + b"\0"
    seq = record["seq"] or ""
    cigar_ops = parse_cigar(record["cigar"])
    ref_id = (
        -1
        if record["contig"] is None
        else [contig for contig, _ in contigs].index(record["contig"])
    )
    start = -1 if record["start_pos"] is None else record["start_pos"]
    codes = [_BASE_LETTERS.index(base) for base in seq] + [0]
    fixed_fields = (
        ref_id,
        start,
        len(name),
        record["mapq"],
        0,
        len(cigar_ops),
        record["flag"],
        len(seq),
        -1,
        -1,
        0,
    )
    body = struct.pack("<iiBBHHHiiii", *fixed_fields) + name
    body += b"".join(
        struct.pack("<I", length << 4 | _CIGAR_OPERATIONS.index(op))
        for length, op in cigar_ops
    )
    body += bytes(codes[i] << 4 | codes[i + 1] for i in range(0, len(seq), 2))
    body += (
        bytes(ord(char) - 33 for char in record["qual"])
        if record["qual"]
        else b"\xff" * len(seq)
    )
    body += record.get("tags", b"")
    if record["read_group"] is not None:
        body += b"RGZ" + record["read_group"].encode() + b"\0"
    return struct.pack("<i", len(body)) + body


def compress(data, block_size=1000, level=6):
    """Compress data into BGZF blocks, splitting every ``block_size`` bytes regardless of record boundaries."""
    blocks = []
    for offset in range(0, len(data), block_size):
        chunk = data[offset : offset + block_size]
        compressed = zlib.compress(chunk, level, wbits=-15)
        footer = struct.pack("<II", zlib.crc32(chunk), len(chunk))
        blocks.append(
            END_BLOCK[:16]
            + struct.pack("<H", len(compressed) + 25)
            + compressed
            + footer
        )
    return b"".join(blocks) + END_BLOCK


def encode(contigs, records, block_size=1000):
    return compress(
        encode_header(contigs)
        + b"".join(encode_record(record, contigs) for record in records),
        block_size,
    )


def decode(content):
    """Return the contigs and records of a BAM file, or None if it is corrupt."""
    try:
        data = gzip.decompress(content)
        if not content.endswith(END_BLOCK) or data[:4] != b"BAM\1":
            return None
        stream = io.BytesIO(data[4:])
        stream.read(_take(stream, "i"))
        contigs = [
            (stream.read(_take(stream, "i"))[:-1].decode(), _take(stream, "i"))
            for _ in range(_take(stream, "i"))
        ]
        records = []
        while stream.tell() < len(data) - 4:
            records.append(
                _decode_record(
                    io.BytesIO(_take(stream, f"{_take(stream, 'i')}s")), contigs
                )
            )
        return contigs, records
    except (EOFError, OSError, zlib.error, struct.error):
        return None


def read_intact_files(data_dir):
    """Return ``(file_id, sample_id, contigs, records)`` for each intact BAM file in a study."""
    files = run_query(data_dir, "SELECT file_id, sample_id, file_bytes FROM bam_files")
    return [
        (file_id, sample_id, *decoded)
        for file_id, sample_id, content in files
        if (decoded := decode(content))
    ]


def _take(stream, fmt):
    values = struct.unpack("<" + fmt, stream.read(struct.calcsize("<" + fmt)))
    return values[0] if len(values) == 1 else values


def _decode_record(stream, contigs):
    ref_id, start, name_size, mapq, _, n_cigar_ops, flag, n_bases, *_ = _take(
        stream, "iiBBHHHiiii"
    )
    name = stream.read(name_size)[:-1].decode()
    cigar = "".join(
        f"{op >> 4}{_CIGAR_OPERATIONS[op & 15]}"
        for op in (_take(stream, "I") for _ in range(n_cigar_ops))
    )
    seq = "".join(
        _BASE_LETTERS[byte >> 4] + _BASE_LETTERS[byte & 15]
        for byte in stream.read((n_bases + 1) // 2)
    )[:n_bases]
    qualities = stream.read(n_bases)
    qual = (
        "".join(chr(quality + 33) for quality in qualities)
        if qualities and qualities[0] != 255
        else None
    )
    read_group = None
    while tag := stream.read(3).decode():
        if tag[2] in "ZH":
            text = b"".join(iter(lambda: _take(stream, "c"), b"\0")).decode()
            read_group = text if tag == "RGZ" else read_group
        elif tag[2] == "B":
            subtype, count = _take(stream, "ci")
            stream.read(_TAG_SIZES[subtype.decode()] * count)
        else:
            stream.read(_TAG_SIZES[tag[2]])
    contig = None if ref_id == -1 else contigs[ref_id][0]
    values = [
        name,
        flag,
        contig,
        None if start == -1 else start,
        mapq,
        cigar or None,
        seq or None,
        qual,
        read_group,
    ]
    return dict(zip(FIELDS, values, strict=True))
