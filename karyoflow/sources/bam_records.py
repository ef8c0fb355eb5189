"""Decode the BAM records of a split into Arrow columns in vectorized batches."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from karyoflow.errors import DamagedFileError
from karyoflow.functions.alignments import QUALITY_OFFSET
from karyoflow.functions.cigar import OPERATIONS
from karyoflow.sources.bgzf import MAX_BLOCK, BlockStream

# From the SAM/BAM specification: the magic bytes, a record's fixed fields, the letters of the
# 4-bit base codes, the byte sizes of tag values, and the sentinel for missing quality scores.
MAGIC = b"BAM\x01"
FIXED_FIELDS = {
    "size": "i",
    "contig_no": "i",
    "start_pos": "i",
    "name_size": "B",
    "mapq": "B",
    "bin": "H",
    "n_operations": "H",
    "flag": "H",
    "n_bases": "i",
    "mate_contig_no": "i",
    "mate_pos": "i",
    "template_length": "i",
}
BASE_LETTERS = b"=ACMGRSVTWYHKDBN"
TAG_SIZES = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}
NO_QUALITY = 255

_FIXED_DTYPE = np.dtype([(name, "<" + code) for name, code in FIXED_FIELDS.items()])
_FIXED_FORMAT = "<" + "".join(FIXED_FIELDS.values())
_TAG_SIZE_BY_CODE = np.array([TAG_SIZES.get(chr(code), 0) for code in range(256)])
_BASES_BY_BYTE = np.array(
    [(high, low) for high in BASE_LETTERS for low in BASE_LETTERS], np.uint8
)
_BATCH_BYTES = 1 << 21
_MAX_PLAUSIBLE_RECORD_BYTES = 1 << 24
_UNKNOWN_CONTIG_MESSAGE = "record on a contig that the header lacks"


def read_header(stream: BlockStream) -> list[tuple[str, int]]:
    """Consume the header at the start of a file and return its contig names and lengths."""
    if stream.take(len(MAGIC)) != MAGIC:
        raise DamagedFileError("not a BAM file")
    stream.take(stream.take_int())
    n_contigs = stream.take_int()
    stream.require(n_contigs)
    return [
        (
            stream.take(stream.take_int())[:-1].decode(errors="replace"),
            stream.take_int(),
        )
        for _ in range(n_contigs)
    ]


def skip_to_likely_record(stream: BlockStream, end: int, n_contigs: int) -> bool:
    """Advance to the first nearby offset, in a block before ``end``, that starts three plausible records."""

    def is_plausible_record_start(offset: int) -> bool:
        for _ in range(3):
            if not stream.fill(offset + _FIXED_DTYPE.itemsize):
                return offset == len(stream.data)
            (
                size,
                contig,
                _,
                name_size,
                _,
                _,
                n_operations,
                _,
                n_bases,
                mate_contig,
                _,
                _,
            ) = struct.unpack_from(_FIXED_FORMAT, stream.data, offset)
            name_end = offset + _FIXED_DTYPE.itemsize + name_size
            tags_start = name_end + 4 * n_operations + (n_bases + 1) // 2 + n_bases
            offset += 4 + size
            contigs_valid = -1 <= contig < n_contigs and -1 <= mate_contig < n_contigs
            sizes_valid = (
                name_size > 0
                and n_bases >= 0
                and tags_start <= offset
                and size <= _MAX_PLAUSIBLE_RECORD_BYTES
            )
            if not (
                contigs_valid
                and sizes_valid
                and stream.fill(name_end)
                and stream.data[name_end - 1] == 0
            ):
                return False
        return True

    stream.fill(_BATCH_BYTES, before=end)
    for candidate_offset in range(stream.bytes_before(end)):
        if is_plausible_record_start(candidate_offset):
            stream.take(candidate_offset)
            return True
    return False


def iter_record_batches(
    stream: BlockStream, end: int, n_contigs: int
) -> Iterator["Records"]:
    """Yield batches of all records that start in blocks before the file offset ``end``."""
    unpack_size = struct.Struct("<I").unpack_from
    data = stream.data
    while stream.address() < end * MAX_BLOCK:
        stream.fill(_BATCH_BYTES, before=end)
        limit = stream.bytes_before(end)
        stream.fill(limit + 4)
        limit = min(limit, len(data) - 3)
        starts, offset = [], 0
        while offset < limit:
            starts.append(offset)
            offset += 4 + unpack_size(data, offset)[0]
        _check(bool(starts), "stray bytes after the last record")
        # A corrupt record may declare a size of gigabytes; validate its contig before decompressing the rest.
        stream.require(starts[-1] + _FIXED_DTYPE.itemsize)
        _check(
            -1 <= struct.unpack_from(_FIXED_FORMAT, data, starts[-1])[1] < n_contigs,
            _UNKNOWN_CONTIG_MESSAGE,
        )
        yield Records(
            np.frombuffer(stream.take(offset), np.uint8), np.array(starts), n_contigs
        )


class Records:
    """A batch of consecutive records, validated on construction. `column` decodes fields on demand."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, n_contigs: int):
        self._data = data
        self._ends = np.append(starts[1:], len(data))
        self._name_at = starts + _FIXED_DTYPE.itemsize
        _check(self._name_at <= self._ends, "record shorter than its fixed fields")
        fixed_fields = data[starts[:, None] + np.arange(_FIXED_DTYPE.itemsize)].view(
            _FIXED_DTYPE
        )[:, 0]
        self._fixed = {
            name: fixed_fields[name].astype(np.int64) for name in FIXED_FIELDS
        }
        contig_no = self._fixed["contig_no"]
        n_bases = self._fixed["n_bases"]
        cigar_offsets = self._name_at + self._fixed["name_size"]
        self._seq_at = cigar_offsets + 4 * self._fixed["n_operations"]
        self._qual_at = self._seq_at + (n_bases + 1) // 2
        tag_offsets = self._qual_at + n_bases
        _check(
            (cigar_offsets > self._name_at)
            & (n_bases >= 0)
            & (tag_offsets <= self._ends),
            "record sizes disagree",
        )
        _check((contig_no >= -1) & (contig_no < n_contigs), _UNKNOWN_CONTIG_MESSAGE)
        self._group, long_cigar = self._find_tags(tag_offsets, b"RGZ", b"CGB")
        # A CIGAR with more than 65,535 operations is stored in the CG tag, after the array's type and count.
        has_cigar_tag = (long_cigar[0] > 0) & (data[long_cigar[0]] == ord("I"))
        packed, offsets = self._gather(
            np.where(has_cigar_tag, long_cigar[0] + 5, cigar_offsets),
            np.where(has_cigar_tag, long_cigar[1], self._seq_at),
        )
        self._operations = packed.view("<u4")
        self._operation_offsets = offsets // 4
        _check((self._operations & 15) < len(OPERATIONS), "unknown CIGAR operation")

    def __len__(self) -> int:
        return len(self._ends)

    def column(self, name: str, contig_names: pa.Array) -> pa.Array:
        """Decode one SAM field for all records, with nulls for missing values."""
        fixed_fields = self._fixed
        match name:
            case "flag" | "mapq":
                return pa.array(fixed_fields[name], pa.int32())
            case "start_pos":
                return pa.array(fixed_fields[name], mask=fixed_fields[name] == -1)
            case "contig":
                return contig_names.take(
                    pa.array(
                        fixed_fields["contig_no"], mask=fixed_fields["contig_no"] == -1
                    )
                )
            case "read_name":
                return _strings(
                    *self._gather(
                        self._name_at, self._name_at + fixed_fields["name_size"] - 1
                    )
                )
            case "read_group":
                start, end = self._group
                return _null_unless(
                    start > 0,
                    _strings(*self._gather(start, np.maximum(end - 1, start))),
                )
            case "cigar":
                return self._cigars()
            case "seq":
                return self._bases()
            case "qual":
                return self._qualities()
        raise ValueError(f"BAM records have no column {name!r}")

    def _cigars(self) -> pa.Array:
        lengths = pa.array(self._operations >> 4).cast(pa.string())
        operations = pc.binary_join_element_wise(
            lengths, pa.array(OPERATIONS).take(self._operations & 15), ""
        )
        cigars = pc.binary_join(
            pa.ListArray.from_arrays(self._operation_offsets, operations), ""
        )
        return _null_unless(np.diff(self._operation_offsets) > 0, cigars)

    def _bases(self) -> pa.Array:
        n_bases = self._fixed["n_bases"]
        packed, offsets = self._gather(self._seq_at, self._qual_at)
        padding_indices = 2 * offsets[1:][n_bases % 2 == 1] - 1
        bases = np.delete(_BASES_BY_BYTE.take(packed, axis=0).ravel(), padding_indices)
        return _null_unless(n_bases > 0, _strings(bases, _offsets(n_bases)))

    def _qualities(self) -> pa.Array:
        n_bases = self._fixed["n_bases"]
        has_quality = (n_bases > 0) & (
            self._data.take(self._qual_at, mode="clip") != NO_QUALITY
        )
        qualities, offsets = self._gather(
            self._qual_at, self._qual_at + n_bases * has_quality
        )
        if qualities.max(initial=0) < 128 - QUALITY_OFFSET:
            return _null_unless(
                has_quality, _strings(qualities + QUALITY_OFFSET, offsets)
            )
        text = (qualities.astype("<u2") + QUALITY_OFFSET).tobytes().decode("utf-16-le")
        return pa.array(
            [text[start:end] for start, end in zip(offsets, offsets[1:])],
            mask=~has_quality,
        )

    def _gather(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate one byte range per record; return the buffer and each range's offset within it."""
        offsets = _offsets(ends - starts)
        return (
            self._data[
                np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def _find_tags(self, offsets: np.ndarray, *tags: bytes) -> np.ndarray:
        """Return per-record value start and end offsets for each tag (name and type); both are 0 if it is absent."""
        data, ends = self._data, self._ends
        tag_spans = np.zeros((len(tags), 2, len(ends)), np.int64)
        nul_offsets = np.append(np.flatnonzero(data == 0), len(data))
        row_indices = np.flatnonzero(offsets < ends)
        offsets = offsets[row_indices]
        while len(row_indices):
            headers = data.take(offsets[:, None] + np.arange(8), mode="clip")
            type_code, start = headers[:, 2], offsets + 3
            item_size = _TAG_SIZE_BY_CODE[headers[:, 3]]
            text_size = (
                nul_offsets.take(np.searchsorted(nul_offsets, start), mode="clip")
                + 1
                - start
            )
            array_size = 5 + item_size * headers.view("<u4")[:, 1]
            is_text = np.isin(type_code, list(b"ZH"))
            is_array = (type_code == ord("B")) & (item_size > 0)
            offsets = start + np.select(
                [is_text, is_array],
                [text_size, array_size],
                _TAG_SIZE_BY_CODE[type_code],
            )
            _check((offsets > start) & (offsets <= ends[row_indices]), "malformed tag")
            for spans, tag in zip(tag_spans, tags):
                is_match = (headers[:, :3] == list(tag)).all(axis=1)
                spans[:, row_indices[is_match]] = start[is_match], offsets[is_match]
            has_more_tags = offsets < ends[row_indices]
            row_indices = row_indices[has_more_tags]
            offsets = offsets[has_more_tags]
        return tag_spans


def _check(condition: np.ndarray | bool, message: str) -> None:
    if not np.all(condition):
        raise DamagedFileError(message)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _null_unless(valid_mask: np.ndarray, values: pa.Array) -> pa.Array:
    return values if valid_mask.all() else pc.if_else(valid_mask, values, None)
