"""Read byte ranges of BGZF files, the blocked gzip format used for BAM and large text files.

Positions in the decompressed data are *virtual offsets*: the block's file offset shifted left by
`BLOCK_BITS`, plus the offset within the decompressed block.
"""

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from karyoflow.errors import DamagedFileError

# From the SAM/BAM specification: the block magic bytes and the empty end-of-file marker block.
BLOCK_MAGIC = bytes.fromhex("1f8b0804")
END_BLOCK = bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")
BLOCK_BITS = 16
MAX_BLOCK = 1 << BLOCK_BITS

_SIZE_FIELD = b"BC\x02\x00"
_TEXT_BATCH_BYTES = 1 << 22


def is_bgzf_block(header: bytes) -> bool:
    """Return whether the bytes start with a BGZF block header, not just a plain gzip header."""
    return (
        header.startswith(BLOCK_MAGIC)
        and _SIZE_FIELD in header[12 : 12 + int.from_bytes(header[10:12], "little")]
    )


def get_validated_size(file: BinaryIO) -> int:
    """Return the file size, raising `DamagedFileError` if the file is truncated."""
    size = file.seek(0, io.SEEK_END)
    file.seek(max(size - len(END_BLOCK), 0))
    if file.read(len(END_BLOCK)) != END_BLOCK:
        raise DamagedFileError("no end-of-file block")
    return size


class BlockStream:
    """A decompressed byte stream starting at a virtual offset. ``data`` buffers bytes not yet consumed."""

    def __init__(self, file: BinaryIO, virtual_offset: int):
        self.data = bytearray()
        self._file = file
        self._next_block, offset_in_block = divmod(virtual_offset, MAX_BLOCK)
        self._blocks: list[tuple[int, int, int]] = []
        self.take(offset_in_block)

    def fill(self, n_bytes: int, before: float = float("inf")) -> bool:
        """Decompress blocks starting ``before`` a file offset until ``data`` has ``n_bytes``; return whether it does."""
        while len(self.data) < n_bytes and self._next_block < before:
            self._file.seek(self._next_block)
            header = self._file.read(18)
            if not header:
                break
            decompressed, compressed_size = _inflate(header, self._file)
            self._blocks.append(
                (self._next_block, len(self.data), len(self.data) + len(decompressed))
            )
            self.data += decompressed
            self._next_block += compressed_size
        return len(self.data) >= n_bytes

    def require(self, n_bytes: int) -> None:
        """Buffer ``n_bytes`` like `fill`, raising `DamagedFileError` if they are unavailable."""
        if n_bytes < 0 or not self.fill(n_bytes):
            raise DamagedFileError("a length field points beyond the data")

    def take(self, n_bytes: int) -> bytes:
        """Consume and return the next ``n_bytes`` bytes."""
        self.require(n_bytes)
        chunk = bytes(self.data[:n_bytes])
        del self.data[:n_bytes]
        self._blocks = [
            (offset, start - n_bytes, end - n_bytes)
            for offset, start, end in self._blocks
            if end > n_bytes
        ]
        return chunk

    def take_int(self) -> int:
        """Consume and return the next 32-bit integer."""
        return int.from_bytes(self.take(4), "little", signed=True)

    def address(self) -> int:
        """Return the virtual offset of the next byte, or of the end of the file if the stream is exhausted."""
        self.fill(1)
        virtual_offsets = (
            offset * MAX_BLOCK - start for offset, start, end in self._blocks if end > 0
        )
        return next(virtual_offsets, self._next_block * MAX_BLOCK)

    def bytes_before(self, file_offset: int) -> int:
        """Return the number of buffered bytes from blocks that start before ``file_offset``."""
        return max(
            (end for offset, _, end in self._blocks if offset < file_offset), default=0
        )


def _inflate(compressed: bytes, file: BinaryIO) -> tuple[bytes, int]:
    """Read the rest of the block starting with ``compressed``; return its decompressed data and compressed size."""
    if not compressed.startswith(BLOCK_MAGIC):
        raise DamagedFileError("not a BGZF block")
    extra_end = 12 + int.from_bytes(compressed[10:12], "little")
    compressed += file.read(max(extra_end - len(compressed), 0))
    offset = 12
    while offset < extra_end and compressed[offset : offset + 4] != _SIZE_FIELD:
        offset += 4 + int.from_bytes(compressed[offset + 2 : offset + 4], "little")
    size = int.from_bytes(compressed[offset + 4 : offset + 6], "little") + 1
    compressed += file.read(max(size - len(compressed), 0))
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    try:
        decompressed = decompressor.decompress(compressed, MAX_BLOCK + 1)
    except zlib.error as error:
        raise DamagedFileError(f"corrupt BGZF block: {error}") from error
    if (
        len(compressed) != size
        or len(decompressed) > MAX_BLOCK
        or not decompressor.eof
        or decompressor.unused_data
    ):
        raise DamagedFileError("BGZF block of the wrong size")
    return decompressed, size


def stream_from_next_block(file: BinaryIO, offset: int) -> BlockStream | None:
    """Return a stream starting at the first block at or after ``offset``, or None if no block is found."""
    file.seek(offset)
    search_buffer = file.read(MAX_BLOCK + len(BLOCK_MAGIC))
    magic_index = search_buffer.find(BLOCK_MAGIC)
    while magic_index >= 0:
        stream = BlockStream(file, (offset + magic_index) * MAX_BLOCK)
        try:
            stream.fill(1)
            return stream
        except DamagedFileError:
            magic_index = search_buffer.find(BLOCK_MAGIC, magic_index + 1)
    return None


def read_split_lines(file: BinaryIO, start: int, end: int) -> Iterator[list[bytes]]:
    """Yield batches of the lines whose preceding newline is in a block that starts in ``[start, end)``.

    The file's first line belongs to its first split. Each split also decompresses the block after its
    range, so a corrupt block at a split boundary is still detected.
    """
    if start == 0:
        get_validated_size(file)
    stream = stream_from_next_block(file, start) if start else BlockStream(file, 0)
    # The current incomplete line, or None while skipping a line that belongs to the previous split.
    partial_line = None if start else b""
    while stream and stream.address() < end * MAX_BLOCK and stream.data:
        stream.fill(_TEXT_BATCH_BYTES, before=end)
        first_fragment, *lines = stream.take(stream.bytes_before(end)).split(b"\n")
        if partial_line is not None:
            lines.insert(0, partial_line + first_fragment)
        if lines:
            partial_line = lines.pop()
            yield lines
    if partial_line is not None:
        search_start = 0
        while stream.data.find(b"\n", search_start) < 0 and stream.fill(
            (search_start := len(stream.data)) + 1
        ):
            pass
        if partial_line or stream.data:
            yield [partial_line + stream.data.partition(b"\n")[0]]
