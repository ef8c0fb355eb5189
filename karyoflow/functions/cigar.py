"""Column expressions for CIGAR strings, which describe how a read aligns to the reference.

Most reads align as a single match (``100M``). Each function has a fast path for that case and only
iterates over the operations for other reads.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    flatten,
    left,
    lit,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    when,
)

from karyoflow.functions.text import as_column

# SAM CIGAR operations: the full set in opcode order, those that consume the reference,
# and those that consume read bases.
OPERATIONS = "MIDNSHP=X"
CONTIG_OPERATIONS = "MDN=X"
READ_OPERATIONS = "MIS=X"

_LENGTH = "[0-9]{1,9}"
_SINGLE_MATCH = rf"\A{_LENGTH}M\z"
# The possessive quantifier keeps the JVM's matcher from recursing once per operation.
_VALID_AND_CONSUMES_REFERENCE = (
    rf"\A(?=.*?[1-9][0-9]{{0,8}}[{CONTIG_OPERATIONS}])(?:{_LENGTH}[{OPERATIONS}])++\z"
)
_BLOCKS_SCHEMA = "array<struct<contig_offset: long, length: long, read_offset: long>>"
_OPERATIONS_PER_CHUNK = 24


def consumes_reference(cigar: Column | str = "cigar") -> Column:
    """Return whether a CIGAR is valid and consumes at least one reference position."""
    return as_column(cigar).rlike(_VALID_AND_CONSUMES_REFERENCE)


def contig_span(cigar: Column | str = "cigar") -> Column:
    """Return the number of reference positions a valid CIGAR spans, including deletions and skips."""
    return _total_length(as_column(cigar), CONTIG_OPERATIONS)


def read_length(cigar: Column | str = "cigar") -> Column:
    """Return the read length implied by a valid CIGAR."""
    return _total_length(as_column(cigar), READ_OPERATIONS)


def contig_blocks(cigar: Column | str = "cigar") -> Column:
    """Return the reference-consuming operations as ``(contig_offset, length, read_offset)`` structs.

    Offsets are relative to the read's first aligned position and its first base, respectively.
    ``read_offset`` is null for deletions and skips, which consume no read bases.
    """
    cigar = as_column(cigar)
    zero = lit(0).cast("long")

    # Appending to an array copies it, so process a long read's thousands of operations in small chunks.
    def add_chunk(seen: Column, chunk: Column) -> Column:
        return aggregate(
            _split_into_chunks(chunk, 1),
            _make_accumulator(
                seen.on_contig, seen.on_read, array().cast(_BLOCKS_SCHEMA)
            ),
            _add_operation,
            lambda acc: _make_accumulator(
                acc.on_contig, acc.on_read, concat(seen.blocks, array(acc.blocks))
            ),
        )

    initial = _make_accumulator(zero, zero, array().cast(f"array<{_BLOCKS_SCHEMA}>"))
    parsed_blocks = flatten(
        aggregate(
            _split_into_chunks(cigar, _OPERATIONS_PER_CHUNK), initial, add_chunk
        ).blocks
    )
    single_block = array(struct(zero, _match_length(cigar), zero)).cast(_BLOCKS_SCHEMA)
    return when(cigar.rlike(_SINGLE_MATCH), single_block).otherwise(parsed_blocks)


def _split_into_chunks(cigar: Column, n_operations: int) -> Column:
    return regexp_extract_all(
        cigar, lit(f"(?:{_LENGTH}[{OPERATIONS}]){{1,{n_operations}}}"), 0
    )


def _make_accumulator(
    contig_offset: Column, read_offset: Column, blocks: Column
) -> Column:
    return struct(
        contig_offset.alias("on_contig"),
        read_offset.alias("on_read"),
        blocks.alias("blocks"),
    )


def _add_operation(seen: Column, operation: Column) -> Column:
    op_type = substring(operation, -1, 1)
    length = left(operation, F.length(operation) - 1).cast("long")
    consumes_contig = op_type.isin(*CONTIG_OPERATIONS)
    consumes_read = op_type.isin(*READ_OPERATIONS)
    block = array(
        struct(seen.on_contig, length, when(consumes_read, seen.on_read))
    ).cast(_BLOCKS_SCHEMA)
    return _make_accumulator(
        seen.on_contig + when(consumes_contig, length).otherwise(0),
        seen.on_read + when(consumes_read, length).otherwise(0),
        when(consumes_contig & (length > 0), concat(seen.blocks, block)).otherwise(
            seen.blocks
        ),
    )


def _match_length(cigar: Column) -> Column:
    return substring_index(cigar, "M", 1).try_cast("long")


def _total_length(cigar: Column, operations: str) -> Column:
    lengths = regexp_extract_all(cigar, lit(f"({_LENGTH})[{operations}]"), 1).cast(
        "array<long>"
    )
    total = aggregate(lengths, lit(0).cast("long"), lambda acc, length: acc + length)
    return when(cigar.rlike(_SINGLE_MATCH), _match_length(cigar)).otherwise(total)
