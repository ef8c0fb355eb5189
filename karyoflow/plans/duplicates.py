"""Duplicate marking for fragments that originate from the same DNA molecule.

Duplicates share the same unclipped 5' positions. These positions, with their strands, are a
fragment's anchors. Fragments of one sample with identical anchors form a duplicate family.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from karyoflow.functions.alignments import (
    DUPLICATE,
    QUALITY_OFFSET,
    REVERSE,
    SECONDARY,
    SUPPLEMENTARY,
    has_flag,
)
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import LookupTable
from karyoflow.storage.scratch import materialize

FRAGMENT_KEYS = ["sample_id", "read_name"]
MIN_SCORED_QUALITY = 15


def duplicate_families(alignments: DataFrame) -> DataFrame:
    """Return ``score``, ``family_size`` and ``original_name`` for each fragment with a mapped primary alignment.

    The score is the sum of base qualities of at least `MIN_SCORED_QUALITY`, ignoring repeated rows.
    A family's original is its highest-scoring fragment, with ties broken by the smallest read name;
    all others are marked ``is_duplicate``. Anchor sets are shuffled as 128-bit hashes and families are
    reduced by aggregation, so neither has a size limit.
    """
    reads = mapped_reads(alignments.filter(~has_flag(SECONDARY | SUPPLEMENTARY)))
    unclipped_pos = when(
        has_flag(REVERSE),
        col("end_pos") + _clipped_length(regexp_replace("cigar", r"\A.*[MIDNP=X]", "")),
    )
    unclipped_pos = unclipped_pos.otherwise(
        col("start_pos")
        - _clipped_length(regexp_replace("cigar", r"[0-9]+[MIDNP=X].*", ""))
    )
    scored_reads = reads.select(
        *FRAGMENT_KEYS,
        struct(
            "contig",
            has_flag(REVERSE).alias("is_reverse"),
            unclipped_pos.alias("outer"),
        ).alias("anchor"),
        xxhash64("qual").alias("qualities"),
        arrow_udf(_sum_base_qualities, "long")(make_valid_utf8("qual")).alias("score"),
    )
    anchors = (
        scored_reads.distinct()
        .groupBy(*FRAGMENT_KEYS, "anchor")
        .agg(F.sum("score").alias("score"))
    )
    signature_cols = [
        bit_xor(xxhash64(lit(seed), "anchor")).alias(f"signature_{seed}")
        for seed in (0, 1)
    ]
    fragments = materialize(
        anchors.groupBy(*FRAGMENT_KEYS).agg(
            F.sum("score").alias("score"), *signature_cols
        )
    )

    family_keys = ["sample_id", "signature_0", "signature_1"]
    best_read_name = min_by("read_name", struct(-col("score"), "read_name"))
    families = fragments.groupBy(*family_keys).agg(
        count("*").alias("family_size"), best_read_name.alias("original_name")
    )
    original_name = coalesce("original_name", "read_name")
    family_lookup = LookupTable(families.filter("family_size > 1"))
    return family_lookup.join(
        fragments, family_keys, "left", spread_by=["read_name"], count_col="family_size"
    ).select(
        *FRAGMENT_KEYS,
        "score",
        coalesce("family_size", lit(1)).alias("family_size"),
        original_name.alias("original_name"),
        (original_name != col("read_name")).alias("is_duplicate"),
    )


def with_duplicate_flags(alignments: DataFrame, families: DataFrame) -> DataFrame:
    """Return all alignments with the duplicate flag set for duplicate fragments and cleared otherwise."""
    duplicates = LookupTable(
        families.filter("is_duplicate").select(
            *FRAGMENT_KEYS, lit(DUPLICATE).alias("_bit")
        )
    )
    flag = col("flag").bitwiseAND(~DUPLICATE).bitwiseOR(coalesce("_bit", lit(0)))
    return (
        alignments.join(duplicates.side, FRAGMENT_KEYS, "left")
        .withColumn("flag", flag)
        .select(*alignments.columns)
    )


def _clipped_length(clip_ops: Column) -> Column:
    """Sum the operation lengths of a CIGAR substring that contains only clips."""
    lengths = regexp_extract_all(clip_ops, lit("([0-9]+)")).cast("array<long>")
    return when(clip_ops == "", 0).otherwise(
        aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x)
    )


def _sum_base_qualities(qualities: pa.Array) -> pa.Array:
    quality_strings = qualities.fill_null("")
    phred_scores = (
        np.frombuffer(
            "".join(quality_strings.to_pylist()).encode("utf-32-le"), np.int32
        )
        - QUALITY_OFFSET
    )
    prefix_sums = np.append(
        0,
        np.cumsum(phred_scores * (phred_scores >= MIN_SCORED_QUALITY), dtype=np.int64),
    )
    return pa.array(
        np.diff(
            prefix_sums[pc.utf8_length(quality_strings).to_numpy().cumsum()], prepend=0
        )
    )
