"""Convert parsed loci list tokens to sets of ranges, with or without contig lengths."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, explode, lit, when

from karyoflow.operators.cohort import replicate_per_sample
from karyoflow.operators.intervals import UNBOUNDED_END, merge_ranges, range_length
from karyoflow.operators.sizing import LookupTable
from karyoflow.sources.loci import raise_on_invalid_tokens

OUT_OF_BOUNDS_VERDICTS = ["unknown_contig", "overrun"]


def requested_ranges(tokens: DataFrame) -> DataFrame:
    """Convert tokens to disjoint ranges. Whole contigs stay open-ended, so no lengths are needed."""
    whole_contigs = tokens.filter(col("kind") == "contig").select("contig").distinct()
    ranges = merge_ranges(tokens.filter(col("kind") == "range")).drop("n_ranges")
    open_ended = whole_contigs.withColumns(
        {"start_pos": lit(0), "end_pos": lit(UNBOUNDED_END)}
    )
    return ranges.join(whole_contigs, "contig", "left_anti").unionByName(open_ended)


def merge_loci(tokens: DataFrame, lengths: DataFrame) -> DataFrame:
    """Merge tokens into disjoint ranges. A whole contig ends at its maximum known length, or is dropped if it has none."""
    max_lengths = lengths.groupBy("contig").agg(F.max("contig_length").alias("end_pos"))
    contig_ranges = (
        tokens.filter(col("kind") == "contig")
        .drop("end_pos")
        .join(max_lengths, "contig")
    )
    return merge_ranges(
        tokens.filter(col("kind") == "range").unionByName(contig_ranges)
    )


def validate_loci(
    tokens: DataFrame,
    lengths: DataFrame,
    normal_ids: Iterable[int],
    strict: bool = False,
) -> DataFrame:
    """Fill in ``end_pos`` for whole contigs and validate well-formed tokens against the normals' contig lengths.

    Returns one row per token and distinct ``contig_length``, with the ``normal_ids`` that share
    it, so a cohort aligned to one reference costs no more than one sample. ``verdict`` is
    ``unknown_contig``, ``overrun``, ``empty`` or ``ok``; with ``strict`` the first two raise
    `InvalidLociError`. Ranges are never clipped.
    """
    tokens = tokens.filter(col("kind") != "malformed")
    bounds = (
        replicate_per_sample(tokens.select("contig").distinct(), normal_ids)
        .join(lengths, ["sample_id", "contig"], "left")
        .groupBy("contig", "contig_length")
        .agg(collect_list("sample_id").alias("normal_ids"))
    )
    length = col("contig_length")
    verdict = (
        when(length.isNull(), "unknown_contig")
        .when(col("end_pos") > length, "overrun")
        .when(range_length() <= 0, "empty")
        .otherwise("ok")
    )
    validated = (
        tokens.join(LookupTable(bounds).side, "contig")
        .withColumn("end_pos", coalesce("end_pos", length))
        .withColumn("verdict", verdict)
    )
    if strict:
        raise_on_invalid_tokens(
            validated.filter(col("verdict").isin(OUT_OF_BOUNDS_VERDICTS))
        )
    return validated


def resolve_loci(
    tokens: DataFrame,
    lengths: DataFrame,
    normal_ids: Iterable[int],
    strict: bool = False,
) -> DataFrame:
    """Return the `validate_loci` verdict per normal and distinct token, with its occurrence count ``n_mentions``."""
    token_counts = tokens.groupBy(
        "token", "kind", "contig", "start_pos", "end_pos"
    ).agg(count("*").alias("n_mentions"))
    return validate_loci(token_counts, lengths, normal_ids, strict).select(
        explode("normal_ids").alias("normal_id"),
        "token",
        "contig",
        "start_pos",
        "end_pos",
        "verdict",
        "n_mentions",
    )
