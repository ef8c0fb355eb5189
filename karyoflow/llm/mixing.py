"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy
counts. The intervals are shifted by a single random offset, and a document is emitted once for each
integer in its interval. Documents are ordered by size, so a source's sampled word count differs from
its target by less than the length of its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    desc,
    get,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from karyoflow.llm.rows import (
    replicate_rows,
    row_key,
    shuffle_partitions,
    text_or_empty,
    word_count,
)
from karyoflow.operators.sizing import LookupTable
from karyoflow.storage.scratch import materialize

# Interval lengths are fixed-point multiples of 1 / UNIT, so their sums do not depend on partitioning.
UNIT = 10**12
_LENGTH_TYPE = "decimal(38, 0)"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 0,
    size: Callable[[Column], Column] = word_count,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus size is allocated to sources by ``weights``: either a mapping
    from source to weight (0 if missing), or a sequence that is cycled over the sources in code point
    order. Each source is capped at ``max_repeats`` times its size; the excess is redistributed to the others.

    Returns one row per input row with its id, ``size``, ``source_size``, its source's ``target``,
    ``copies`` and ``row_key``. The result is deterministic for the same rows and ``seed``.

    Null is treated as its own source and sorts last. A null or empty text has size 0 and is sampled at
    its source's rate, but a source of size 0 contributes nothing. Duplicate rows and rows with a null id
    count as separate documents. Texts are measured without truncation; empty input returns no rows.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(budget, max_repeats, *values) < 0:
        raise ValueError(
            "weights must be given, and weights, budget and max_repeats must not be negative"
        )
    doc_sizes = materialize(
        docs.select(
            _source_row_key(id_col, text_col, source_col).alias("row_key"),
            struct(
                isnull(source_col).alias("unnamed"), col(source_col).alias("name")
            ).alias("source"),
            size(text_or_empty(text_col)).cast("long").alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = LookupTable(
        _allocate_budget(
            sources.withColumn("weight", _source_weight(weights)), budget, max_repeats
        )
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    df = targets.join(doc_sizes, ["source"], spread_by=["row_key"])
    df = df.withColumn("expected", F.round(sampling_rate * UNIT).cast(_LENGTH_TYPE))
    offset = pmod(xxhash64(lit(seed), "source"), lit(UNIT))
    fractional_start = pmod(col("start") + offset, lit(UNIT))
    return _add_start_offsets(df, seed).select(
        col("row_key.id").alias(id_col),
        "size",
        "source_size",
        "target",
        call_function("div", fractional_start + col("expected"), lit(UNIT)).alias(
            "copies"
        ),
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Replicate each row by its copy count from `plan_mix`, preserving all columns."""
    plan = plan_mix(
        docs,
        weights,
        id_col=id_col,
        text_col=text_col,
        source_col=source_col,
        **options,
    )
    return replicate_rows(docs, _source_row_key(id_col, text_col, source_col), plan)


def _source_row_key(id_col: str, text_col: str, source_col: str) -> Column:
    return row_key(id_col, text_col, isnull(source_col), source_col)


def _source_weight(weights: Weights) -> Column:
    """Build the weight column for a DataFrame with one row per source."""
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name, weight in weights.items()
            if name is not None
            for arg in (name, float(weight))
        ]
        weight = (
            try_element_at(create_map(*map_args), col("source.name"))
            if map_args
            else lit(0.0)
        )
        return when(col("source.unnamed"), float(weights.get(None, 0))).otherwise(
            coalesce(weight, lit(0.0))
        )
    source_index = row_number().over(Window.orderBy("source")) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute target sizes by water-filling, given one row per source.

    Sources saturate in order of capacity / weight. For each prefix assumed to be saturated, the remaining
    budget is split among the other sources by weight. The correct prefix maximizes their allocation per
    unit of weight.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_repeats)
    asc_window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    remaining_budget = (
        F.sum("source_size").over(full_window) * float(budget) - allocated
    )
    desc_window = Window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("source")
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    levels = sources.withColumn(
        "level", coalesce(try_divide(remaining_budget, remaining_weight), lit(0.0))
    )
    target = least(capacity, weight * F.max("level").over(full_window))
    return levels.select("source", "source_size", target.alias("target"))


def _add_start_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``expected`` within each source.

    Rows are ordered by size, then randomly. The sum is computed at three levels (sizes per source, buckets
    per size, rows per bucket), so no window partition holds an entire source or all copies of one text.
    """

    def prefix_sum(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("expected").over(window) - col("expected")

    by_size = ["source", "size"]
    by_bucket = ["source", "size", "bucket"]
    total = F.sum("expected").alias("expected")
    row_hash = xxhash64(lit(seed), "row_key")
    df = df.withColumns(
        {
            "lot": row_hash,
            "bucket": shiftright(row_hash, 64 - shuffle_partitions(df).bit_length()),
        }
    )
    buckets = df.groupBy(*by_bucket).agg(total)
    sizes = (
        buckets.groupBy(*by_size)
        .agg(total)
        .select(*by_size, prefix_sum(["source"], "size").alias("size_start"))
    )
    starts = buckets.join(sizes, by_size).select(
        *by_bucket,
        (col("size_start") + prefix_sum(by_size, "bucket")).alias("bucket_start"),
    )
    return df.join(starts, by_bucket).withColumn(
        "start", col("bucket_start") + prefix_sum(by_bucket, "lot", "row_key")
    )
