"""Sort-based exact deduplication using only DataFrame functions.

The normalized bytes are range-partitioned on sampled boundaries, Spark's external sort makes duplicates
adjacent, and each row is compared in full with the previous one. Equality never depends on a hash.

Full texts would not fit in memory as partition boundaries, so the range key is a content prefix plus a
checksum that separates texts with the same prefix. Heavily duplicated texts are salted so they can span
partitions, and a second, much smaller sort merges the first row of each salted group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    first,
    isnull,
    lag,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from karyoflow.llm.rows import (
    WHITE_SPACE,
    replicate_rows,
    row_key,
    shuffle_partitions,
    text_or_empty,
)
from karyoflow.storage.scratch import materialize

RANGE_KEY_BYTES = 64
# Fraction of rows sampled to detect hot keys. This affects only partition balance.
SAMPLE_FRACTION = 1 / 64
# At most this many texts per partition can each fill a quarter of a partition.
HOT_KEYS_PER_PARTITION = 4

TextFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: TextFunction = without_white_space,
    merit: TextFunction = length,
) -> DataFrame:
    """Group rows whose texts are equal after ``normalize`` and select one row to keep per group.

    Keeps the row whose original text has the highest ``merit`` score, breaking ties by smallest id.
    Returns one row per input row with its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of
    the normalized text, and ``row_key``.

    Null and empty texts form one group. Null ids rank last in ties. Fully duplicated rows are all counted,
    but only one is kept. Texts are compared in full regardless of length. Empty input produces no rows.
    """

    def build_sort_keys(df: DataFrame) -> DataFrame:
        text = text_or_empty(text_col)
        rank_key = struct(
            (-merit(text)).alias("demerit"),
            isnull(id_col).alias("anonymous"),
            row_key(id_col, text_col).alias("row_key"),
        )
        return df.select(
            rank_key.alias("claim"), normalize(text).cast("binary").alias("content")
        ).withColumns(
            {
                "lead": substring("content", 1, RANGE_KEY_BYTES),
                "checksum": xxhash64("content"),
            }
        )

    hot_keys_df = _find_hot_keys(
        build_sort_keys(docs_df.sample(SAMPLE_FRACTION, seed=0))
    )
    salted_df = build_sort_keys(docs_df).join(
        broadcast(hot_keys_df), "checksum", "left"
    )
    salted_df = salted_df.withColumns(
        {"slice": pmod(xxhash64("claim"), "n_slices"), "weight": lit(1)}
    )

    is_salted = col("slice").isNotNull()
    runs = _sort_into_runs(salted_df, "lead", "checksum", "slice").select(
        "checksum",
        "slice",
        "claim",
        "winner",
        "group_size",
        "kept",
        sha2("content", 256).alias("text_sha256"),
        when(is_salted & col("kept"), col("content")).alias("content"),
    )
    runs = materialize(runs)
    groups_df = (
        runs.filter(~is_salted)
        .drop("content")
        .unionByName(_merge_salted_groups(runs.filter(is_salted)))
    )
    return groups_df.select(
        col("claim.row_key.id").alias(id_col),
        col("winner.row_key.id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
        "claim.row_key",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their original columns unchanged."""
    groups_df = find_exact_duplicates(
        docs_df, id_col=id_col, text_col=text_col, **options
    )
    counts_df = groups_df.filter(col("group_size") > 1).select(
        "row_key", col("kept").alias("copies")
    )
    return replicate_rows(docs_df, row_key(id_col, text_col), counts_df)


def _find_hot_keys(sample_df: DataFrame) -> DataFrame:
    """Return a bounded set of the most frequent checksums, with the number of salt buckets for each."""
    limit = HOT_KEYS_PER_PARTITION * shuffle_partitions(sample_df)
    counts_df = (
        sample_df.groupBy("checksum")
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"))
        .limit(limit)
    )
    return materialize(
        counts_df.select("checksum", least("count", lit(limit)).alias("n_slices"))
    )


def _sort_into_runs(df: DataFrame, *range_key: str) -> DataFrame:
    """Sort rows into runs of equal content and mark the first row of each run as its ``winner``."""
    sort_window = Window.partitionBy(*range_key).orderBy("content", "claim")
    run_window = Window.partitionBy(*range_key, "content").orderBy("claim")
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.repartitionByRange(*range_key)
        .withColumn(
            "kept", ~col("content").eqNullSafe(lag("content").over(sort_window))
        )
        .withColumns(
            {
                "winner": first("claim").over(full_window),
                "group_size": F.sum("weight").over(full_window),
            }
        )
    )


def _merge_salted_groups(runs: DataFrame) -> DataFrame:
    """Deduplicate the kept rows across salt buckets and join the result back to every row in their runs."""
    kept_df = runs.filter("kept").select(
        "checksum", "slice", "claim", "content", col("group_size").alias("weight")
    )
    merged_df = _sort_into_runs(kept_df, "checksum").select(
        "checksum",
        "slice",
        col("claim").alias("winner"),
        struct("winner", "group_size", "kept").alias("final"),
    )
    return runs.join(merged_df, ["checksum", "slice", "winner"]).select(
        "checksum",
        "slice",
        "claim",
        "final.winner",
        "final.group_size",
        (col("kept") & col("final.kept")).alias("kept"),
        "text_sha256",
    )
