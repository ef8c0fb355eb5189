"""Column expressions and joins shared by the corpus operators. None of them run Python on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    regexp_count,
    struct,
    xxhash64,
)

from karyoflow.operators.sizing import LookupTable

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("long")


def row_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a compact join key whose content checksum distinguishes rows with null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("checksum"))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def replicate_rows(
    docs: DataFrame, join_key: Column, counts: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``counts``, which has ``row_key`` and ``copies`` columns.

    The lookup table omits unique keys with exactly one copy, so the texts are not shuffled as long as
    the remaining keys fit in a broadcast. Rows that share a key are interchangeable: one representative
    is emitted with the sum of their copies, capped at ``at_most``.
    """
    copies, n_rows = col("copies"), col("n_rows")
    totals = counts.groupBy("row_key").agg(
        least(F.sum(copies.cast("int")), lit(at_most)).cast("int").alias("copies"),
        count("*").alias("n_rows"),
    )
    lookup = LookupTable(
        totals.filter((copies != 1) | (n_rows > 1)), n_repeated=count_if(n_rows > 1)
    )
    joined = docs.select(join_key.alias("row_key"), struct("*").alias("row")).join(
        lookup.side, "row_key", "left"
    )
    deduplicated = joined.filter(coalesce(n_rows, lit(1)) == 1).select("row", "copies")
    if lookup.measures["n_repeated"]:
        min_row = min_by("row", col("row").cast("string")).alias("row")
        representatives = (
            joined.filter(n_rows > 1).groupBy("row_key", "copies").agg(min_row)
        )
        deduplicated = deduplicated.unionByName(representatives.drop("row_key"))
    return deduplicated.select(
        "row", explode(array_repeat(lit(0), coalesce(copies, lit(1))))
    ).select("row.*")
