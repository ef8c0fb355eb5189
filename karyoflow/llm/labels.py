"""Training labels for the document classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, crc32, lit

from karyoflow.operators.sizing import LookupTable


def is_held_out(id_col: str = "doc_id", n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Fold assignment depends only on the id."""
    return coalesce(crc32(col(id_col).cast("string")) % n_folds == 0, lit(False))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``id``, ``text`` and ``label`` of documents labelled 0 or 1.

    Null ids and null labels are ignored. Labels are deduplicated, and ids with conflicting labels are dropped.
    """
    raw_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    mean_labels = (
        raw_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    consistent_labels = LookupTable(mean_labels.filter(col("label").isin(0, 1)))
    return docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        consistent_labels.side, "id"
    )
