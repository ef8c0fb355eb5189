"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
``toxic`` for a subset of the documents; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from karyoflow.llm.embedding_dedup import find_similar_vectors
from karyoflow.llm.exact_dedup import find_exact_duplicates
from karyoflow.llm.labels import is_held_out
from karyoflow.llm.mixing import plan_mix
from karyoflow.llm.near_dedup import ChosenPathConfig, find_near_duplicates
from karyoflow.llm.pieces import PieceModel, encode_pieces
from karyoflow.llm.quality import fit_quality_model
from karyoflow.llm.substring_dedup import remove_repeated_passages
from karyoflow.llm.toxicity import fit_toxicity_model

MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalized
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the longest document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX)
    n_sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have a similarity of at least 0.85."""
    config = ChosenPathConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), config
    ).drop("row_key")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; return the remaining text and removed passages."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and cluster, using a minimum cosine similarity of 0.95."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    scores = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, along with the flagged sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    scores = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.assess("text").alias("toxicity"),
    )
    predicted = (col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        "held_out",
        "toxicity.score",
        predicted.alias("predicted"),
        "toxicity.sentences",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and report whether it round-trips."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), PieceModel(), dropout=0.1
    )
