"""Convert raw documents to token ids: filter, deduplicate, mix and tokenize a corpus.

Each stage consumes the full output of the previous one. All but the last return the columns of ``documents``
unchanged, regardless of their names. Null text is treated as empty, a null source as a separate source,
and null ids are passed through. Text is never truncated. Exact dedup emits repeated rows once, ties are
broken by the smallest id, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from karyoflow.llm.exact_dedup import drop_exact_duplicates
from karyoflow.llm.mixing import mix_sources
from karyoflow.llm.near_dedup import drop_near_duplicates
from karyoflow.llm.pieces import PieceModel, encode_pieces
from karyoflow.llm.quality import drop_low_quality, fit_quality_model
from karyoflow.llm.queries import (
    MIX,
    QUALITY_THRESHOLD,
    read_corpus_table,
    training_labels,
)
from karyoflow.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir)), QUALITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by a five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return mix_sources(docs, **MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids with BPE dropout, and verify that the ids decode back to it."""
    return encode_pieces(docs, PieceModel())


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on a directory's ``documents``, materializing to Parquet in shared storage between stages."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
