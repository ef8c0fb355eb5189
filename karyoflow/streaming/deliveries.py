"""Streaming jobs that consume BAM file delivery notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from karyoflow.functions.ratios import baf
from karyoflow.operators.depth import ALLELE_COUNT_COLUMNS, LOCUS_KEYS, allele_counts
from karyoflow.operators.range_join import VariantIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.sources.bam import FILE_SCHEMA, scan_bam
from karyoflow.storage.batches import AppendTable, MergeTable
from karyoflow.streaming.job import StreamJob


class LiveAlleleCounts(StreamJob):
    """Maintain per-sample depth, allele counts and BAF at SNP sites. Deliveries are deduplicated by ``file_id``."""

    input_schema = FILE_SCHEMA

    def __init__(self, spark: SparkSession, path: str, sites: VariantIndex):
        super().__init__(spark, path)
        self._sites = sites
        schema = "sample_id long, contig string, pos long, depth long, ref_count long, alt_count long"
        self._counts = MergeTable(spark, f"{path}/counts", schema, self._add_up)
        self._files = AppendTable(
            spark, f"{path}/files", f"{FILE_SCHEMA}, problem string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The files table is committed last, so a batch retried before that commit sees the same files as new.
        if str(batch_id) in self._files.applied():
            return
        new_files = batch_df.dropDuplicates(["file_id"]).join(
            self._files.read(), "file_id", "left_anti"
        )
        scan = scan_bam(
            new_files, columns=["flag", "contig", "start_pos", "cigar", "seq"]
        )
        self._counts.merge(
            str(batch_id), allele_counts(mapped_reads(scan.alignments()), self._sites)
        )
        self._files.append(str(batch_id), scan.files)

    def result(self) -> DataFrame:
        return self._counts.read().withColumn("baf", baf())

    def quarantine(self) -> DataFrame:
        """Return the corrupt files, with the error in the ``problem`` column."""
        return self._files.read().filter(col("problem").isNotNull())

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("sample_id", *LOCUS_KEYS).agg(
            *(F.sum(name).alias(name) for name in ALLELE_COUNT_COLUMNS)
        )
