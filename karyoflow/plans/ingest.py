"""Idempotent ingestion of BAM files into a reads table."""

import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, pmod, when, xxhash64

from karyoflow.functions.alignments import end_position, is_mapped
from karyoflow.functions.contigs import strip_chr
from karyoflow.sources.bam import FILE_SCHEMA, SPLIT_BYTES, BamScan, scan_bam
from karyoflow.storage.batches import AppendTable
from karyoflow.storage.scratch import materialize_with_metrics, scratch_scope

logger = logging.getLogger(__name__)

READ_SCHEMA = (
    "file_id long, sample_id long, read_name string, flag int, contig string, start_pos long, end_pos long, "
    "mapq int, cigar string, seq string, qual string, read_group string"
)
# Partition paths cannot distinguish an empty contig name from null. SAM forbids this name, so it is a safe sentinel.
_EMPTY_NAME = "*"


class ReadStore:
    """Decoded reads stored at ``path``, partitioned by sample and contig, with a manifest of processed files."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, READ_SCHEMA)

    def ingest(
        self,
        bam_files: DataFrame,
        files_per_step: int = 10_000,
        split_bytes: int = SPLIT_BYTES,
    ) -> int:
        """Load the files whose ``file_id`` is new, and return their count.

        Each batch commits its reads and manifest entries atomically, so an interruption loses at most
        one batch and a restart never loads a file twice.
        """
        with scratch_scope(self._table.spark):
            new_files = bam_files.dropDuplicates(["file_id"]).join(
                self.files(), "file_id", "left_anti"
            )
            staged_files, metrics = materialize_with_metrics(
                new_files, n_files=count("*")
            )
            n_batches = math.ceil(metrics["n_files"] / files_per_step)
            for batch_idx in range(n_batches):
                self._load(
                    scan_bam(
                        staged_files.filter(
                            pmod(xxhash64("file_id"), n_batches) == batch_idx
                        ),
                        split_bytes,
                    )
                )
        logger.info("%d files were new", metrics["n_files"])
        return metrics["n_files"]

    def _load(self, scan: BamScan) -> None:
        reads = (
            scan.alignments()
            .withColumns(
                {
                    "end_pos": when(is_mapped(), end_position()),
                    "contig": strip_chr("contig"),
                }
            )
            .replace("", _EMPTY_NAME, "contig")
        )
        with self._table.adding(uuid.uuid4().hex, self._table.batches()) as path:
            reads.write.partitionBy("sample_id", "contig").parquet(path)
            scan.files.drop("contigs").write.parquet(f"{path}/_files/list")

    def reads(self) -> DataFrame:
        """Return all records from valid files. Filters on ``sample_id`` and ``contig`` prune partitions."""
        return self._table.read().replace(_EMPTY_NAME, "", "contig")

    def files(self) -> DataFrame:
        """Return the manifest of processed files. ``problem`` is null for files that loaded successfully."""
        manifest_paths = [
            f"{batch.path}/_files/list" for batch in self._table.batches()
        ]
        return self._table.spark.read.schema(f"{FILE_SCHEMA}, problem string").parquet(
            *manifest_paths
        )

    def quarantine(self) -> DataFrame:
        """Return the corrupt files. A repaired file must be resubmitted with a new ``file_id``."""
        return self.files().filter(col("problem").isNotNull())
