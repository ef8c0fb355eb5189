"""Resumable cohort-wide logR job that processes pairs in batches and skips completed pairs on restart."""

import logging
import uuid
from itertools import batched

from pyspark.sql import DataFrame

from karyoflow.operators.cohort import Cohort, with_pair_values
from karyoflow.operators.depth import pair_depth_runs
from karyoflow.operators.range_join import RangeIndex
from karyoflow.sinks.tracks import logr_output_paths, write_logr
from karyoflow.sources.tracks import LOGR_TOTALS, summarize_logr
from karyoflow.storage.batches import BatchFolder
from karyoflow.storage.files import SUCCESS_MARKER, Files

logger = logging.getLogger(__name__)


class CohortRun:
    """A cohort run whose progress is determined solely by the contents of its output directory."""

    def __init__(self, cohort: Cohort, out_dir: str):
        self.cohort = cohort
        self.out_dir = out_dir
        self.outputs = {
            pair: f"{out_dir}/{name}"
            for pair, name in logr_output_paths(cohort.pairs).items()
        }
        self._files = Files(cohort.spark)

    def pending(self) -> list[int]:
        """Return the pairs whose output is missing or has no success marker."""
        return [
            pair
            for pair, path in self.outputs.items()
            if not self._files.exists(f"{path}/{SUCCESS_MARKER}")
        ]

    def advance(
        self,
        reads: DataFrame,
        requested_ranges: RangeIndex,
        pairs_per_step: int = 64,
        max_pairs: int | None = None,
    ) -> list[int]:
        """Write logR over disjoint ranges for the pending pairs, and return the pairs written.

        Each batch reads only its own samples, and a failure loses at most one batch. ``max_pairs`` stops
        the run early, for example to fit a maintenance window; the next call resumes from there.
        """
        pending_pairs = self.pending()[:max_pairs]
        for batch in batched(pending_pairs, pairs_per_step):
            for pair in batch:
                self._set_aside_partial(pair)
            runs = pair_depth_runs(
                requested_ranges.clip(reads), self.cohort.with_pairs(batch)
            )
            write_logr(runs, self.out_dir, logr_output_paths(batch))
        return pending_pairs

    def _set_aside_partial(self, pair: int) -> None:
        if self._files.exists(self.outputs[pair]):
            backup_path = f"{self.out_dir}/_unfinished/{pair}-{uuid.uuid4().hex}"
            self._files.rename(self.outputs[pair], backup_path)
            logger.warning(
                "replacing the half-written output of pair %d, which is kept as %s",
                pair,
                backup_path,
            )

    def write_manifest(self) -> DataFrame:
        """Summarize each pair's current output files in a new version of ``<out_dir>/manifest``."""
        if pending_pairs := self.pending():
            raise RuntimeError(f"pairs {pending_pairs} are not finished")
        spark = self.cohort.spark
        pairs = self.cohort.members.filter("is_tumor").select("tumor_id", "normal_id")
        manifest = with_pair_values(
            pairs, summarize_logr(spark, self.outputs.values())
        ).fillna(0, LOGR_TOTALS)
        versions = BatchFolder(spark, f"{self.out_dir}/manifest")
        with versions.adding(uuid.uuid4().hex, versions.batches(), "manifest") as path:
            manifest.write.parquet(path)
        return spark.read.schema(manifest.schema).parquet(versions.batches()[-1].path)
