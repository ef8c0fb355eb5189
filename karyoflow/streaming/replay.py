"""Replay a stored table through a streaming job, for backfills or deployment testing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from karyoflow.storage.files import Files
from karyoflow.streaming.job import StreamJob

# Tasks read whole row groups, so a row group must not exceed the target partition size.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 1024 * 1024}


def replay(
    job: StreamJob, df: DataFrame, spread_by: str, n_buckets: int = 3
) -> DataFrame:
    """Write ``df`` to ``<job.path>/inbox`` one bucket at a time, and return the job's result.

    Rows are bucketed by a hash of ``spread_by``, so they arrive out of order. The job restarts
    from its checkpoint for each bucket, as it would under a scheduler. To resume after an
    interruption, call this again with the same data: buckets already in the inbox are not rewritten.
    """
    files = Files(job.spark)
    input_dir = f"{job.path}/inbox"
    bucket_expr = pmod(xxhash64(spread_by), n_buckets)
    for (bucket_id,) in sorted(df.select(bucket_expr).distinct().collect()):
        if not files.exists(bucket_path := f"{input_dir}/delivery-{bucket_id}"):
            # Writing all buckets at once would require sorting all rows by bucket.
            with files.staging(job.path) as staging_dir:
                df.filter(bucket_expr == bucket_id).write.options(
                    **_WRITE_OPTIONS
                ).parquet(f"{staging_dir}/part")
                files.rename(f"{staging_dir}/part", bucket_path)
        job.watch(input_dir).awaitTermination()
    return job.result()
