"""Data quality findings and run reports for file jobs, which quarantine invalid input instead of failing."""

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, lit

from karyoflow.functions.text import as_column
from karyoflow.operators.loci import OUT_OF_BOUNDS_VERDICTS

logger = logging.getLogger(__name__)

PROBLEM_TYPES = (
    "damaged_file",
    "faulty_alignment",
    "malformed_line",
    "malformed_token",
    *OUT_OF_BOUNDS_VERDICTS,
)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run's outputs and quarantined input.

    Attributes:
        outputs: Output directory for each ``tumor_id``.
        n_rows: Total line count across all outputs.
        skipped_pairs: Pairs skipped because a sample has no valid file.
        set_aside: Path to the Parquet table of corrupt files, malformed lines and invalid loci.
        n_set_aside: That table's row count for each of the `PROBLEM_TYPES`.
    """

    outputs: dict[int, str]
    n_rows: int
    skipped_pairs: list[int]
    set_aside: str
    n_set_aside: dict[str, int]


def to_findings(
    df: DataFrame,
    problem_col: Column | str,
    file_col: str,
    detail_col: str,
    line_no_col: str | None = None,
    samples: Column | str | None = None,
) -> DataFrame:
    """Project a DataFrame onto the findings schema, using the given source columns."""
    return df.select(
        as_column(problem_col).alias("problem"),
        col(file_col).alias("file"),
        (lit(None) if line_no_col is None else col(line_no_col))
        .cast("long")
        .alias("line_no"),
        col(detail_col).alias("detail"),
        (lit(None) if samples is None else as_column(samples))
        .cast("array<long>")
        .alias("sample_ids"),
    )


def damaged_file_findings(files: DataFrame) -> DataFrame:
    """Convert corrupt files to findings with `to_findings`, using each file's ``problem`` as the detail."""
    return to_findings(
        files, lit("damaged_file"), "path", "problem", samples=array("sample_id")
    )


def generate_run_name() -> str:
    """Generate a unique name for a run's table. Names sort chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def write_findings(
    findings: Iterable[DataFrame], out_dir: str
) -> tuple[str, dict[str, int]]:
    """Write a new table under ``<out_dir>/set_aside``; return its path and row counts by problem type."""
    path = f"{out_dir}/set_aside/{generate_run_name()}"
    observation = Observation()
    counts = [
        count_if(col("problem") == problem).alias(problem) for problem in PROBLEM_TYPES
    ]
    reduce(DataFrame.unionByName, findings).observe(observation, *counts).write.parquet(
        path
    )
    if any(observation.get.values()):
        logger.warning("set aside %s; see %s", observation.get, path)
    return path, observation.get
