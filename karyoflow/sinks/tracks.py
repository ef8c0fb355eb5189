"""Write loci files and tab-separated tracks in the genome order that copy-number callers expect."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    sequence,
    struct,
)

from karyoflow.functions.contigs import (
    contig_order,
    interval_label,
    locus_label,
    locus_prefix,
)
from karyoflow.functions.ratios import log_ratio
from karyoflow.functions.text import format_count, tsv_line, value_text
from karyoflow.operators.intervals import split_into_bins, range_length
from karyoflow.sinks.text import write_text

# The name under which downstream tools expect the logR output.
LOGR_OUTPUT = "logR_tumor_normal_depth.txt"

_LINES_PER_ROW = 4096


def logr_output_paths(tumor_ids: Iterable[int]) -> dict[int, str]:
    """Return the logR path of each tumor-normal pair, relative to the output directory."""
    return {tumor_id: f"{tumor_id}/{LOGR_OUTPUT}" for tumor_id in tumor_ids}


def format_logr_fields(with_depths: bool) -> Column:
    """Format the fields that follow the locus in a logR line, including the leading tab."""
    depth_fields = (
        [format_count("tumor_depth"), format_count("normal_depth")]
        if with_depths
        else []
    )
    return tsv_line(lit(""), value_text(log_ratio()), *depth_fields)


def write_logr(
    depths_df: DataFrame,
    out_dir: str,
    output_names: Mapping[int, str],
    with_depths: bool = True,
) -> int:
    """Write locus, logR and optionally both depths to one directory per ``tumor_id``; return the line count.

    ``depths_df`` has ``tumor_depth`` and ``normal_depth`` at a ``pos`` or over an interval from ``start_pos``
    to ``end_pos``. Intervals are sorted first and expanded to one line per base only at write time.
    """
    if "pos" in depths_df.columns:
        depths_df = depths_df.withColumns(
            {"start_pos": col("pos"), "end_pos": col("pos") + 1}
        )
    prefix = locus_prefix()
    suffix = format_logr_fields(with_depths)
    positions = sequence("start_pos", col("end_pos") - 1).cast("array<string>")
    joined_positions = call_function(
        "array_join", positions, concat(suffix, lit("\n"), prefix)
    )
    return write_text(
        split_into_bins(depths_df, _LINES_PER_ROW),
        out_dir,
        output_names,
        key="tumor_id",
        order=[*contig_order(), "start_pos"],
        text=concat(prefix, joined_positions, suffix),
        n_lines=range_length(),
    )


def write_tracks(
    df: DataFrame, out_dir: str, tumor_ids: Iterable[int], tracks: Mapping[str, Column]
) -> list[str]:
    """Write ``<tumor_id>/<track>`` directories with one locus and value per line; return their paths.

    ``tracks`` maps each track name to a string column of its values. All tracks of a pair have the same loci.
    """
    output_names = [f"{tumor_id}/{track}" for tumor_id in tumor_ids for track in tracks]
    track_structs = [
        struct(lit(track).alias("track"), value.alias("value"))
        for track, value in tracks.items()
    ]
    write_text(
        df.select("tumor_id", "contig", "pos", inline(array(*track_structs))),
        out_dir,
        {name: name for name in output_names},
        key=concat_ws("/", col("tumor_id").cast("string"), "track"),
        order=[*contig_order(), "pos"],
        text=tsv_line(locus_label(), "value"),
    )
    return [f"{out_dir}/{name}" for name in output_names]


def write_loci(
    ranges_df: DataFrame,
    out_dir: str,
    output_names: Mapping[Any, str],
    key: Column | str,
) -> int:
    """Write ranges in genome order to one loci file per ``key``; return the line count."""
    sort_keys = [*contig_order(), "start_pos", "end_pos"]
    return write_text(
        ranges_df,
        out_dir,
        output_names,
        key,
        sort_keys,
        interval_label(),
        single_file=True,
    )
