"""Annotations that cross-reference the variant catalog, reference genome, capture targets and requested loci."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bitwise_not,
    col,
    collect_list,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from karyoflow.operators.catalog import drop_intronic, mentions_intron
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.genome import (
    NO_BASE,
    gc_content_aggregates,
    extract_range_bases,
)
from karyoflow.operators.intervals import (
    depth_deltas,
    merge_tiled_ranges,
    sweep_depth_runs,
    range_length,
)
from karyoflow.operators.ordering import position_ordering, with_preceding_max
from karyoflow.operators.range_join import RangeIndex
from karyoflow.operators.targets import Targets
from karyoflow.operators.tasks import repartition_for_compute
from karyoflow.storage.scratch import materialize


def compare_intron_rules(lines: DataFrame) -> DataFrame:
    """Return VCF lines without the intron flag; ``rescued`` marks those the substring rule would drop."""
    return drop_intronic(lines, match="flag").withColumn("rescued", mentions_intron())


def check_ref_alleles(records: DataFrame, genome: DataFrame) -> DataFrame:
    """Classify each record's REF against the genome as ``match``, ``swapped``, ``mismatch`` or ``unknown``."""
    record_keys = ["file_name", "line_no", "contig", "record_start", "ref", "alts"]
    spans = records.withColumn("record_start", col("start_pos")).select(
        *record_keys, "start_pos", "end_pos"
    )
    sorted_chunks = sort_array(collect_list(struct("start_pos", "bases")))
    ref_sequences = (
        extract_range_bases(spans, genome)
        .groupBy(*record_keys)
        .agg(array_join(sorted_chunks.bases, "").alias("bases"))
    )
    is_complete = (length("bases") == length("ref")) & ~col("bases").contains(NO_BASE)
    genome_ref = when(is_complete, col("bases"))
    match_status = (
        when(genome_ref.isNull() | genome_ref.contains("N"), "unknown")
        .when(genome_ref == col("ref"), "match")
        .when(array_contains("alts", genome_ref), "swapped")
        .otherwise("mismatch")
    )
    classified = ref_sequences.withColumns(
        {"genome_ref": genome_ref, "verdict": match_status}
    )
    return classified.withColumnRenamed("record_start", "start_pos").drop(
        "alts", "bases"
    )


def site_gc_content(
    sites: DataFrame, genome: DataFrame, near_flank: int = 50, wide_flank: int = 500
) -> DataFrame:
    """Compute GC content and known-base counts within ``near_flank`` and ``wide_flank`` bases of each site."""
    pos, start = col("pos"), col("start_pos")
    windows = sites.withColumns(
        {
            "start_pos": greatest(pos - wide_flank, lit(0)),
            "end_pos": pos + wide_flank + 1,
        }
    )
    near_start = greatest(pos - near_flank, start)
    near_bases = substr(
        "bases",
        (near_start - start + 1).cast("int"),
        (pos + near_flank + 1 - near_start).cast("int"),
    )
    gc_stats = (
        extract_range_bases(repartition_for_compute(windows, *LOCUS_KEYS), genome)
        .withColumn("near_bases", near_bases)
        .groupBy(*LOCUS_KEYS)
        .agg(
            *gc_content_aggregates("near_bases", "known_near", "gc_near"),
            *gc_content_aggregates("bases", "known_wide", "gc_wide")
        )
    )
    return gc_stats.withColumns(
        {name: col(name).cast("int") for name in ("known_near", "known_wide")}
    )


def loci_target_overlap(ranges: DataFrame, targets: Targets) -> DataFrame:
    """Split loci and targets into maximal runs by ``membership``: ``both``, ``loci_only`` or ``target_only``."""
    range_columns = ["contig", "start_pos", "end_pos"]
    all_ranges = ranges.filter(range_length() > 0).select(
        *range_columns, lit(False).alias("is_target")
    )
    all_ranges = all_ranges.unionByName(
        targets.rows.select(*range_columns, lit(True).alias("is_target"))
    )
    step = col("step")
    is_target = col("is_target")
    count_deltas = {
        "n_targets": when(is_target, step).otherwise(0),
        "n_requests": when(~is_target, step).otherwise(0),
    }
    membership = when(col("n_targets") == 0, "loci_only").when(
        col("n_requests") == 0, "target_only"
    )
    runs = sweep_depth_runs(
        depth_deltas(all_ranges, ["is_target"]), [], count_deltas
    ).withColumn("membership", membership.otherwise("both"))
    return merge_tiled_ranges(runs, ["membership"]).select(*range_columns, "membership")


def nearest_target(sites: DataFrame, targets: Targets) -> DataFrame:
    """Find each site's nearest target on its contig, at any distance, breaking ties by lowest ``target_id``."""
    sites = materialize(sites.select(*LOCUS_KEYS))
    min_id_target = F.min(struct("target_id", "gene"))
    ranges = targets.rows.groupBy("contig", "start_pos", "end_pos").agg(
        min_id_target.alias("target")
    )
    site_ranges = sites.withColumns(
        {"start_pos": col("pos"), "end_pos": col("pos") + 1}
    )
    candidates = (
        RangeIndex(ranges)
        .overlapping(site_ranges)
        .select(*LOCUS_KEYS, lit(0).alias("distance"), "target.*")
        .unionByName(
            _nearest_target_boundary(sites, ranges, col("end_pos") - 1, direction=1)
        )
        .unionByName(
            _nearest_target_boundary(sites, ranges, col("start_pos"), direction=-1)
        )
    )
    candidate = when(
        col("target_id").isNotNull(), struct("distance", "target_id", "gene")
    )
    nearest = candidates.groupBy(*LOCUS_KEYS).agg(F.min(candidate).alias("best"))
    return nearest.select(*LOCUS_KEYS, "best.target_id", "best.gene", "best.distance")


def _nearest_target_boundary(
    sites: DataFrame, ranges: DataFrame, boundary: Column, direction: int
) -> DataFrame:
    """Find the nearest target ``boundary`` preceding each site when scanning the contig in ``direction``."""
    scan_pos = boundary * direction
    # Take the bitwise complement of the ID so that max picks the lowest ID among boundaries at the same position.
    boundary_key = struct(
        scan_pos.alias("place"),
        bitwise_not("target.target_id").alias("id"),
        "target.gene",
    )
    events = ranges.select(
        "contig", scan_pos.alias("place"), boundary_key.alias("mark")
    ).unionByName(
        sites.withColumn("place", col("pos") * direction), allowMissingColumns=True
    )
    site_events = with_preceding_max(
        events, position_ordering(["contig"], "place"), "last", "mark"
    ).filter(col("mark").isNull())
    distance = col("place") - col("last.place")
    return site_events.select(
        *LOCUS_KEYS,
        distance.alias("distance"),
        bitwise_not("last.id").alias("target_id"),
        "last.gene"
    )
