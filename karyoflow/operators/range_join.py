"""Range joins between reads and the loci or ranges they cover.

A naive range join in Spark compares every read with every locus on its contig. Binning both sides
turns it into an equi-join, and a binary search finds the loci a read covers within each bin. An
index is materialized on construction and can be reused across joins, such as one per streaming
micro-batch. If it is too large to broadcast, the join is salted to handle skew from high-depth bins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    char,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from karyoflow.functions.alignments import QUALITY_OFFSET
from karyoflow.functions.bases import normalize_base_code, byte_at
from karyoflow.functions.contigs import bin_index, overlapping_bins
from karyoflow.operators.intervals import split_into_bins, range_length
from karyoflow.operators.ordering import position_ordering, with_preceding_max
from karyoflow.operators.reads import split_reads_by_cigar
from karyoflow.operators.sizing import LookupTable

ALLELE_COLUMNS = ["ref", "alt"]
LOCUS_BIN_SIZE = 4096
SPAN_BIN_SIZE = 16384
RANGE_BIN_SIZES = [1 << bits for bits in range(10, 61, 10)]


class LocusIndex:
    """Index of deduplicated loci (rows with ``contig`` and ``pos``) for joins with mapped reads.

    ``keys`` lists additional join keys, such as the sample. All other columns are passed through to
    the output. Each bin is packed into one row with two bytes per position, so even 30 million loci
    across a human genome can be broadcast, which avoids shuffling the reads.
    """

    def __init__(
        self, loci: DataFrame, keys: Sequence[str] = (), bin_width: int = LOCUS_BIN_SIZE
    ):
        if not 0 < bin_width <= 2**15:
            raise ValueError("bin_width must be from 1 to 32,768")
        self.columns = loci.columns
        self._keys = ["bin", "contig", *keys]
        self._carried = [
            name for name in self.columns if name not in ("pos", *self._keys)
        ]
        self._bin_width = bin_width
        offset = (col("pos") % bin_width).cast("smallint").alias("pos")
        sorted_loci = sort_array(collect_set(struct(offset, *self._carried)))
        bins = loci.withColumn("bin", bin_index("pos", bin_width)).groupBy(*self._keys)
        bins = bins.agg(
            *(
                sorted_loci[name].alias(f"_all_{name}")
                for name in ["pos", *self._carried]
            )
        )
        self._lookup = LookupTable(bins, longest=F.max(F.size("_all_pos")))

    @property
    def loci(self) -> DataFrame:
        """The indexed rows."""
        full_bins = self._lookup.rows.withColumns(
            {"_first": lit(0), "_last": F.size("_all_pos")}
        )
        return self._unpack(full_bins).select(*self.columns)

    def covering(self, reads: DataFrame) -> DataFrame:
        """Return one row for each read and each locus within its span."""
        probe_df = reads.withColumn(
            "bin", explode(overlapping_bins("start_pos", "end_pos", self._bin_width))
        )
        return self._join(probe_df, "start_pos", "end_pos")

    def bases(self, reads: DataFrame) -> DataFrame:
        """Like `covering`, but add the read's ``base``, ``base_code`` and ``base_quality`` at each locus.

        ``base`` is A, C, G or T, and ``base_code`` is its ASCII code. Both are null for other letters
        and wherever `split_reads_by_cigar` returns no sequence. Joining pieces rather than whole reads
        shuffles each base only once and avoids parsing the CIGAR for every locus.
        """
        base_index = (col("pos") - col("piece_start") + 1).cast("int")
        return (
            self._join(
                split_reads_by_cigar(reads, self._bin_width), "piece_start", "piece_end"
            )
            .withColumn(
                "base_quality", byte_at("piece_qual", base_index) - QUALITY_OFFSET
            )
            .withColumn("_letter", byte_at("piece_seq", base_index))
            .withColumn("base_code", normalize_base_code("_letter"))
            .withColumn("base", char("base_code"))
            .drop("piece_start", "piece_end", "piece_seq", "piece_qual", "_letter")
        )

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's ``contig`` and ``pos`` are in the index."""
        probe_df = df.withColumn("bin", bin_index("pos", self._bin_width))
        joined = self._lookup.join(probe_df, self._keys, "left", spread_by=["pos"])
        offset = f"pos % {self._bin_width}"
        bounds_df = _with_lower_bounds(
            joined, self._lookup, _first=("_all_pos", offset)
        )
        is_indexed = get("_all_pos", "_first").eqNullSafe(expr(offset))
        # Wrap the result in a generator to block predicate pushdown into the binary search.
        return bounds_df.select(
            *df.columns, explode(array(is_indexed)).alias(output_col)
        )

    def _join(self, probe_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        first, last = (
            ("_all_pos", f"{bound} - bin * {self._bin_width}")
            for bound in (start_col, end_col)
        )
        joined = self._lookup.join(probe_df, self._keys, spread_by=[start_col, end_col])
        return self._unpack(
            _with_lower_bounds(joined, self._lookup, _first=first, _last=last)
        )

    def _unpack(self, bins: DataFrame) -> DataFrame:
        """Explode each bin into one row per locus, from index ``_first`` to ``_last`` (exclusive)."""
        passthrough_cols = {
            name: get(f"_all_{name}", col("_first") + col("_place"))
            for name in self._carried
        }
        return (
            bins.select("*", _explode_between_bounds("_all_pos").alias("_place", "pos"))
            .withColumns(
                {"pos": col("bin") * self._bin_width + col("pos"), **passthrough_cols}
            )
            .drop(
                "bin",
                "_first",
                "_last",
                "_place",
                "_all_pos",
                *(f"_all_{name}" for name in self._carried),
            )
        )


def _with_lower_bounds(
    df: DataFrame, lookup: LookupTable, **searches: tuple[str, str]
) -> DataFrame:
    """For each (sorted lookup array, value) pair, add a column counting the elements less than the value.

    The binary search is unrolled to the depth required by the lookup's ``longest`` array, so it runs
    entirely in Spark's generated code.
    """
    df = df.withColumns(dict.fromkeys(searches, lit(0)))
    for bit in reversed(range((lookup.measures["longest"] or 0).bit_length())):
        df = df.withColumns(
            {
                bound: expr(
                    f"{bound} + if(get({array_col}, {bound} + {2**bit - 1}) < {value}, {2**bit}, 0)"
                )
                for bound, (array_col, value) in searches.items()
            }
        )
    return df


def _explode_between_bounds(array_col: str) -> Column:
    return posexplode(
        F.slice(array_col, col("_first") + 1, col("_last") - col("_first"))
    )


class SpanIndex:
    """Index of merged ranges for clipping reads to their union. ``keys`` lists additional join keys.

    Each bin's disjoint spans are packed into one row with four bytes per span, so 10 million spans
    across a human genome take about 60 MB. Wide ranges take one row per bin; use a `RangeIndex` for
    open-ended ranges.
    """

    def __init__(self, ranges: DataFrame, keys: Sequence[str] = ()):
        self._keys = ["bin", "contig", *keys]
        start, end = (
            (col(name) - col("bin") * SPAN_BIN_SIZE).cast("smallint")
            for name in ("start_pos", "end_pos")
        )
        intervals = collect_set(struct(start.alias("starts"), end.alias("ends")))
        bins = split_into_bins(
            ranges.filter(range_length() > 0), SPAN_BIN_SIZE, "bin"
        ).groupBy(*self._keys)
        bins = bins.agg(
            *(sort_array(intervals[field]).alias(field) for field in ("starts", "ends"))
        )
        # With starts and ends sorted independently, the union has a gap wherever a start exceeds the previous end.
        starts = F.filter(
            "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
        )
        ends = F.filter(
            "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
        )
        spans = bins.select(*self._keys, starts.alias("_starts"), ends.alias("_ends"))
        self._lookup = LookupTable(spans, longest=F.max(F.size("_starts")))

    def clip(self, reads: DataFrame) -> DataFrame:
        """Return one row per overlapping read and span, with ``start_pos`` and ``end_pos`` clipped to the span."""
        probe_df = reads.withColumn(
            "bin", explode(overlapping_bins("start_pos", "end_pos", SPAN_BIN_SIZE))
        )
        bounds_df = _with_lower_bounds(
            self._lookup.join(probe_df, self._keys, spread_by=["start_pos", "end_pos"]),
            self._lookup,
            _first=("_ends", f"start_pos + 1 - bin * {SPAN_BIN_SIZE}"),
            _last=("_starts", f"end_pos - bin * {SPAN_BIN_SIZE}"),
        )
        bin_start = col("bin") * SPAN_BIN_SIZE
        start = bin_start + col("_start")
        end = bin_start + get("_ends", col("_first") + col("_place"))
        clipped_bounds = {
            "start_pos": greatest("start_pos", start),
            "end_pos": least("end_pos", end),
        }
        spans = bounds_df.select(
            "*", _explode_between_bounds("_starts").alias("_place", "_start")
        )
        return spans.withColumns(clipped_bounds).select(*reads.columns)


class VariantIndex(LocusIndex):
    """Index of loci with single-base `ALLELE_COLUMNS`, stored as ASCII codes for comparison with ``base_code``."""

    def __init__(
        self,
        variants: DataFrame,
        keys: Sequence[str] = (),
        bin_width: int = LOCUS_BIN_SIZE,
    ):
        encoded = variants.withColumns(
            {allele: F.ascii(allele).cast("tinyint") for allele in ALLELE_COLUMNS}
        )
        super().__init__(encoded, keys, bin_width)


class RangeIndex:
    """Index of arbitrary-width ranges for joins with reads or other short ranges.

    Each range is assigned the finest bin size that splits it into at most about a thousand bins.
    Reads probe only the bin sizes in use, and probe coarse sizes only on contigs that may have them.
    Output rows hold the range bounds in ``range_start`` and ``range_end``. ``keys`` lists additional
    join keys.
    """

    def __init__(self, ranges: DataFrame, keys: Sequence[str] = ()):
        size_cases = [
            when(range_length() <= coarser, size)
            for size, coarser in zip(RANGE_BIN_SIZES, RANGE_BIN_SIZES[1:])
        ]
        binned = (
            ranges.filter(range_length() > 0)
            .withColumn("_size", coalesce(*size_cases, lit(RANGE_BIN_SIZES[-1])))
            .withColumn(
                "bin", explode(overlapping_bins("start_pos", "end_pos", col("_size")))
            )
            .withColumnsRenamed({"start_pos": "range_start", "end_pos": "range_end"})
        )
        self._keys = ["bin", "_size", "contig", *keys]
        coarse_contig_bit = when(col("_size") > RANGE_BIN_SIZES[0], _contig_bloom_bit())
        self._lookup = LookupTable(
            binned, sizes=bit_or("_size"), coarse_contigs=bit_or(coarse_contig_bit)
        )

    def overlapping(self, reads: DataFrame) -> DataFrame:
        """Return one row per overlapping (read, range) pair."""
        bin_size = col("_size")
        probe_df = reads.withColumn("_size", self._sizes_to_probe())
        probe_df = probe_df.withColumn(
            "bin", explode(overlapping_bins("start_pos", "end_pos", bin_size))
        )
        overlaps = (col("start_pos") < col("range_end")) & (
            col("range_start") < col("end_pos")
        )
        # Deduplicate pairs that share several bins by keeping only the bin where the overlap starts.
        is_first_bin = bin_index(greatest("start_pos", "range_start"), bin_size) == col(
            "bin"
        )
        joined = self._lookup.join(
            probe_df, self._keys, spread_by=["start_pos", "end_pos"]
        )
        return joined.filter(overlaps & is_first_bin).drop("_size", "bin")

    def clip(self, reads: DataFrame) -> DataFrame:
        """Like `overlapping`, but clip ``start_pos`` and ``end_pos`` to the intersection."""
        return self.overlapping(reads).withColumns(
            {
                "start_pos": greatest("start_pos", "range_start"),
                "end_pos": least("end_pos", "range_end"),
            }
        )

    def _sizes_to_probe(self) -> Column:
        metrics = self._lookup.measures
        if not metrics["coarse_contigs"]:
            return lit(RANGE_BIN_SIZES[0])
        sizes_in_use = lit(
            [size for size in RANGE_BIN_SIZES if size & metrics["sizes"]]
        )
        may_have_coarse_bins = (
            _contig_bloom_bit().bitwiseAND(metrics["coarse_contigs"]) != 0
        )
        return explode(
            when(may_have_coarse_bins, sizes_in_use).otherwise(lit(RANGE_BIN_SIZES[:1]))
        )


def _contig_bloom_bit() -> Column:
    """Return the contig's bit mask in a 64-bit Bloom filter."""
    return call_function("shiftleft", lit(1).cast("long"), pmod(F.hash("contig"), 64))


def join_distinct_overlaps(
    reads: DataFrame, ranges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per read and group of ranges it overlaps, even if several ranges in the group match.

    A read matches only the first range it overlaps, the one for which no preceding range extends past
    the read's start. This avoids duplicate matches without requiring a read ID or a shuffle of the reads.
    """
    longest = (
        ranges.filter(range_length() > 0)
        .groupBy(*group_cols, "contig", "start_pos")
        .agg(F.max("end_pos").alias("end_pos"))
    )
    max_end_df = with_preceding_max(
        longest,
        position_ordering([*group_cols, "contig"], "start_pos"),
        "_reach",
        "end_pos",
    )
    non_nested_ranges = max_end_df.fillna(-1, ["_reach"]).filter(
        col("end_pos") > col("_reach")
    )
    matches = RangeIndex(non_nested_ranges).overlapping(reads)
    return matches.filter(col("_reach") <= col("start_pos")).drop(
        "_reach", "range_start", "range_end"
    )
