"""Apply a user-supplied function to the tumor and normal pileups at each locus.

A pileup lists the reads that cover a locus. Reads with identical values in all requested fields
are aggregated into one element with a count ``n_reads``, so even a million reads produce only a few
elements. A sample without reads at a locus has an empty pileup.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from karyoflow.operators.cohort import Cohort
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.genome import with_genome_base
from karyoflow.operators.range_join import LocusIndex
from karyoflow.operators.tasks import Record, extend_schema, flat_map_rows

# Any read column can also be a field, but one that is unique per read prevents aggregation.
DEFAULT_FIELDS = ("base", "base_quality", "flag", "mapq")

ColumnFunction = Callable[[Column, Column, Column], Column]
PythonFunction = Callable[[list[Record], list[Record], str | None], Iterable[Record]]


def pair_pileups(
    reads: DataFrame,
    loci: DataFrame,
    cohort: Cohort,
    genome: DataFrame | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Build the ``tumor`` and ``normal`` pileups, with the ``genome_base``, at distinct loci that a pair covers."""
    if genome is None:
        loci = loci.select(*LOCUS_KEYS, lit(None).cast("string").alias("genome_base"))
    else:
        loci = with_genome_base(loci.select(*LOCUS_KEYS), genome)
    elements = (
        LocusIndex(loci)
        .bases(cohort.paired(reads))
        .groupBy("sample_id", *loci.columns, *fields)
        .agg(count("*").alias("n_reads"))
    )
    element = struct(*fields, "n_reads")
    return (
        cohort.per_member(elements)
        .groupBy("tumor_id", *loci.columns)
        .agg(
            sort_array(collect_list(when(col("is_tumor"), element))).alias("tumor"),
            sort_array(collect_list(when(~col("is_tumor"), element))).alias("normal"),
        )
    )


def count_reads(
    pileup: Column, condition: Callable[[Column], Column] | None = None
) -> Column:
    """Count the reads in a pileup, optionally filtering its elements by ``condition``."""
    filtered = pileup if condition is None else F.filter(pileup, condition)
    return aggregate(
        filtered, lit(0).cast("long"), lambda acc, element: acc + element.n_reads
    )


def flat_map_pileups(pileups: DataFrame, func: ColumnFunction) -> DataFrame:
    """Explode the array of structs returned by ``func(tumor, normal, genome_base)``. Runs entirely in the JVM."""
    rows = func(col("tumor"), col("normal"), col("genome_base"))
    return pileups.select("tumor_id", *LOCUS_KEYS, inline(rows))


def flat_map_pileups_in_python(
    pileups: DataFrame, func: PythonFunction, schema: str
) -> DataFrame:
    """Like `flat_map_pileups`, for a Python function that maps lists of dicts to dicts matching ``schema``."""
    keys = ["tumor_id", *LOCUS_KEYS]

    def process_locus(locus: Record) -> Iterator[Record]:
        for row in func(locus["tumor"], locus["normal"], locus["genome_base"]):
            yield {**row, **{key: locus[key] for key in keys}}

    return flat_map_rows(
        pileups, process_locus, extend_schema(pileups, keys, schema), batch_rows=2048
    )
