"""Command line for the jobs that go from files to files."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from karyoflow.errors import DamagedFileError, InvalidLociError
from karyoflow.operators.cohort import Cohort
from karyoflow.plans import vcf_files
from karyoflow.plans.discovery import discover_sites
from karyoflow.plans.ingest import ReadStore
from karyoflow.plans.preprocess import PreprocessOptions, preprocess, preprocess_cohort
from karyoflow.session import build_session
from karyoflow.sources.bam import FILE_SCHEMA
from karyoflow.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.job(SparkSession.getActiveSession() or build_session(), args)
    except (
        FileExistsError,
        FileNotFoundError,
        DamagedFileError,
        InvalidLociError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {type(error).__name__}: {error}\n")
    print(json.dumps(result, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="karyoflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument(
            "--out-dir",
            default=".",
            help="where to write (default: the current folder)",
        )
        subparser.set_defaults(job=job)
        return subparser

    intron_parser = argparse.ArgumentParser(add_help=False)
    intron_parser.add_argument(
        "--intron-match",
        choices=["line", "flag"],
        default="line",
        help="drop lines with INT anywhere (default), or only records with that INFO key",
    )
    vcf_parser = argparse.ArgumentParser(add_help=False, parents=[intron_parser])
    vcf_parser.add_argument("vcf", nargs="+", help="VCF files, folders or patterns")
    manifest_parser = argparse.ArgumentParser(add_help=False)
    manifest_parser.add_argument(
        "--files", required=True, help="CSV of file_id, sample_id and path"
    )

    options_parser = argparse.ArgumentParser(add_help=False, parents=[intron_parser])
    loci_group = options_parser.add_mutually_exclusive_group()
    loci_group.add_argument(
        "--vcf",
        nargs="+",
        help="variant catalog whose non-intronic variants are the loci",
    )
    loci_group.add_argument("--loci", help="inline list such as '20:100-200, X'")
    options_parser.add_argument(
        "--loci-file",
        help="loci to read; with --vcf, where its loci are written or reused from",
    )
    options_parser.add_argument(
        "--no-depths", dest="with_depths", action="store_false", help="write logR alone"
    )
    options_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on a bad locus instead of setting it aside",
    )
    lengths_group = options_parser.add_mutually_exclusive_group()
    lengths_group.add_argument(
        "--sequence-dict", help=".dict file to use instead of the normal's headers"
    )
    lengths_group.add_argument(
        "--lengths-from-reads", action="store_true", help="use no sequence dictionary"
    )

    preprocess_cmd = add_command("preprocess", _run_preprocess, options_parser)
    preprocess_cmd.add_argument(
        "--tumor",
        nargs="+",
        required=True,
        help="the tumor's BAM or SAM files, folders or patterns",
    )
    preprocess_cmd.add_argument(
        "--normal",
        nargs="+",
        required=True,
        help="the normal's BAM or SAM files, folders or patterns",
    )
    cohort_cmd = add_command("cohort", _cohort, options_parser, manifest_parser)
    cohort_cmd.add_argument(
        "--sample-sheet",
        required=True,
        help="CSV of sample_id, case_id, sample_role, normal_id, sex",
    )
    discover_cmd = add_command("discover", _run_discover)
    discover_cmd.add_argument(
        "--tumor",
        nargs="+",
        required=True,
        help="the tumor's BAM files, folders or patterns",
    )
    discover_cmd.add_argument(
        "--normal",
        nargs="+",
        required=True,
        help="the normal's BAM files, folders or patterns",
    )
    discover_cmd.add_argument(
        "--genome",
        nargs="+",
        required=True,
        help="FASTA files of the whole genome or parts of it",
    )
    add_command("ingest", _run_ingest, manifest_parser)
    add_command("loci", _loci, vcf_parser)
    filter_cmd = add_command("filter-vcf", _run_filter_vcf, vcf_parser)
    filter_cmd.add_argument(
        "--parts",
        action="store_true",
        help="write each VCF as a folder of ordered parts",
    )
    return parser


def _run_preprocess(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Write sorted logR and depths for one tumor and its normal."""
    return asdict(
        preprocess(
            spark, given.tumor, given.normal, given.out_dir, _build_options(given)
        )
    )


def _cohort(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Write sorted logR and depths for every pair of a sample sheet."""
    cohort = Cohort.from_sheet(
        _read_csv(spark, given.sample_sheet, SCHEMAS["sample_sheet"])
    )
    return asdict(
        preprocess_cohort(
            _read_csv(spark, given.files, FILE_SCHEMA),
            cohort,
            given.out_dir,
            _build_options(given),
        )
    )


def _run_discover(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Write logR and BAF wherever the normal is heterozygous, without a catalog."""
    return asdict(
        discover_sites(spark, given.tumor, given.normal, given.genome, given.out_dir)
    )


def _run_ingest(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Decode the BAM files that are new into a Parquet table of reads."""
    store = ReadStore(spark, given.out_dir)
    store.ingest(_read_csv(spark, given.files, FILE_SCHEMA))
    return {"n_files": store.files().count(), "n_damaged": store.quarantine().count()}


def _loci(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Write a loci file of each VCF's non-intronic variants, unless it exists."""
    return {
        "outputs": vcf_files.loci_from_vcf(
            spark, given.vcf, given.out_dir, given.intron_match
        )
    }


def _run_filter_vcf(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Write each VCF again without its intronic lines."""
    outputs = vcf_files.write_filtered_vcf(
        spark, given.vcf, given.out_dir, not given.parts, given.intron_match
    )
    return {"outputs": outputs}


def _build_options(given: argparse.Namespace) -> PreprocessOptions:
    return PreprocessOptions(
        **{
            field.name: getattr(given, field.name)
            for field in fields(PreprocessOptions)
            if field.name in given
        }
    )


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
