"""Test duplicate marking, phasing and site discovery against pure Python reference results."""

import math
import random
from collections import Counter, defaultdict
from itertools import takewhile

import pyarrow.parquet as pq

from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.plans.haplotypes import haplotype_baf
from karyoflow.queries import bam as bam_queries
from karyoflow.queries import quality
from tests.support import bam, odd_study
from tests.support.brute_force import group_by_keys
from tests.support.compare import approx_rows, collect_sorted
from tests.support.frames import (
    LOCI_SCHEMA,
    NOON,
    NORMAL,
    TUMOR,
    alignments,
    make_single_pair_cohort,
    read,
)


def test_mark_duplicates(spark, data_dir, tmp_path):
    rows = pq.read_table(f"{data_dir}/aligned_reads.parquet").to_pylist()
    fragments = defaultdict(set)
    for row in (
        row for row in rows if bam.end_of(row) and not row["flag"] & (256 | 2048)
    ):
        strand = -1 if row["flag"] & 16 else 1
        cigar_ops = bam.parse_cigar(row["cigar"])[::strand]
        clip_length = sum(
            size for size, _ in takewhile(lambda op: op[1] in "SH", cigar_ops)
        )
        unclipped_pos = (
            row["start_pos"] - clip_length
            if strand == 1
            else bam.end_of(row) + clip_length
        )
        position_key = row["contig"].removeprefix("chr"), strand, unclipped_pos
        fragments[row["sample_id"], row["read_name"]].add((position_key, row["qual"]))
    duplicate_sets = defaultdict(list)
    for (sample_id, name), reads in fragments.items():
        score = sum(
            ord(char) - 33
            for _, qual in reads
            for char in qual or ""
            if ord(char) >= 48
        )
        duplicate_sets[
            sample_id, frozenset(position_key for position_key, _ in reads)
        ].append((-score, name))
    expected = [
        (
            sample_id,
            name,
            -negated_score,
            len(members),
            min(members)[1],
            name != min(members)[1],
        )
        for (sample_id, _), members in duplicate_sets.items()
        for negated_score, name in members
    ]
    assert collect_sorted(
        quality.mark_duplicates(spark, data_dir, str(tmp_path))
    ) == sorted(expected)

    duplicate_keys = {row[:2] for row in expected if row[-1]}
    for row in rows:
        row["flag"] = row["flag"] & ~1024 | 1024 * (
            (row["sample_id"], row["read_name"]) in duplicate_keys
        )
    written = pq.read_table(tmp_path / "reads").to_pylist()
    assert Counter(tuple(row.values()) for row in written) == Counter(
        tuple(row.values()) for row in rows
    )


def test_phasing_is_locally_optimal_and_exact_for_error_free_reads(spark):
    rng = random.Random(5)
    rows = []
    fragment_calls = defaultdict(lambda: defaultdict(set))
    for contig, error_rate in (("1", 0.0), ("2", 0.25)):
        true_phase = [rng.randint(0, 1) for _ in range(60)]
        for sample_id, i in (
            (sample_id, i) for sample_id in (NORMAL, TUMOR) for i in range(500)
        ):
            haplotype, start, name = (
                rng.randint(0, 1),
                rng.choice([*range(20), *range(35, 50)]),
                f"{contig}.{i}",
            )
            for read_start in (start, start + rng.randint(1, 5)):
                bases = [
                    "AC"[true_phase[pos] ^ haplotype ^ (rng.random() < error_rate)]
                    for pos in (read_start, read_start + 1)
                ]
                rows.append(
                    read(
                        sample_id,
                        contig,
                        read_start,
                        "2M",
                        seq="".join(bases),
                        read_name=name,
                    )
                )
                for pos, base in enumerate(bases, read_start):
                    fragment_calls[sample_id, contig, name][pos].add(base)
    sites = [(contig, pos, "A", "C") for contig in "12" for pos in range(60)]
    sites = create_local_dataframe(
        spark, sites, f"{LOCI_SCHEMA}, ref string, alt string"
    )
    result_df = haplotype_baf(
        mapped_reads(alignments(spark, rows)), sites, make_single_pair_cohort(spark)
    )
    columns = [
        "contig",
        "block_start",
        "block_errors",
        "hap0_fragments",
        "hap1_fragments",
        "pos",
        "alt_haplotype",
    ]

    def count_haplotype_votes(sample_id, contig, phase):
        return [
            Counter(
                int((calls[pos] == {"C"}) == phase[pos])
                for pos in calls
                if pos in phase and len(calls[pos]) == 1
            )
            for key, calls in fragment_calls.items()
            if key[:2] == (sample_id, contig)
        ]

    def count_errors(contig, phase, flipped=()):
        candidate_phase = {
            pos: value ^ (pos in flipped) for pos, value in phase.items()
        }
        return sum(
            min(votes[0], votes[1])
            for votes in count_haplotype_votes(NORMAL, contig, candidate_phase)
        )

    blocks = group_by_keys(collect_sorted(result_df, *columns), 5)
    assert len(blocks) >= 4
    for (contig, start, n_errors, *fragment_counts), block_sites in blocks.items():
        phase = dict(block_sites)
        assert (
            phase[start] == 1
            and n_errors == count_errors(contig, phase)
            and (contig == "2" or n_errors == 0)
        )
        assert all(
            count_errors(contig, phase, flips) >= n_errors
            for pos in phase
            for flips in ([pos], range(pos, 60))
        )
        tumor_votes = count_haplotype_votes(TUMOR, contig, phase)
        assert fragment_counts == [
            sum(votes[haplotype] > votes[1 - haplotype] for votes in tumor_votes)
            for haplotype in (0, 1)
        ]


def test_het_site_discovery_edge_cases(spark, tmp_path):
    # (normal, tumor) bases at each position. The reference base is A, except for N at the last position.
    pileups = [
        ("A" * 9 + "CCC", "AC"),
        ("A" * 10 + "CCC", "AC"),
        ("A" * 6 + "CCC", "AC"),
        ("A" * 5 + "T" * 5 + "G" * 5, ""),
        ("AAA" + "T" * 9, "GN"),
        ("A" * 5 + "C" * 5, "AC"),
    ]
    files = [(9, TUMOR, "cut.bam", b"", NOON)]
    for sample_id, sample_pileups in zip(
        (NORMAL, TUMOR), zip(*pileups, strict=True), strict=True
    ):
        records = [
            read(0, "chr1", pos, "1M", seq=base)
            for pos, bases in enumerate(sample_pileups)
            for base in bases
        ]
        files.append(
            (sample_id, sample_id, "a.bam", bam.encode([("chr1", 2)], records), NOON)
        )
    sample_sheet = [
        (NORMAL, 1, "normal", None, None),
        (TUMOR, 1, "tumor", NORMAL, None),
        (3, 1, "tumor", NORMAL, None),
    ]
    odd_study.write(
        tmp_path,
        {
            "bam_files": files,
            "sample_sheet": sample_sheet,
            "fasta_records": [(1, ">1\naaA\nAAN")],
        },
    )
    assert collect_sorted(
        bam_queries.discover_het_sites(spark, str(tmp_path))
    ) == approx_rows(
        [
            (TUMOR, "1", 0, 1, "A", "C", math.log2(2 / 12), 2, 12, 0.5, 0.25),
            (TUMOR, "1", 3, 2, "A", "G", None, 0, 15, None, 0.5),
            (TUMOR, "1", 4, 3, "A", "T", math.log2(2 / 12), 2, 12, None, 0.75),
        ]
    )
