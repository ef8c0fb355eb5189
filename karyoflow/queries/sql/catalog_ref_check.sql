SELECT * EXCLUDE (alts),
    CASE WHEN genome_ref IS NULL OR contains(genome_ref, 'N') THEN 'unknown'
        WHEN genome_ref = ref THEN 'match'
        WHEN list_contains(alts, genome_ref) THEN 'swapped'
        ELSE 'mismatch' END AS verdict
FROM (
    SELECT file_name, line_no, contig, start_pos, ref, alts,
        CASE WHEN count(genome_base) = count(*) THEN string_agg(genome_base, '' ORDER BY pos) END AS genome_ref
    FROM (SELECT *, unnest(range(start_pos, end_pos)) AS pos FROM vcf_records)
    LEFT JOIN genome_bases USING (contig, pos)
    GROUP BY ALL
)
