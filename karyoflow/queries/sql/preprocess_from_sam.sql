SELECT tumor_id, row_number() OVER (PARTITION BY tumor_id ORDER BY contig_rank NULLS LAST, contig, pos) AS line_no,
    'chr' || contig || ':' || pos AS locus, log_r, tumor_depth, normal_depth
FROM pair_depths JOIN contig_ranks USING (contig) SEMI JOIN (
    SELECT tumor_id, contig, unnest(range(start_pos, end_pos)) AS pos
    FROM pairs
    JOIN (
        SELECT sample_id, contig, contig_length FROM declared_lengths
        UNION ALL
        SELECT sample_id, contig, max(end_pos) FROM mapped_reads ANTI JOIN contig_dicts USING (sample_id) GROUP BY ALL
    ) ON sample_id = normal_id
    JOIN vcf_records USING (contig)
    WHERE kept AND end_pos <= contig_length
        AND tumor_id IN (SELECT sample_id FROM aligned_reads) AND normal_id IN (SELECT sample_id FROM aligned_reads)
) USING (tumor_id, contig, pos)
