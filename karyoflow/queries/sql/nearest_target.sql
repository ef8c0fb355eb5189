SELECT contig, pos, target_id, gene,
    CASE WHEN pos < start_pos THEN start_pos - pos
        WHEN pos >= end_pos THEN pos - end_pos + 1
        WHEN target_id IS NOT NULL THEN 0 END AS distance
FROM snp_sites LEFT JOIN valid_targets USING (contig)
QUALIFY row_number() OVER (PARTITION BY contig, pos ORDER BY distance, target_id) = 1
