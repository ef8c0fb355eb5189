WITH lengths AS (
    FROM declared_lengths
    UNION ALL
    SELECT sample_id, contig, max(end_pos) FROM mapped_reads ANTI JOIN contig_dicts USING (sample_id) GROUP BY ALL
)
SELECT d.*
FROM pair_depths d
JOIN pairs USING (tumor_id)
JOIN lengths l ON l.sample_id = normal_id AND l.contig = d.contig AND pos < contig_length
