SELECT sample_id, verdict, count(*) AS n_rows
FROM (
    SELECT sample_id,
        CASE WHEN flag & 4 > 0 THEN 'unmapped'
            WHEN contig IS NULL OR start_pos IS NULL OR start_pos < 0 THEN 'no_position'
            WHEN span = 0 THEN 'bad_cigar'
            WHEN contig_length IS NULL AND sample_id IN (SELECT sample_id FROM contig_dicts) THEN 'unknown_contig'
            WHEN start_pos + span > contig_length THEN 'overrun'
            WHEN length(seq) <> n_letters THEN 'bad_seq'
            WHEN qual IS NOT NULL AND (seq IS NULL OR length(qual) <> length(seq)) THEN 'bad_qual'
            ELSE 'ok' END AS verdict
    FROM measured_rows LEFT JOIN declared_lengths USING (sample_id, contig)
)
GROUP BY ALL
