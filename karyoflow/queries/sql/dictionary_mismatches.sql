WITH facts AS (
    SELECT sample_id, contig, contig_length, n_reads
    FROM declared_lengths
    FULL JOIN (SELECT sample_id, contig, count(*) AS n_reads FROM mapped_reads GROUP BY ALL) USING (sample_id, contig)
)
SELECT tumor_id, contig,
    CASE WHEN t.contig_length IS NOT NULL AND n.contig_length IS NOT NULL THEN 'length_differs'
        WHEN t.contig_length IS NOT NULL THEN 'tumor_only'
        WHEN n.contig_length IS NOT NULL THEN 'normal_only'
        ELSE 'undeclared' END AS problem,
    t.contig_length AS tumor_length, n.contig_length AS normal_length,
    coalesce(t.n_reads, 0) AS tumor_reads, coalesce(n.n_reads, 0) AS normal_reads
FROM (FROM pairs JOIN facts ON sample_id = tumor_id) t
FULL JOIN (FROM pairs JOIN facts ON sample_id = normal_id) n USING (tumor_id, contig)
WHERE NOT coalesce(t.contig_length = n.contig_length, false)
