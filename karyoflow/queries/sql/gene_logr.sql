WITH touches AS (
    SELECT DISTINCT read_no, sample_id, gene
    FROM (SELECT *, row_number() OVER () AS read_no FROM mapped_reads) r
    JOIN valid_targets t ON r.contig = t.contig AND r.start_pos < t.end_pos AND t.start_pos < r.end_pos
)
SELECT tumor_id, gene, n_targets, tumor_reads, normal_reads,
    log2((nullif(tumor_reads, 0) / t.n_reads) / (nullif(normal_reads, 0) / n.n_reads)) AS log_r
FROM (
    SELECT tumor_id, normal_id, gene,
        count(*) FILTER (sample_id = tumor_id) AS tumor_reads, count(*) FILTER (sample_id = normal_id) AS normal_reads
    FROM pairs JOIN touches ON sample_id IN (tumor_id, normal_id)
    GROUP BY 1, 2, 3
)
JOIN (SELECT gene, count(*) AS n_targets FROM valid_targets GROUP BY ALL) USING (gene)
LEFT JOIN library_sizes t ON t.sample_id = tumor_id
LEFT JOIN library_sizes n ON n.sample_id = normal_id
