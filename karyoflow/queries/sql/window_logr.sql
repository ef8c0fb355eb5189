SELECT tumor_id, contig, window_start, tumor_reads, normal_reads,
    log2((nullif(tumor_reads, 0) / t.n_reads) / (nullif(normal_reads, 0) / n.n_reads)) AS log_r
FROM (
    SELECT tumor_id, normal_id, contig, start_pos - start_pos % 10000 AS window_start,
        count(*) FILTER (sample_id = tumor_id) AS tumor_reads, count(*) FILTER (sample_id = normal_id) AS normal_reads
    FROM pairs JOIN mapped_reads ON sample_id IN (tumor_id, normal_id)
    GROUP BY 1, 2, 3, 4
)
LEFT JOIN library_sizes t ON t.sample_id = tumor_id
LEFT JOIN library_sizes n ON n.sample_id = normal_id
