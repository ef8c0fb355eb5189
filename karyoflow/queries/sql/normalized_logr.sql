SELECT tumor_id, contig, pos, log_r, log_r - log2(t.n_reads / n.n_reads) AS scaled_log_r,
    log_r - middle AS centered_log_r
FROM catalog_logr
JOIN pairs USING (tumor_id)
LEFT JOIN (
    SELECT tumor_id, median(log_r) AS middle FROM catalog_logr JOIN autosomes USING (contig) GROUP BY ALL
) USING (tumor_id)
LEFT JOIN library_sizes t ON t.sample_id = tumor_id
LEFT JOIN library_sizes n ON n.sample_id = normal_id
WHERE log_r IS NOT NULL
