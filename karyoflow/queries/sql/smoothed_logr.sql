SELECT tumor_id, contig, pos, log_r, (count(*) OVER near)::INTEGER AS n_neighbors,
    median(log_r) OVER near AS smoothed_log_r
FROM catalog_logr
WHERE log_r IS NOT NULL
WINDOW near AS (PARTITION BY tumor_id, contig ORDER BY pos ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
