SELECT contig, pos, row_number() OVER (ORDER BY contig_rank NULLS LAST, contig, pos) AS ordinal,
    list(log_r ORDER BY tumor_id) AS tumor_log_r, list(0::DOUBLE) AS normal_log_r, count(log_r)::INTEGER AS n_values
FROM (SELECT DISTINCT contig, pos, unnest((SELECT list(tumor_id) FROM pairs)) AS tumor_id FROM catalog_logr)
JOIN contig_ranks USING (contig)
LEFT JOIN catalog_logr USING (tumor_id, contig, pos)
GROUP BY contig_rank, contig, pos
