SELECT sample_id, target_id, coalesce(max(read_count), 0) AS read_count, avg(coalesce(depth, 0)) AS mean_depth,
    min(coalesce(depth, 0)) AS min_depth, max(coalesce(depth, 0)) AS max_depth,
    count(*) FILTER (depth >= 10) AS bases_10x
FROM (SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM mapped_reads)) AS sample_id FROM target_bases)
LEFT JOIN base_depths USING (sample_id, contig, pos)
LEFT JOIN target_counts USING (sample_id, target_id)
GROUP BY sample_id, target_id
