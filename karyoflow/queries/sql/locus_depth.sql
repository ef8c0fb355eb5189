SELECT sample_id, contig, pos, coalesce(depth, 0) AS depth
FROM (SELECT *, unnest((SELECT list(sample_id) FROM sample_sheet)) AS sample_id FROM catalog_loci)
LEFT JOIN base_depths USING (sample_id, contig, pos)
