WITH panel AS (
    SELECT sample_id FROM sample_sheet SEMI JOIN mapped_reads USING (sample_id) WHERE sample_role = 'normal'
)
SELECT contig, pos, ref, alt, frequency, count(*) FILTER (depth >= 10) AS n_covered,
    median(coalesce(depth, 0)) AS median_depth
FROM (SELECT *, unnest((SELECT list(sample_id) FROM panel)) AS sample_id FROM snp_sites)
LEFT JOIN base_depths USING (sample_id, contig, pos)
WHERE frequency BETWEEN 0.05 AND 0.95
GROUP BY contig, pos, ref, alt, frequency
HAVING n_covered > 0 AND 5 * n_covered >= 4 * count(*)
