WITH territory AS (SELECT DISTINCT contig, pos FROM target_bases)
SELECT *,
    sum(n_bases) OVER (PARTITION BY sample_id ORDER BY depth DESC) / (SELECT count(*) FROM territory) AS share_at_least
FROM (
    SELECT sample_id, coalesce(depth, 0) AS depth, count(*) AS n_bases
    FROM (SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM mapped_reads)) AS sample_id FROM territory)
    LEFT JOIN base_depths USING (sample_id, contig, pos)
    GROUP BY 1, 2
)
