WITH shares AS (
    SELECT sample_id, sample_role, target_id,
        coalesce(read_count, 0) / sum(read_count) OVER (PARTITION BY sample_id) AS share
    FROM (SELECT *, unnest((SELECT list(sample_id) FROM sample_sheet)) AS sample_id FROM valid_targets)
    JOIN autosomes USING (contig)
    JOIN sample_sheet USING (sample_id)
    LEFT JOIN target_counts USING (sample_id, target_id)
)
SELECT sample_id AS tumor_id, target_id, share AS tumor_share, panel_share,
    log2(nullif(share, 0) / nullif(panel_share, 0)) AS log_r
FROM shares
LEFT JOIN (
    SELECT target_id, median(share) AS panel_share FROM shares WHERE sample_role = 'normal' GROUP BY ALL
) USING (target_id)
WHERE sample_role = 'tumor' AND share IS NOT NULL
