SELECT sample_id, x_ratio, y_ratio,
    CASE WHEN y_ratio >= 0.1 THEN 'XY' WHEN y_ratio < 0.1 THEN 'XX' END AS inferred_sex,
    sex AS stated_sex, coalesce(inferred_sex <> sex, false) AS conflict
FROM sample_sheet
LEFT JOIN (
    SELECT sample_id,
        nullif(avg(coalesce(read_count, 0)) FILTER (contig IN (FROM autosomes)), 0) AS baseline,
        avg(coalesce(read_count, 0)) FILTER (contig = 'X') / baseline AS x_ratio,
        avg(coalesce(read_count, 0)) FILTER (contig = 'Y') / baseline AS y_ratio
    FROM (SELECT *, unnest((SELECT list(sample_id) FROM sample_sheet)) AS sample_id FROM valid_targets)
    LEFT JOIN target_counts USING (sample_id, target_id)
    GROUP BY sample_id
) USING (sample_id)
