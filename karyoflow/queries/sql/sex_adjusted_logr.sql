WITH sexes AS (
    SELECT tumor_id, CASE WHEN n.sex IN ('XX', 'XY') THEN n.sex WHEN t.sex IN ('XX', 'XY') THEN t.sex END AS sex
    FROM pairs p
    JOIN sample_sheet t ON t.sample_id = tumor_id
    LEFT JOIN sample_sheet n ON n.sample_id = p.normal_id
)
SELECT tumor_id, contig, pos, sex, log_r,
    CASE WHEN sex = 'XY' AND contig IN ('X', 'x', 'Y', 'y') THEN log_r - 1 ELSE log_r END AS adjusted_log_r
FROM catalog_logr JOIN sexes USING (tumor_id)
WHERE sex IS DISTINCT FROM 'XX' OR contig NOT IN ('Y', 'y')
