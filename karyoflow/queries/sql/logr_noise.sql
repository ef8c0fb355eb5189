SELECT tumor_id, count(*) AS n_targets, median(log_r) AS median_log_r,
    count(jump) AS n_jumps, median(jump) AS median_jump
FROM (
    SELECT *,
        abs(log_r - lag(log_r) OVER (PARTITION BY tumor_id, contig ORDER BY start_pos, end_pos, target_id)) AS jump
    FROM target_points
)
GROUP BY ALL
