SELECT tumor_id, contig, min(pos) AS start_pos, max(pos) + 1 AS end_pos, tumor_depth, normal_depth, log_r
FROM (
    SELECT *, pos - row_number() OVER (PARTITION BY tumor_id, contig, tumor_depth, normal_depth ORDER BY pos) AS run
    FROM pair_depths
)
GROUP BY tumor_id, contig, tumor_depth, normal_depth, log_r, run
