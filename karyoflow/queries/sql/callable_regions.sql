SELECT tumor_id, contig, min(pos) AS start_pos, max(pos) + 1 AS end_pos,
    avg(tumor_depth) AS mean_tumor_depth, avg(normal_depth) AS mean_normal_depth
FROM (
    SELECT *, pos - row_number() OVER (PARTITION BY tumor_id, contig ORDER BY pos) AS run
    FROM pair_depths
    WHERE tumor_depth >= 10 AND normal_depth >= 10
)
GROUP BY tumor_id, contig, run
