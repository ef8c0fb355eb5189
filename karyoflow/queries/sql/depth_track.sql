SELECT sample_id, contig, min(pos) AS start_pos, max(pos) + 1 AS end_pos, depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY sample_id, contig, depth ORDER BY pos) AS run FROM base_depths)
GROUP BY sample_id, contig, depth, run
