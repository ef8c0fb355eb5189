SELECT sample_id, target_id, count(*) AS n_fragments, list(reached_at ORDER BY reached_at)[10] AS ready_at
FROM (
    SELECT sample_id, target_id, read_name, min(loaded_at) AS reached_at
    FROM mapped_reads r
    JOIN valid_targets t ON r.contig = t.contig AND r.start_pos < t.end_pos AND t.start_pos < r.end_pos
    GROUP BY ALL
)
GROUP BY sample_id, target_id
