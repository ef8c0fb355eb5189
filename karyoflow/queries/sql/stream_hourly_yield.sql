SELECT sample_id, date_trunc('hour', sequenced_at) AS hour_start, count(*) AS n_rows,
    count(*) FILTER (is_mapped) AS n_mapped, coalesce(sum(span) FILTER (is_mapped), 0)::BIGINT AS covered_bases,
    count(*) FILTER (loaded_at > sequenced_at + INTERVAL 2 HOUR) AS n_late
FROM measured_rows
WHERE sequenced_at IS NOT NULL
GROUP BY 1, 2
