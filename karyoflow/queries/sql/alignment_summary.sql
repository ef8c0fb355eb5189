SELECT sample_id, read_group, count(*) AS n_rows,
    count(*) FILTER (is_mapped) AS n_mapped,
    count(*) FILTER (is_mapped AND flag & 1024 > 0) AS n_duplicate,
    count(*) FILTER (is_mapped AND flag & 2304 > 0) AS n_further,
    count(*) FILTER (is_mapped AND flag & 512 > 0) AS n_failed,
    count(*) FILTER (is_mapped AND on_target) AS n_on_target,
    coalesce(sum(span) FILTER (is_mapped), 0)::BIGINT AS covered_bases,
    avg(mapq) FILTER (is_mapped AND mapq <> 255) AS mean_mapq
FROM (
    SELECT *, EXISTS (
        FROM valid_targets t WHERE t.contig = r.contig AND t.start_pos < r.start_pos + span AND r.start_pos < t.end_pos
    ) AS on_target
    FROM measured_rows r
)
GROUP BY sample_id, read_group
