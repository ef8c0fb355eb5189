SELECT sample_id, percentile, len(depths) AS n_bases, depths[(percentile * len(depths) + 99) // 100] AS depth
FROM (
    SELECT sample_id, list(depth ORDER BY depth) AS depths, unnest([5, 25, 50, 75, 95, 99]) AS percentile
    FROM base_depths
    GROUP BY sample_id
)
