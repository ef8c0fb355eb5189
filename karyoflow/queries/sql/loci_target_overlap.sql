WITH listed AS (
    SELECT contig, start_pos, end_pos, 'loci_only' AS side FROM loci_tokens WHERE kind = 'range'
    UNION ALL
    SELECT contig, start_pos, end_pos, 'target_only' FROM valid_targets
), pieces AS (
    SELECT contig, edge AS piece_start, lead(edge) OVER (PARTITION BY contig ORDER BY edge) AS piece_end
    FROM (SELECT DISTINCT contig, unnest([start_pos, end_pos]) AS edge FROM listed)
), covered AS (
    SELECT p.*, CASE WHEN min(side) = max(side) THEN min(side) ELSE 'both' END AS membership
    FROM pieces p JOIN listed l ON l.contig = p.contig AND start_pos <= piece_start AND piece_start < end_pos
    GROUP BY ALL
)
SELECT contig, min(piece_start) AS start_pos, max(piece_end) AS end_pos, membership
FROM (
    SELECT *, piece_end - sum(piece_end - piece_start) OVER (PARTITION BY contig, membership ORDER BY piece_end) AS run
    FROM covered
)
GROUP BY contig, membership, run
