SELECT normal_id, token, t.contig, start_pos, coalesce(t.end_pos, contig_length) AS end_pos,
    CASE WHEN contig_length IS NULL THEN 'unknown_contig'
        WHEN t.end_pos > contig_length THEN 'overrun'
        WHEN coalesce(t.end_pos, contig_length) <= start_pos THEN 'empty'
        ELSE 'ok' END AS verdict,
    count(*) AS n_mentions
FROM (SELECT *, unnest((SELECT list(DISTINCT normal_id) FROM pairs)) AS normal_id FROM loci_tokens) t
LEFT JOIN declared_lengths l ON l.sample_id = normal_id AND l.contig = t.contig
WHERE kind <> 'malformed'
GROUP BY ALL
