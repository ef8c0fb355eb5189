SELECT contig, chunk_start, string_agg(coalesce(genome_base, 'N'), '' ORDER BY pos) AS bases
FROM (
    SELECT *, unnest(range(chunk_start, chunk_start + 1000)) AS pos
    FROM (SELECT DISTINCT contig, pos - pos % 1000 AS chunk_start FROM genome_bases)
)
LEFT JOIN genome_bases USING (contig, pos)
GROUP BY ALL
