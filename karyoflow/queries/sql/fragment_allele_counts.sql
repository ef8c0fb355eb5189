SELECT sample_id, contig, pos,
    count(*) FILTER (votes = [ref]) AS ref_fragments,
    count(*) FILTER (votes = [alt]) AS alt_fragments,
    count(*) FILTER (len(votes) = 1 AND votes[1] NOT IN (ref, alt)) AS other_fragments,
    count(*) FILTER (len(votes) > 1) AS discordant_fragments,
    alt_fragments / nullif(ref_fragments + alt_fragments, 0) AS baf
FROM (
    SELECT sample_id, contig, pos, ref, alt, read_name, list(DISTINCT base) AS votes
    FROM read_bases JOIN snp_sites USING (contig, pos)
    WHERE is_primary AND base IS NOT NULL AND base_quality >= 20
    GROUP BY ALL
)
GROUP BY sample_id, contig, pos
