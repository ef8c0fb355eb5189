SELECT sample_id, contig, pos, count(*) AS depth, count(DISTINCT loaded_at::DATE) AS n_loads,
    max(loaded_at)::DATE AS last_load
FROM read_bases JOIN catalog_loci USING (contig, pos)
GROUP BY ALL
