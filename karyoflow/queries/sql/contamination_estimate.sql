SELECT sample_id, count(*) AS n_sites, sum(ref_count)::BIGINT AS ref_reads,
    sum(allele_depth * (1 - frequency)) AS expected_reads, ref_reads / nullif(expected_reads, 0) AS contamination
FROM site_counts JOIN autosomes USING (contig)
WHERE frequency IS NOT NULL AND allele_depth >= 10 AND baf >= 0.8
GROUP BY sample_id
