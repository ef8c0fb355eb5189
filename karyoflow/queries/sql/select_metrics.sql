SELECT tumor_id, contig, pos,
    row_number() OVER (PARTITION BY tumor_id ORDER BY contig_rank NULLS LAST, contig, pos) AS ordinal, log_r
FROM catalog_logr JOIN contig_ranks USING (contig)
