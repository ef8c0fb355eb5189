SELECT *
FROM catalog_logr
JOIN (
    SELECT tumor_id, contig, pos, max(loaded_at) AS last_loaded_at
    FROM read_bases JOIN catalog_loci USING (contig, pos) JOIN pairs ON sample_id IN (tumor_id, normal_id)
    GROUP BY ALL
) USING (tumor_id, contig, pos)
