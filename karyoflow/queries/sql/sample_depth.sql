SELECT sample_id, contig, pos, listed IS NOT NULL AS on_snp, CASE WHEN listed THEN depth ELSE 0 END AS depth
FROM base_depths
JOIN requested_loci USING (contig, pos)
LEFT JOIN (SELECT *, true AS listed FROM catalog_loci) USING (contig, pos)
