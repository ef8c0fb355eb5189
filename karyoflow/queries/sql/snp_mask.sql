SELECT tumor_id, contig, pos, listed IS NOT NULL AS on_snp,
    CASE WHEN listed THEN log_r ELSE 0 END AS log_r,
    CASE WHEN listed THEN tumor_depth ELSE 0 END AS tumor_depth,
    CASE WHEN listed THEN normal_depth ELSE 0 END AS normal_depth
FROM pair_depths
JOIN requested_loci USING (contig, pos)
LEFT JOIN (SELECT *, true AS listed FROM catalog_loci) USING (contig, pos)
