SELECT sample_id, contig, pos, ref, alt, ref_count, alt_count,
    CASE WHEN allele_depth < 10 THEN NULL WHEN baf < 0.1 THEN 0 WHEN baf > 0.9 THEN 2 ELSE 1 END AS alt_copies
FROM site_counts JOIN sample_sheet USING (sample_id)
WHERE sample_role = 'normal' AND allele_depth > 0
