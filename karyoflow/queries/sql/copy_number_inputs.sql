SELECT d.tumor_id, d.contig, d.pos,
    row_number() OVER (PARTITION BY d.tumor_id ORDER BY contig_rank NULLS LAST, d.contig, d.pos) AS ordinal,
    log_r AS tumor_log_r, 0::DOUBLE AS normal_log_r, t.baf AS tumor_baf, n.baf AS normal_baf
FROM pair_depths d
JOIN snp_sites USING (contig, pos)
JOIN contig_ranks USING (contig)
JOIN pairs USING (tumor_id)
LEFT JOIN site_counts t ON t.sample_id = d.tumor_id AND t.contig = d.contig AND t.pos = d.pos
LEFT JOIN site_counts n ON n.sample_id = normal_id AND n.contig = d.contig AND n.pos = d.pos
