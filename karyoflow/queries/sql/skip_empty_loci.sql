SELECT sample_id, contig, pos, depth
FROM base_depths JOIN catalog_loci USING (contig, pos) JOIN sample_sheet USING (sample_id)
