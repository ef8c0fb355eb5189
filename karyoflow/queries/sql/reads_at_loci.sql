SELECT sample_id, contig, pos, read_name, flag, mapq, start_pos, end_pos, base
FROM read_bases JOIN catalog_loci USING (contig, pos)
