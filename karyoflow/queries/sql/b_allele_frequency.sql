SELECT sample_id, contig, pos, ref, alt, depth, ref_count, alt_count, baf
FROM variant_counts
