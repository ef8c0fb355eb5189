SELECT contig, start_pos, end_pos, n_ranges
FROM merged_ranges
