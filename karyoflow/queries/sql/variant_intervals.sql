SELECT file_name, line_no, generate_subscripts(alts, 1)::INTEGER AS alt_no, contig, start_pos, end_pos
FROM vcf_records
WHERE kept
