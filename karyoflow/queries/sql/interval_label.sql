SELECT file_name, line_no, chrom || ':' || start_pos || '-' || end_pos || ',' AS label
FROM vcf_records
WHERE kept
