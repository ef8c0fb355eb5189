SELECT file_name, line_no, line_text
FROM vcf_lines
