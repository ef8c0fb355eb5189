SELECT file_name, line_no, line_text
FROM vcf_lines
WHERE NOT contains(line_text, 'INT') OR starts_with(line_text, '#CHROM')
