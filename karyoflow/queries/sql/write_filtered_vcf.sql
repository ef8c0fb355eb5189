SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY source.line_no) AS line_no, line_text
FROM vcf_lines source
WHERE NOT contains(line_text, 'INT') OR starts_with(line_text, '#CHROM')
