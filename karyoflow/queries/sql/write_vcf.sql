SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY source.line_no) AS line_no, line_text
FROM vcf_lines source
ANTI JOIN (
    FROM vcf_records WHERE list_contains([split_part(entry, '=', 1) FOR entry IN entries], 'INT')
) USING (file_name, line_no)
