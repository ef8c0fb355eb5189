SELECT *, contains(line_text, 'INT') AND NOT starts_with(line_text, '#CHROM') AS rescued
FROM vcf_lines
ANTI JOIN (
    FROM vcf_records WHERE list_contains([split_part(entry, '=', 1) FOR entry IN entries], 'INT')
) USING (file_name, line_no)
