SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY source_line) AS line_no,
    chrom || ':' || start_pos || '-' || end_pos || ',' AS line_text
FROM (SELECT file_name, line_no AS source_line, chrom, start_pos, end_pos, unnest(alts) FROM vcf_records WHERE kept)
