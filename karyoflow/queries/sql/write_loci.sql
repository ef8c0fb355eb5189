SELECT row_number() OVER (ORDER BY contig_rank NULLS LAST, contig, start_pos) AS line_no,
    contig || ':' || start_pos || '-' || end_pos || ',' AS line_text
FROM merged_ranges JOIN contig_ranks USING (contig)
