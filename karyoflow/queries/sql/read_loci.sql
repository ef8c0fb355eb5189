SELECT file_name, line_no, token_no, token, kind, contig, start_pos, end_pos
FROM loci_tokens
