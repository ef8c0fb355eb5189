SELECT sample_id, read_name, flag, contig, start_pos, end_pos
FROM mapped_reads
