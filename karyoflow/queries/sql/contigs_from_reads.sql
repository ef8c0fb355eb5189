SELECT sample_id, contig, max(end_pos) AS contig_length, count(*) AS n_reads
FROM mapped_reads
GROUP BY ALL
