SELECT contig, pos, contig_rank, 'chr' || contig || ':' || pos AS locus, n_reads,
    row_number() OVER (ORDER BY contig_rank NULLS LAST, contig, pos) AS ordinal
FROM (SELECT contig, start_pos AS pos, count(*) AS n_reads FROM mapped_reads GROUP BY ALL)
JOIN contig_ranks USING (contig)
