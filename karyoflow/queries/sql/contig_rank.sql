SELECT contig, count(*) AS n_reads, contig_rank
FROM mapped_reads JOIN contig_ranks USING (contig)
GROUP BY ALL
