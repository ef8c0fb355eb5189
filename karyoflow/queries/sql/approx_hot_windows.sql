SELECT *, (sum(approx_reads) OVER (PARTITION BY sample_id))::BIGINT AS sample_reads
FROM (
    SELECT sample_id, contig, start_pos - start_pos % 1000 AS window_start, count(*) AS approx_reads
    FROM mapped_reads
    GROUP BY ALL
)
QUALIFY 200 * approx_reads >= sample_reads
