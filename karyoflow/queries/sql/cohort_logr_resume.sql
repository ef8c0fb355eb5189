WITH lines AS (
    SELECT *, 'chr' || contig || ':' || pos AS locus,
        row_number() OVER (ORDER BY contig_rank NULLS LAST, contig, pos) AS place
    FROM pair_depths JOIN requested_loci USING (contig, pos) JOIN contig_ranks USING (contig)
)
SELECT tumor_id, normal_id, count(locus) AS n_lines, count(locus) - count(log_r) AS n_missing,
    coalesce(sum(tumor_depth), 0)::BIGINT AS tumor_depth_sum,
    coalesce(sum(normal_depth), 0)::BIGINT AS normal_depth_sum,
    arg_min(locus, place) AS first_locus, arg_max(locus, place) AS last_locus
FROM pairs LEFT JOIN lines USING (tumor_id)
GROUP BY ALL
