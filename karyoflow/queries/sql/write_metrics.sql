SELECT tumor_id, unnest(['tumor_logR.txt', 'tumor_readDepth.txt', 'normal_readDepth.txt']) AS output_name,
    line_no, 'chr' || contig || ':' || pos AS locus, unnest([log_r, tumor_depth, normal_depth]) AS metric_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY tumor_id ORDER BY contig_rank NULLS LAST, contig, pos) AS line_no
    FROM catalog_logr JOIN contig_ranks USING (contig)
)
