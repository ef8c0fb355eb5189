SELECT tumor_id, contig, pos, log2(nullif(tumor_depth, 0) / normal_depth) AS log_r,
    tumor_depth, normal_depth, tumor_dropped, normal_dropped
FROM (
    SELECT tumor_id, contig, pos,
        count(*) FILTER (sample_id = tumor_id AND is_trusted) AS tumor_depth,
        count(*) FILTER (sample_id = normal_id AND is_trusted) AS normal_depth,
        count(*) FILTER (sample_id = tumor_id AND NOT is_trusted) AS tumor_dropped,
        count(*) FILTER (sample_id = normal_id AND NOT is_trusted) AS normal_dropped
    FROM read_bases JOIN catalog_loci USING (contig, pos) JOIN pairs ON sample_id IN (tumor_id, normal_id)
    GROUP BY tumor_id, contig, pos
)
WHERE normal_depth >= 10
