SELECT tumor_id, contig, pos, log_r, tumor_depth, normal_depth
FROM catalog_logr
