SELECT tumor_id, contig, pos, base, genome_base, tumor_reads, tumor_reverse, normal_reads, tumor_depth, normal_depth
FROM (
    SELECT tumor_id, contig, pos, base,
        count(*) FILTER (sample_id = tumor_id) AS tumor_reads,
        count(*) FILTER (sample_id = tumor_id AND flag & 16 > 0) AS tumor_reverse,
        count(*) FILTER (sample_id = normal_id) AS normal_reads
    FROM read_bases JOIN catalog_loci USING (contig, pos) JOIN pairs ON sample_id IN (tumor_id, normal_id)
    WHERE base IS NOT NULL
    GROUP BY tumor_id, contig, pos, base
)
JOIN pair_depths USING (tumor_id, contig, pos)
LEFT JOIN genome_bases USING (contig, pos)
