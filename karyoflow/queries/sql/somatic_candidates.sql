WITH letters AS (
    SELECT tumor_id, contig, pos, base AS alt,
        count(*) FILTER (sample_id = tumor_id) AS tumor_alt, count(*) FILTER (sample_id = normal_id) AS normal_alt
    FROM pairs JOIN read_bases ON sample_id IN (tumor_id, normal_id)
    WHERE is_trusted AND base IS NOT NULL
    GROUP BY 1, 2, 3, 4
), totals AS (
    SELECT tumor_id, contig, pos, sum(tumor_alt)::BIGINT AS tumor_total, sum(normal_alt)::BIGINT AS normal_total
    FROM letters
    GROUP BY ALL
)
SELECT tumor_id, contig, pos, alt, ref, tumor_alt, tumor_total, normal_alt, normal_total,
    listed IS NOT NULL AS in_catalog
FROM letters
JOIN totals USING (tumor_id, contig, pos)
JOIN (SELECT contig, pos, genome_base AS ref FROM genome_bases) USING (contig, pos)
LEFT JOIN (SELECT *, true AS listed FROM single_base_variants) USING (contig, pos, ref, alt)
WHERE ref IN ('A', 'C', 'G', 'T') AND ref <> alt
    AND tumor_alt >= 3 AND 10 * tumor_alt >= tumor_total AND normal_total >= 10 AND 50 * normal_alt <= normal_total
