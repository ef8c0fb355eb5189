WITH RECURSIVE heterozygous AS (
    SELECT sample_id, contig, pos, ref, alt
    FROM site_counts JOIN sample_sheet USING (sample_id)
    WHERE sample_role = 'normal' AND allele_depth >= 10 AND baf BETWEEN 0.25 AND 0.75
), shown AS (
    SELECT DISTINCT sample_id, contig, read_name, pos
    FROM read_bases JOIN heterozygous USING (sample_id, contig, pos)
    WHERE base IN (ref, alt)
), links AS (
    SELECT DISTINCT sample_id, contig, a.pos AS member, b.pos AS partner
    FROM shown a JOIN shown b USING (sample_id, contig, read_name)
), reached AS (
    SELECT sample_id, contig, pos, pos AS member FROM heterozygous
    UNION
    SELECT sample_id, contig, pos, partner FROM reached JOIN links USING (sample_id, contig, member)
)
SELECT sample_id, contig, pos, min(member) AS block_start, max(member) AS block_last, count(*) AS block_sites
FROM reached
GROUP BY ALL
