WITH genotypes AS (
    SELECT sample_id, case_id, contig, pos, CASE WHEN baf < 0.1 THEN 0 WHEN baf > 0.9 THEN 2 ELSE 1 END AS copies
    FROM site_counts JOIN sample_sheet USING (sample_id) JOIN autosomes USING (contig)
    WHERE allele_depth >= 10
)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_sites,
    count(*) FILTER (a.copies = b.copies) AS n_equal, count(*) FILTER (abs(a.copies - b.copies) = 2) AS n_opposite,
    n_equal / n_sites AS concordance, a.case_id = b.case_id AS same_case,
    CASE WHEN same_case THEN concordance < 0.8 ELSE concordance >= 0.8 END AS suspect
FROM genotypes a JOIN genotypes b ON a.contig = b.contig AND a.pos = b.pos AND a.sample_id < b.sample_id
GROUP BY a.sample_id, b.sample_id, a.case_id, b.case_id
