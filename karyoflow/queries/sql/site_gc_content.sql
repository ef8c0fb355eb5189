SELECT contig, site AS pos,
    (count(strong) FILTER (is_near))::INTEGER AS known_near, avg(strong) FILTER (is_near) AS gc_near,
    count(strong)::INTEGER AS known_wide, avg(strong) AS gc_wide
FROM (
    SELECT w.contig, site, abs(place - site) <= 50 AS is_near,
        CASE WHEN genome_base IN ('G', 'C') THEN 1 WHEN genome_base IN ('A', 'T') THEN 0 END AS strong
    FROM (SELECT contig, pos AS site, unnest(range(pos - 500, pos + 501)) AS place FROM snp_sites) w
    LEFT JOIN genome_bases g ON g.contig = w.contig AND g.pos = place
)
GROUP BY contig, site
