WITH RECURSIVE chosen AS (
    SELECT contig, min(pos) AS pos, 1::BIGINT AS site_no FROM snp_sites GROUP BY contig
    UNION ALL
    SELECT c.contig, min(s.pos), site_no + 1
    FROM chosen c JOIN snp_sites s ON s.contig = c.contig AND s.pos >= c.pos + 100
    GROUP BY c.contig, site_no
)
SELECT c.contig, c.pos, site_no, count(*) - 1 AS n_skipped
FROM snp_sites s ASOF JOIN chosen c ON s.contig = c.contig AND s.pos >= c.pos
GROUP BY ALL
