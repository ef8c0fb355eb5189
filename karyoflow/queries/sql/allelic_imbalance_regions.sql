SELECT tumor_id, contig, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_sites,
    avg(greatest(baf, 1 - baf)) AS mean_major_baf
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY tumor_id, contig ORDER BY pos) AS run
    FROM (SELECT *, row_number() OVER (PARTITION BY tumor_id, contig ORDER BY pos) AS place FROM informative_sites)
    WHERE baf <= 0.3 OR baf >= 0.7
)
GROUP BY tumor_id, contig, run
HAVING count(*) >= 3
