SELECT tumor_id, count(pos) AS n_lines, count(pos) - count(log_r) AS n_missing
FROM pairs LEFT JOIN catalog_logr USING (tumor_id)
GROUP BY ALL
