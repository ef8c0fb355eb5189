SELECT DISTINCT * EXCLUDE (loaded_at)
FROM aligned_reads
