WITH last_entries AS (
    SELECT file_name, line_no, split_part(entry, '=', 1) AS info_key, arg_max(entry, place) AS entry
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM vcf_records)
    WHERE entry NOT IN ('', '.')
    GROUP BY 1, 2, 3
), infos AS (
    SELECT file_name, line_no,
        map_from_entries(list((info_key, CASE WHEN entry <> info_key THEN entry[length(info_key) + 2:] END))) AS info
    FROM last_entries
    GROUP BY ALL
)
SELECT file_name, line_no, alt_no::INTEGER AS alt_no, contig, start_pos, end_pos,
    nullif(variant_id, '.') AS variant_id, ref, nullif(nullif(alt, '.'), '') AS alt, coalesce(info, MAP {}) AS info
FROM (SELECT *, unnest(alts) AS alt, generate_subscripts(alts, 1) AS alt_no FROM vcf_records)
LEFT JOIN infos USING (file_name, line_no)
