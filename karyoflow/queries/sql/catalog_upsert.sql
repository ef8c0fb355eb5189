WITH winners AS (
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM vcf_updates)
    WHERE variant_id <> '.' AND (
        change_kind = 'withdraw'
        OR change_kind = 'put' AND f[3] = variant_id AND len(f) >= 8 AND f[1] <> '' AND NOT starts_with(f[1], '#')
            AND regexp_full_match(f[2], '[0-9]{1,10}') AND try_cast(f[2] AS BIGINT) > 0
            AND regexp_full_match(f[4], '[ACGTNacgtn]+')
    )
    QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT variant_id, contig, start_pos, end_pos, line_text, kept, NULL::BIGINT AS update_id
FROM vcf_records ANTI JOIN winners USING (variant_id)
UNION ALL
SELECT variant_id, regexp_replace(f[1], '^chr', ''), f[2]::BIGINT - 1, f[2]::BIGINT - 1 + length(f[4]), line_text,
    NOT contains(line_text, 'INT'), update_id
FROM winners
WHERE change_kind = 'put'
