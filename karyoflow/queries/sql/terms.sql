-- Terms that the definitions beside this file share. Each may use those above it.

CREATE VIEW pairs AS
SELECT sample_id AS tumor_id, normal_id, case_id
FROM sample_sheet
WHERE sample_role = 'tumor' AND normal_id IS NOT NULL;

CREATE VIEW measured_rows AS
SELECT *, coalesce(flag & 4 = 0 AND contig IS NOT NULL AND start_pos >= 0 AND span > 0, false) AS is_mapped
FROM (
    SELECT *,
        coalesce(list_sum([op[:-2]::BIGINT FOR op IN ops IF contains('MDN=X', op[-1])]), 0)::BIGINT AS span,
        coalesce(list_sum([op[:-2]::BIGINT FOR op IN ops IF contains('MIS=X', op[-1])]), 0)::BIGINT AS n_letters
    FROM (
        SELECT * REPLACE (regexp_replace(contig, '^chr', '') AS contig),
            CASE WHEN regexp_full_match(cigar, '([0-9]{1,9}[MIDNSHP=X])+')
                THEN regexp_extract_all(cigar, '[0-9]+[^0-9]') END AS ops
        FROM aligned_reads
    )
);

CREATE VIEW mapped_reads AS
SELECT *, start_pos + span AS end_pos,
    flag & 3840 = 0 AS is_primary,
    coalesce(flag & 3840 = 0 AND mapq BETWEEN 20 AND 254, false) AS is_trusted
FROM measured_rows
WHERE is_mapped;

CREATE VIEW autosomes AS
SELECT number::VARCHAR AS contig FROM range(1, 23) AS numbers(number);

CREATE VIEW library_sizes AS
SELECT sample_id, count(*) AS n_reads FROM mapped_reads JOIN autosomes USING (contig) GROUP BY ALL;

CREATE VIEW declared_lengths AS
SELECT sample_id, regexp_replace(contig, '^chr', '') AS contig, max(contig_length) AS contig_length
FROM contig_dicts
GROUP BY 1, 2;

-- One row per mapped read and position that it covers, with the base that it shows there.
CREATE VIEW read_bases AS
SELECT * EXCLUDE (letter), CASE WHEN regexp_full_match(letter, '[ACGTacgt]') THEN upper(letter) END AS base
FROM (
    SELECT sample_id, contig, start_pos + on_contig + step AS pos, read_name, flag, mapq, start_pos, end_pos,
        is_primary, is_trusted, loaded_at,
        CASE WHEN contains('M=X', op[-1]) AND length(seq) = n_letters THEN seq[on_read + step + 1] END AS letter,
        CASE WHEN length(qual) = length(seq) THEN unicode(qual[on_read + step + 1]) - 33 END AS base_quality
    FROM (
        SELECT *, unnest(range(op[:-2]::BIGINT)) AS step
        FROM (
            SELECT * EXCLUDE (ops), ops[op_no] AS op,
                coalesce(list_sum([o[:-2]::BIGINT FOR o IN ops[:op_no - 1] IF contains('MDN=X', o[-1])]), 0)::BIGINT
                    AS on_contig,
                coalesce(list_sum([o[:-2]::BIGINT FOR o IN ops[:op_no - 1] IF contains('MIS=X', o[-1])]), 0)::BIGINT
                    AS on_read
            FROM (SELECT *, generate_subscripts(ops, 1) AS op_no FROM mapped_reads)
        )
        WHERE contains('MDN=X', op[-1])
    )
);

CREATE VIEW base_depths AS
SELECT sample_id, contig, pos, count(*) AS depth
FROM (SELECT sample_id, contig, unnest(range(start_pos, end_pos)) AS pos FROM mapped_reads)
GROUP BY ALL;

CREATE VIEW pair_depths AS
SELECT tumor_id, contig, pos, log2(nullif(tumor_depth, 0) / nullif(normal_depth, 0)) AS log_r,
    tumor_depth, normal_depth
FROM (
    SELECT tumor_id, contig, pos,
        coalesce(max(depth) FILTER (sample_id = tumor_id), 0) AS tumor_depth,
        coalesce(max(depth) FILTER (sample_id = normal_id), 0) AS normal_depth
    FROM pairs JOIN base_depths ON sample_id IN (tumor_id, normal_id)
    GROUP BY tumor_id, contig, pos
);

CREATE VIEW vcf_records AS
SELECT file_name, line_no, line_text, f[1] AS chrom, regexp_replace(f[1], '^chr', '') AS contig,
    try_cast(f[2] AS BIGINT) - 1 AS start_pos, try_cast(f[2] AS BIGINT) - 1 + length(f[4]) AS end_pos,
    f[3] AS variant_id, upper(f[4]) AS ref,
    string_split(translate(f[5], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ',') AS alts,
    string_split(f[8], ';') AS entries, NOT contains(line_text, 'INT') AS kept
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM vcf_lines)
WHERE NOT starts_with(line_text, '#') AND len(f) >= 8 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]{1,10}')
    AND try_cast(f[2] AS BIGINT) > 0 AND regexp_full_match(f[4], '[ACGTNacgtn]+');

CREATE VIEW catalog_loci AS
SELECT DISTINCT contig, unnest(range(start_pos, end_pos)) AS pos FROM vcf_records WHERE kept;

CREATE VIEW catalog_logr AS
SELECT * FROM pair_depths JOIN catalog_loci USING (contig, pos);

CREATE VIEW single_base_variants AS
SELECT contig, start_pos AS pos, ref, alt,
    max(list_max([entry[4:]::DOUBLE FOR entry IN entries IF regexp_full_match(entry, 'AF=0\.[0-9]+')])) AS frequency
FROM (SELECT *, unnest(alts) AS alt FROM vcf_records WHERE kept)
WHERE ref IN ('A', 'C', 'G', 'T') AND alt IN ('A', 'C', 'G', 'T') AND ref <> alt
GROUP BY ALL;

CREATE VIEW snp_sites AS
SELECT * FROM single_base_variants QUALIFY count(*) OVER (PARTITION BY contig, pos) = 1;

CREATE VIEW variant_counts AS
SELECT *, ref_count + alt_count AS allele_depth, alt_count / nullif(ref_count + alt_count, 0) AS baf
FROM (
    SELECT sample_id, contig, pos, ref, alt, frequency, count(*) AS depth,
        count(*) FILTER (base = ref) AS ref_count, count(*) FILTER (base = alt) AS alt_count
    FROM read_bases JOIN single_base_variants USING (contig, pos)
    GROUP BY sample_id, contig, pos, ref, alt, frequency
);

CREATE VIEW site_counts AS
SELECT * FROM variant_counts SEMI JOIN snp_sites USING (contig, pos);

CREATE VIEW informative_sites AS
SELECT tumor_id, t.contig, t.pos, t.baf, log2(t.depth / n.depth) AS log_r
FROM pairs
JOIN site_counts t ON t.sample_id = tumor_id
JOIN site_counts n ON n.sample_id = normal_id AND n.contig = t.contig AND n.pos = t.pos
WHERE t.contig IN (FROM autosomes) AND t.allele_depth >= 10 AND n.allele_depth >= 10 AND n.baf BETWEEN 0.25 AND 0.75;

CREATE VIEW loci_tokens AS
SELECT file_name, line_no, token_no::INTEGER AS token_no, token, kind,
    CASE WHEN kind <> 'malformed' THEN regexp_replace(parts[1], '^chr', '') END AS contig,
    CASE kind WHEN 'range' THEN try_cast(parts[2] AS BIGINT) WHEN 'contig' THEN 0 END AS start_pos,
    CASE kind WHEN 'range' THEN try_cast(parts[3] AS BIGINT) END AS end_pos
FROM (
    SELECT *, regexp_split_to_array(token, '[:-]') AS parts,
        CASE WHEN regexp_full_match(token, '[A-Za-z0-9_.]+') THEN 'contig'
            WHEN regexp_full_match(token, '[A-Za-z0-9_.]+:[0-9]{1,10}-[0-9]{1,10}')
                AND try_cast(parts[2] AS BIGINT) <= try_cast(parts[3] AS BIGINT) THEN 'range'
            ELSE 'malformed' END AS kind
    FROM (
        SELECT file_name, line_no, generate_subscripts(pieces, 1) AS token_no, unnest(pieces) AS token
        FROM (
            SELECT *, regexp_extract_all(regexp_replace(line_text, '[ \t\r\n]', '', 'g'), '[^,]+') AS pieces
            FROM loci_lines
        )
    )
);

CREATE VIEW merged_ranges AS
WITH closed AS (
    SELECT contig, start_pos, coalesce(end_pos, longest) AS end_pos
    FROM loci_tokens
    LEFT JOIN (SELECT contig, max(contig_length) AS longest FROM declared_lengths GROUP BY ALL) USING (contig)
    WHERE start_pos < coalesce(end_pos, longest)
), run_starts AS (
    SELECT DISTINCT contig, start_pos
    FROM closed a
    WHERE NOT EXISTS (
        FROM closed b WHERE b.contig = a.contig AND b.start_pos < a.start_pos AND a.start_pos <= b.end_pos
    )
)
SELECT s.contig, s.start_pos, max(end_pos) AS end_pos, count(*) AS n_ranges
FROM closed c ASOF JOIN run_starts s ON c.contig = s.contig AND c.start_pos >= s.start_pos
GROUP BY ALL;

-- The rank of every contig that has reads or is requested; null for those that come last.
CREATE VIEW contig_ranks AS
SELECT contig,
    CASE WHEN regexp_full_match(contig, '[0-9]{1,9}') THEN try_cast(contig AS INTEGER)
        WHEN regexp_full_match(contig, '[Xx]') THEN 23
        WHEN regexp_full_match(contig, '[Yy]') THEN 24
        WHEN regexp_full_match(contig, '[Mm][Tt]?') THEN 25 END AS contig_rank
FROM (SELECT contig FROM mapped_reads UNION SELECT contig FROM loci_tokens);

-- The requested positions that any read covers.
CREATE VIEW requested_loci AS
SELECT d.contig, pos
FROM (SELECT DISTINCT contig, pos FROM base_depths) d
JOIN loci_tokens t ON t.contig = d.contig AND (kind = 'contig' OR pos >= start_pos AND pos < end_pos)
GROUP BY ALL;

CREATE VIEW genome_bases AS
SELECT contig, pos,
    translate(arg_min(letter, record_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS genome_base
FROM (
    SELECT record_id, regexp_replace(parts[1], '^chr', '') AS contig, unnest(letters) AS letter,
        coalesce(try_cast(parts[2] AS BIGINT), 0) + generate_subscripts(letters, 1) - 1 AS pos
    FROM (
        SELECT record_id, regexp_extract(record_text, '^[^ \t\r\n]*') AS title,
            regexp_split_to_array(title[2:], '[:-]') AS parts,
            regexp_extract_all(regexp_replace(record_text, '^[^\n]*', ''), '[^ \t\r\n]') AS letters
        FROM fasta_records
    )
    WHERE regexp_full_match(title, '>[A-Za-z0-9_.]+(:[0-9]{1,10}-[0-9]{1,10})?')
        AND coalesce(try_cast(parts[2] AS BIGINT) <= try_cast(parts[3] AS BIGINT), true)
)
GROUP BY ALL;

CREATE VIEW valid_targets AS
SELECT * REPLACE (regexp_replace(contig, '^chr', '') AS contig)
FROM capture_targets
WHERE 0 <= start_pos AND start_pos < end_pos;

CREATE VIEW target_bases AS
SELECT target_id, contig, unnest(range(start_pos, end_pos)) AS pos FROM valid_targets;

CREATE VIEW target_counts AS
SELECT sample_id, target_id, count(*) AS read_count
FROM mapped_reads r
JOIN valid_targets t ON r.contig = t.contig AND r.start_pos < t.end_pos AND t.start_pos < r.end_pos
GROUP BY ALL;

CREATE VIEW target_points AS
SELECT *, log_r - median(log_r) OVER (PARTITION BY tumor_id) AS centered_log_r
FROM (
    SELECT tumor_id, case_id, v.*, log2(t.read_count / n.read_count) AS log_r
    FROM pairs
    JOIN target_counts t ON t.sample_id = tumor_id
    JOIN target_counts n ON n.sample_id = normal_id AND n.target_id = t.target_id
    JOIN valid_targets v ON v.target_id = t.target_id
    WHERE contig IN (FROM autosomes)
);
