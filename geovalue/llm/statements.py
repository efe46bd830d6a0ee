"""DuckDB SQL reference versions of the corpus queries, used as a spec and an independent check."""

_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TRIM_PATTERN = r"'^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$'"

COMMON_LINE_REMOVAL = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, {_TRIM_PATTERN}, '', 'g'), {_LOWERCASE_ARGS}) AS key FROM numbered
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to,
       NULL::VARCHAR AS gap_reason
FROM payloads
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_ARGS}), {_WORD_PATTERN}) AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run FROM numbered
), twice AS (
    SELECT * FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM twice, range(8) steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len([w FOR w IN words IF regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]')]) AS lettered,
           len(regexp_extract_all(body, '[A-Z]')) AS capitals,
           len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*([-*] |•)')]) AS bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS ellipses
    FROM split LEFT JOIN repeated USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * n_words)::INT
        + 8 * (100 * lettered < 80 * n_words)::INT
        + 16 * (100 * capitals > 50 * word_chars)::INT
        + 32 * (100 * bullets > 90 * n_lines)::INT
        + 64 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
        + 128 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 256 * (100 * ellipses > 30 * n_lines)::INT
        + 512 * (n_words > 100000)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 != 0 AS base_failed,
       failure_bits & 63 = 0 AND bit_count(failure_bits) <= 1 AS kept,
       failure_bits, 'balanced-1' AS policy_version
FROM ledger
"""
