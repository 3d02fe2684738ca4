"""Brute-force (all-pairs) DuckDB SQL reference queries. Tests compare each job's output with its reference query."""

QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS places FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text, lead(word, 3) OVER in_text) AS four
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (four)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, least_id) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, least_id FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(least_id) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id, size
"""

HARD_NEGATIVES_SQL = """
WITH points AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE label IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_same,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM points anchor JOIN points other ON anchor.vec_id != other.vec_id WHERE anchor.vec_id % 100 = 0
),
positives AS (
    FROM scores WHERE is_same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive.vec_id ORDER BY other.score DESC, other.vec_id)::INT AS rank,
    other.vec_id AS negative_id, positive.score AS positive_score, other.score AS negative_score
FROM positives positive JOIN scores other USING (anchor_id)
WHERE NOT other.is_same AND 100 * other.score BETWEEN 80 * positive.score AND 100 * positive.score
QUALIFY rank <= 5
"""
