"""DuckDB equivalents of the predefined queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from seasonlake.llm import line_dedup

TEXTS_WITHOUT_BOILERPLATE = rf"""
WITH distinct_pages AS (
    SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL
), page_lines AS (
    SELECT source, count(*) OVER (PARTITION BY source) AS site_pages,
        unnest(list_distinct(list_transform(
            string_split(text, chr(10)),
            lambda line: regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')
        ))) AS line
    FROM distinct_pages
), boilerplate AS (
    SELECT source, list(line) AS lines
    FROM (
        SELECT source, line FROM page_lines WHERE line <> '' GROUP BY source, line, site_pages
        HAVING count(*) >= {line_dedup.MIN_PAGES} AND count(*) / site_pages > {line_dedup.MAX_RATIO}
    )
    GROUP BY source
), split AS (
    SELECT doc_id, d.source, text, string_split(text, chr(10)) AS before,
        list_filter(before, lambda line: NOT list_contains(
            coalesce(lines, []), regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')
        )) AS kept
    FROM documents d LEFT JOIN boilerplate b ON d.source IS NOT DISTINCT FROM b.source
)
SELECT doc_id, source,
    CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
    coalesce(len(before), 0) AS n_lines, coalesce(len(before) - len(kept), 0) AS n_dropped_lines
FROM split
"""

# Connected components. Expects a "links" (a, b) CTE that lists each edge in both directions.
_REACH = """reach(a, b) AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), classes AS (
    SELECT a, min(b) AS component_id, any_value(n_links) AS n_links
    FROM reach JOIN (SELECT a, count(*) AS n_links FROM links GROUP BY a) USING (a)
    GROUP BY a
)"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, 1 + least(len(words), greatest(len(words) - 4, 1))),
        lambda start: array_to_string(words[start:start + 4], ' ')
    )) AS shingles
    FROM split
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM entries x JOIN entries y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
), {_REACH}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM sets LEFT JOIN classes ON a = doc_id
"""

EMBEDDING_CLASSES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
        AND len(list_filter(embedding, lambda value: value <> 0)) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON len(x.vector) = len(y.vector) AND x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95
), {_REACH}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
    coalesce(component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN classes ON a = vec_id
"""

SOURCE_DIVERGENCES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
        ) AS terms
    FROM documents
), uses AS (
    SELECT number, lang, source, unnest(terms) AS term FROM texts
), vocabulary AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5)
        // sum(count(*) + 5) OVER (PARTITION BY lang) AS lang_share
    FROM uses GROUP BY lang, term HAVING count(DISTINCT number) >= 30
), shares AS (
    SELECT lang, source, term, lang_share, count(number) AS count,
        1 + 1000000000::HUGEINT * (count(number) + 5)
            // sum(count(number) + 5) OVER (PARTITION BY lang, source) AS share
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, lang_share
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.share - b.share)) AS value
    FROM shares a JOIN shares b
        ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share
    FROM shares WHERE count > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""

INFILLING_DIGESTS = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n, list_transform(
        [1, 9, 17, 25], lambda start: ('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT
    ) AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || substr(whole, 1, low) AS prefix,
        '<M>' || substr(whole, low + 1, high - low) AS middle,
        '<S>' || substr(whole, high + 1) AS suffix
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
        WHEN 'spm' THEN suffix || prefix || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
