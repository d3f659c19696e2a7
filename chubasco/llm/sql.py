"""Brute-force DuckDB SQL versions of the exact corpus queries. They assume ids are non-null and unique."""

REPEATED_WORDS = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS is_whole FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
    repeats AS (
        SELECT *, is_whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows),
    marked AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
        FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"""regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# One row per word position in a document, with up to 13 words starting there, each followed by a space.
_WORD_POSITIONS_CTE = f"""
    texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    places AS (
        SELECT *, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts))"""

BENCHMARK_CONTAMINATION = f"""
    WITH {_WORD_POSITIONS_CTE},
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item, size, array_to_string(words[start : start + size - 1], ' ') || ' ' AS content
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)),
    occurrences AS (
        SELECT doc_id, place, item, size FROM places JOIN windows ON ahead = content
        UNION SELECT doc_id, place, item, size FROM places JOIN windows ON size < 13 AND starts_with(ahead, content)),
    hits AS (
        SELECT doc_id, count(DISTINCT hit) AS hits, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS hit FROM occurrences) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

URL_VERDICTS = f"""
    WITH rules (site, prefix, ruling) AS (VALUES
        ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    located AS (
        SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, site || prefix AS rule, coalesce(ruling, if(host = '', 'block', 'allow')) AS verdict
    FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

SHORT_LICENSE_NAMES = f"""
    WITH {_WORD_POSITIONS_CTE},
    names (phrase, label) AS (VALUES
        ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')),
    found AS (SELECT doc_id, place, label FROM places JOIN names ON starts_with(ahead, phrase))
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id, n_words"""
