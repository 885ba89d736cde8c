"""Straightforward DuckDB reference queries for the reports that can be expressed in SQL."""

EXACT_COPY_GROUPS = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW copies AS (PARTITION BY text)
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

URL_VERDICTS = r"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), spellings AS (
    SELECT url, regexp_extract(
        trim(url, ' '), '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)',
        ['host', 'path', 'query']) AS parts
    FROM (SELECT url FROM pages UNION SELECT url FROM blocklist)
), addresses AS (
    SELECT url, regexp_replace(lower(parts.host), '^www\.|\.?(:80|:443)?$', '', 'g')
        || rtrim(parts.path, '/') || '?' || array_to_string(list_sort([
            pair FOR pair IN string_split(parts.query, '&')
            IF NOT regexp_matches(pair, '^$|^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)')
        ]), '&') AS address
    FROM spellings
), located AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           coalesce(address != '?' AND address IN (
               SELECT address FROM blocklist JOIN addresses USING (url)), false) AS listed
    FROM pages LEFT JOIN addresses USING (url)
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule,
       coalesce(verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM located AS page LEFT JOIN rules
    ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to, coalesce(url, 'about:blank') AS url
FROM payloads
"""

RENDERED_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), lines AS (
    SELECT conv_id, role, text,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, md5(text)) AS n,
           '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS line
    FROM turns
), chats AS (
    SELECT min(conv_id) AS conv_id, count(*) AS copies, whole
    FROM (SELECT conv_id, string_agg(line, '' ORDER BY n) AS whole FROM lines GROUP BY conv_id)
    GROUP BY whole
), maximal AS (
    SELECT conv_id, copies FROM chats
    QUALIFY NOT coalesce(starts_with(lead(whole) OVER (ORDER BY whole), whole), false)
), placed AS (
    SELECT *, sum(length(line)) OVER (PARTITION BY conv_id ORDER BY n) - 1 AS stop FROM lines
)
SELECT conv_id, count(*) AS n_turns, copies, string_agg(line, '' ORDER BY n) AS text,
       coalesce(string_agg((stop - length(text || '<|im_end|>')) || ':' || stop, ',' ORDER BY n)
                FILTER (role = 'assistant'), '') AS loss_spans
FROM placed JOIN maximal USING (conv_id)
GROUP BY conv_id, copies
"""

SOURCE_DIVERGENCES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT id) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(id)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), odds AS (
    SELECT *, 5 * count(*) OVER own AS prior,
           1 + 1000000000 * (n + 5) // (sum(n) OVER own + prior) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
               // (sum(n) OVER (PARTITION BY lang) + prior) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM odds a JOIN odds b USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL SELECT lang, source, 'term', term, p - q FROM odds WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders (filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS filters (letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
), replayed AS (
    SELECT *, filter_order[step] AS letter, coalesce(list_min(
        [place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS removed_at
    FROM judged LEFT JOIN labels USING (doc_id), orders, range(1, 6) AS steps (step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step, count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM replayed GROUP BY part, filter_order, step, letter
"""
