"""DuckDB reference queries for :mod:`pairstats.plans.documents`."""

from pairstats.plans.sql_parts import (
    IS_POSITIVELY_ASSOCIATED,
    DOCUMENT_TOKENS_CTE,
    MATRIX_CTE,
    SCORED_CTE,
    MEETS_THRESHOLDS,
    neighbors_cte,
    scored_cte,
    build_query,
    top_five_cte,
)

_ADJACENT_PAIRS_CTE = """pairs AS (
    SELECT id, lang, token AS source, lead(token) OVER (PARTITION BY id ORDER BY place) AS target
    FROM tokens QUALIFY target IS NOT NULL)"""

DOCUMENT_COLLOCATIONS = build_query(
    f"SELECT lang, source, target, c AS pair_count, score FROM scored WHERE {MEETS_THRESHOLDS}",
    DOCUMENT_TOKENS_CTE,
    _ADJACENT_PAIRS_CTE,
    scored_cte("lang"),
)

TRIGRAM_COLLOCATIONS = build_query(
    f"SELECT source, target, c AS pair_count, score FROM scored WHERE {MEETS_THRESHOLDS}",
    DOCUMENT_TOKENS_CTE,
    """pairs AS (
        SELECT token || ' ' || lead(token) OVER running AS source,
            lead(token, 2) OVER running AS target
        FROM tokens WINDOW running AS (PARTITION BY id ORDER BY place)
        QUALIFY target IS NOT NULL)""",
    SCORED_CTE,
)

DOCUMENT_KEY_PHRASES = build_query(
    f"""SELECT id AS doc_id, source, target, count(*) AS occurrences, score
    FROM pairs JOIN scored USING (source, target) WHERE {MEETS_THRESHOLDS} AND {IS_POSITIVELY_ASSOCIATED}
    GROUP BY id, source, target, score
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, source, target) <= 3""",
    DOCUMENT_TOKENS_CTE,
    _ADJACENT_PAIRS_CTE,
    SCORED_CTE,
)

DOCUMENT_COOCCURRENCE = build_query(
    "SELECT * FROM lists",
    DOCUMENT_TOKENS_CTE,
    neighbors_cte(2),
    MATRIX_CTE,
    top_five_cte("matrix"),
)

# Join candidates on wildcard patterns, built by replacing one code point with "?" or inserting one.
SPELLING_SUGGESTIONS = build_query(
    """SELECT doc_id, position, token, suggestion,
        coalesce(before.c, 0) + coalesce(after.c, 0) AS support
    FROM candidates JOIN placed USING (token)
        LEFT JOIN pairs before ON (before.source, before.target) = (previous, suggestion)
        LEFT JOIN pairs after ON (after.source, after.target) = (suggestion, next)
    WHERE support >= 2
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY support DESC, suggestion) = 1""",
    r"""tokens AS (
        SELECT doc_id, lower(unnest(runs)) AS token, generate_subscripts(runs, 1) AS position
        FROM (SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{M}]+') AS runs FROM documents))""",
    """placed AS (
        SELECT *, lag(token) OVER running AS previous, lead(token) OVER running AS next
        FROM tokens WINDOW running AS (PARTITION BY doc_id ORDER BY position))""",
    "pairs AS (SELECT token AS source, next AS target, count(next) AS c FROM placed GROUP BY ALL)",
    """cuts AS (
        SELECT token, seen, token[:place] || '?' || token[place + 1:] AS widened,
            token[:place] || '?' || token[place + 2:] AS holed, place < length(token) AS has_hole
        FROM (
            SELECT token, count(*) AS seen, unnest(range(length(token) + 1)) AS place
            FROM tokens GROUP BY token))""",
    """shapes AS (
        SELECT token, seen, widened AS shape, true AS is_wider FROM cuts
        UNION ALL SELECT token, seen, holed, false FROM cuts WHERE has_hole)""",
    """candidates AS (
        SELECT DISTINCT rare.token, common.token AS suggestion
        FROM shapes rare JOIN shapes common USING (shape)
        WHERE rare.seen = 1 AND common.seen >= 10 AND NOT (rare.is_wider AND common.is_wider))""",
)
