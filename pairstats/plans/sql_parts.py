"""SQL fragments shared by the DuckDB reference queries.

They implement the definitions as directly as possible, with none of the Spark code's optimizations.
"""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\t-\r ]"


def build_query(select: str, *ctes: str) -> str:
    """Build a query from a ``SELECT`` and its common table expressions (CTEs)."""
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def pairs_cte(table: str) -> str:
    """Build the ``pairs`` CTE: the well-formed lines of ``table``, parsed into ``source, target``."""
    return f"""pairs AS (
        SELECT * EXCLUDE (fields), fields[1] AS source, fields[2] AS target
        FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS fields FROM {table})
        WHERE len(fields) >= 2)"""


def g2_expr(k11: str, k12: str, k21: str, k22: str) -> str:
    """Build the SQL expression for the rounded G2 statistic of a 2x2 contingency table."""
    total = f"({k11} + {k12} + {k21} + {k22})"
    cells = [(k11, k12, k21), (k12, k11, k22), (k21, k22, k11), (k22, k21, k12)]
    terms = " + ".join(
        f"""CASE WHEN {cell} = 0 THEN 0 ELSE ({cell}) * ln(({cell})::DOUBLE * {total}
            / (({cell} + {other_in_row})::DOUBLE * ({cell} + {other_in_column}))) END"""
        for cell, other_in_row, other_in_column in cells
    )
    return f"round(greatest(2 * ({terms}), 0), 8)"


def scored_cte(group_by: str = "") -> str:
    """Build the ``scored`` CTE: each distinct pair in ``pairs`` with its G2 ``score``.

    ``c`` is the pair count, ``h`` and ``t`` are the source and target totals, and ``n`` is the
    grand total, all per ``group_by`` group if one is given.
    """
    keys = f"{group_by}, " if group_by else ""
    return f"""scored AS (
        SELECT *, {g2_expr("c", "h - c", "t - c", "n - h - t + c")} AS score FROM (
            SELECT {keys}source, target, count(*) AS c,
                (sum(count(*)) OVER (PARTITION BY {keys}source))::BIGINT AS h,
                (sum(count(*)) OVER (PARTITION BY {keys}target))::BIGINT AS t,
                (sum(count(*)) OVER (PARTITION BY {keys}true))::BIGINT AS n
            FROM pairs GROUP BY {keys}source, target))"""


def neighbors_cte(window: int) -> str:
    """Build the ``neighbors`` CTE: a line's token pairs at most ``window`` apart, in both directions."""
    return f"""neighbors AS (
        SELECT a.id, a.token AS word, b.token AS neighbor, a.distance
        FROM (SELECT *, unnest(range(-{window}, {window} + 1)) AS distance FROM tokens) a
        JOIN tokens b ON b.id = a.id AND b.place = a.place + a.distance
        WHERE a.distance != 0)"""


def top_five_cte(table: str, partition_by: str = "word") -> str:
    """Build the ``lists`` CTE: the top five pairs per partition, among those scoring above 1."""
    return f"""lists AS (
        SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, neighbor))::INT
            AS rank
        FROM {table} WHERE score > 1 QUALIFY rank <= 5)"""


PAIRS_CTE = pairs_cte("pair_lines")
SCORED_CTE = scored_cte()
MEETS_THRESHOLDS = "c >= 2 AND score >= 1"
IS_POSITIVELY_ASSOCIATED = "c::HUGEINT * n > h::HUGEINT * t"

ENTRIES_CTE = f"""entries AS (
    SELECT line_id, log_date, fields[1] AS parent, fields[2:] AS children FROM (
        SELECT *, string_split_regex(
            regexp_replace(line, '{WHITESPACE_PATTERN}+$', ''), '{WHITESPACE_PATTERN}+') AS fields
        FROM entry_lines)
    WHERE len(fields) > 1)"""

ENTRY_TOKENS_CTE = f"""{ENTRIES_CTE}, tokens AS (
    SELECT line_id AS id, log_date, parent,
        unnest(children) AS token, generate_subscripts(children, 1) AS place
    FROM entries)"""

DOCUMENT_TOKENS_CTE = r"""tokens AS (
    SELECT doc_id AS id, lang, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '[^\t-\r ]+') AS words FROM documents))"""

MATRIX_CTE = (
    "matrix AS (SELECT word, neighbor, count(*) AS score FROM neighbors GROUP BY ALL)"
)
ADJACENT_MATRIX_CTE = f"{ENTRY_TOKENS_CTE}, {neighbors_cte(1)}, {MATRIX_CTE}"
TOP_NEIGHBORS_CTE = f"{ADJACENT_MATRIX_CTE}, {top_five_cte('matrix')}"

VALID_CALLS_CTE = """calls AS (
    SELECT DISTINCT * FROM service_calls WHERE source != ' ' AND target != ' ')"""

EVENT_HISTORY_CTE = """history AS (
    SELECT DISTINCT user_id, ts, event_id, event_type FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)"""
