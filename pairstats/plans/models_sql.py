"""DuckDB reference queries for the exact results of :mod:`pairstats.plans.models`."""

from pairstats.plans.sql_parts import ENTRY_TOKENS_CTE, build_query

UNUSUAL_ENTRIES = build_query(
    """SELECT id AS line_id, count(*) AS step_count,
        avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
    FROM surprises GROUP BY id""",
    ENTRY_TOKENS_CTE,
    """steps AS (
        SELECT id, token AS a, lead(token) OVER (PARTITION BY id ORDER BY place) AS b,
            log_date <= (SELECT max(log_date) FROM entry_lines) - 7 AS trains
        FROM tokens)""",
    "seen AS (SELECT a, b, count(*) AS c FROM steps WHERE trains GROUP BY ALL)",
    "heads AS (SELECT a, count(b) AS h FROM steps WHERE trains GROUP BY ALL)",
    """surprises AS (
        SELECT id, -ln((coalesce(c, 0) + 1) / (coalesce(h, 0) + (SELECT count(*) + 1 FROM heads)))
            AS surprise
        FROM steps LEFT JOIN seen USING (a, b) LEFT JOIN heads USING (a)
        WHERE NOT trains AND b IS NOT NULL)""",
)
