"""DuckDB reference queries for the exact results of :mod:`pairstats.plans.graphs`, using transitive closure."""

from pairstats.plans.sql_parts import (
    ADJACENT_MATRIX_CTE,
    ENTRY_TOKENS_CTE,
    VALID_CALLS_CTE,
    build_query,
)

_TRANSITIVE_CLOSURE_CTE = """closure AS (
    SELECT src, dst FROM edges
    UNION SELECT closure.src, edges.dst FROM closure JOIN edges ON edges.src = closure.dst)"""

DEPENDENCY_CATALOG = build_query(
    """SELECT parent, child, count(*) FILTER (listed) AS entry_count,
        count(*) FILTER (NOT listed) AS call_count,
        CASE WHEN bool_and(listed) THEN 'entries_only' WHEN bool_or(listed) THEN 'both'
            ELSE 'calls_only' END AS status,
        min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS active_days
    FROM sightings GROUP BY parent, child""",
    ENTRY_TOKENS_CTE,
    """sightings (parent, child, day, listed) AS (
        SELECT parent, token, log_date, true FROM tokens WHERE parent != ''
        UNION ALL
        SELECT source, target, called_at::DATE, false FROM (SELECT DISTINCT * FROM service_calls)
        WHERE trim(source, ' ') != '' AND trim(target, ' ') != '')""",
)

OUTAGE_REACH = build_query(
    "SELECT failed, unnest(frontier) AS service, hops FROM levels WHERE hops > 0",
    VALID_CALLS_CTE,
    "edges AS (SELECT DISTINCT source, target FROM calls)",
    "busiest AS (SELECT target FROM calls GROUP BY target ORDER BY count(*) DESC, target LIMIT 10)",
    """levels AS (
        SELECT target AS failed, 0 AS hops, [target] AS frontier, [target] AS seen FROM busiest
        UNION ALL
        SELECT failed, hops + 1, list(DISTINCT source), seen || list(DISTINCT source)
        FROM levels JOIN edges ON list_contains(frontier, target)
        WHERE NOT list_contains(seen, source) GROUP BY failed, hops, seen)""",
)

CALL_CYCLES = build_query(
    """SELECT there.src AS service, min(there.dst) AS cycle_group, count(*) AS group_size
    FROM closure there JOIN closure back ON back.src = there.dst AND back.dst = there.src
    GROUP BY there.src HAVING count(*) > 1""",
    ENTRY_TOKENS_CTE,
    "edges AS (SELECT DISTINCT parent AS src, token AS dst FROM tokens)",
    _TRANSITIVE_CLOSURE_CTE,
)

NEIGHBOR_COMPONENTS = build_query(
    """SELECT src AS word, min(dst) AS component, count(*) AS component_size
    FROM closure GROUP BY src""",
    ADJACENT_MATRIX_CTE,
    """edges AS (
        SELECT word AS src, neighbor AS dst FROM matrix WHERE word != neighbor AND score > 1)""",
    _TRANSITIVE_CLOSURE_CTE,
)
