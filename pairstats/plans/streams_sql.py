"""DuckDB batch reference queries for the final results of :mod:`pairstats.plans.streams`."""

from pairstats.plans.battles_sql import MERGED_BATTLES_CTE
from pairstats.plans.sql_parts import (
    EVENT_HISTORY_CTE,
    MATRIX_CTE,
    PAIRS_CTE,
    SCORED_CTE,
    MEETS_THRESHOLDS,
    TOP_NEIGHBORS_CTE,
    VALID_CALLS_CTE,
    neighbors_cte,
    build_query,
)

STREAM_COLLOCATIONS_G2 = build_query(
    f"SELECT source, target, c AS pair_count, score FROM scored WHERE {MEETS_THRESHOLDS}",
    PAIRS_CTE,
    SCORED_CTE,
)

STREAM_COOCCURRENCE = build_query("SELECT * FROM lists", TOP_NEIGHBORS_CTE)

STREAM_HOURLY_FREQUENCY = build_query(
    """SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY hour_start) AS frequency
    FROM hourly""",
    VALID_CALLS_CTE,
    """hourly AS (
        SELECT date_trunc('hour', called_at) AS hour_start, source, target, count(*) AS pair_count
        FROM calls WHERE received_at <= called_at + INTERVAL 1 HOUR GROUP BY ALL)""",
)

STREAM_CALL_NEIGHBORS = build_query(
    "SELECT * FROM matrix WHERE score > 1 AND word IS NOT NULL AND neighbor IS NOT NULL",
    """tokens AS (
        SELECT request_id || ' ' || source AS id, target AS token,
            row_number() OVER (PARTITION BY request_id, source ORDER BY called_at, call_id) AS place
        FROM (SELECT DISTINCT * FROM service_calls)
        WHERE request_id IS NOT NULL AND source IS NOT NULL AND called_at IS NOT NULL)""",
    neighbors_cte(1),
    MATRIX_CTE,
)

STREAM_NEW_PAIRS = build_query(
    """SELECT source, target, call_id, received_at FROM calls
    QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY received_at, call_id) = 1""",
    VALID_CALLS_CTE,
)

STREAM_EVENT_ENTRIES = build_query(
    """SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS child_count,
        string_agg(event_type, ' ' ORDER BY ts, event_id, event_type) AS children
    FROM numbered GROUP BY user_id, visit""",
    EVENT_HISTORY_CTE,
    """paused AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR AS returned
        FROM history)""",
    """numbered AS (
        SELECT *, count(*) FILTER (returned) OVER (PARTITION BY user_id ORDER BY ts) AS visit
        FROM paused)""",
)

STREAM_KING_RANKINGS = build_query(
    """SELECT side,
        row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, king NULLS FIRST) AS rank,
        king, count(*) AS battle_count
    FROM sides GROUP BY side, king""",
    MERGED_BATTLES_CTE,
    """sides AS (
        SELECT 'attacker' AS side, attacker_king AS king FROM merged
        UNION ALL SELECT 'defender', defender_king FROM merged)""",
)
