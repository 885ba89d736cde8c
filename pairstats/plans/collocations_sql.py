"""DuckDB reference queries for :mod:`pairstats.plans.collocations`."""

from pairstats.plans.sql_parts import (
    EVENT_HISTORY_CTE,
    PAIRS_CTE,
    SCORED_CTE,
    MEETS_THRESHOLDS,
    VALID_CALLS_CTE,
    g2_expr,
    pairs_cte,
    scored_cte,
    build_query,
)


def _build_scored_query(select_sql: str, *ctes: str) -> str:
    return build_query(select_sql, PAIRS_CTE, SCORED_CTE, *ctes)


COLLOCATIONS_G2 = _build_scored_query(
    f"SELECT source, target, score FROM scored WHERE {MEETS_THRESHOLDS}"
)

COLLOCATIONS_FREQ = _build_scored_query(
    "SELECT source, target, c / n AS score FROM scored"
)

COLLOCATIONS_G2_ENTRIES = build_query(
    "SELECT source, target, score FROM scored WHERE score >= 1",
    pairs_cte("entry_lines"),
    SCORED_CTE,
)

INCREMENTAL_COLLOCATIONS = _build_scored_query(
    f"""SELECT source, target, c AS pair_count,
        min(log_date) AS first_date, max(log_date) AS last_date, score
    FROM scored JOIN pairs USING (source, target) WHERE {MEETS_THRESHOLDS} GROUP BY ALL"""
)

VALID_BIGRAMS = """SELECT call_id, source, target FROM service_calls
    WHERE source != ' ' AND target != ' '"""

BIGRAM_COUNTS = build_query(
    """SELECT source, target, count(*) AS pair_count,
        count(*) / (SELECT count(*) FROM calls) AS frequency
    FROM calls GROUP BY source, target""",
    VALID_CALLS_CTE,
)

BIGRAM_TOTAL = build_query("SELECT count(*) AS total FROM pairs", PAIRS_CTE)

HEAD_COUNTS = build_query(
    "SELECT source, count(*) AS head_count FROM pairs GROUP BY ALL", PAIRS_CTE
)

TAIL_COUNTS = build_query(
    "SELECT target, count(*) AS tail_count FROM pairs GROUP BY ALL", PAIRS_CTE
)

TOKEN_MARGINALS = build_query(
    """SELECT token, coalesce(h, 0) AS head_count, coalesce(t, 0) AS tail_count,
        (SELECT count(*) FROM pairs) AS total
    FROM (SELECT source AS token, count(*) AS h FROM pairs GROUP BY ALL)
    FULL JOIN (SELECT target AS token, count(*) AS t FROM pairs GROUP BY ALL) USING (token)""",
    PAIRS_CTE,
)

RELATIVE_FREQUENCY = _build_scored_query(
    "SELECT source, target, c AS pair_count, c / n AS score FROM scored"
)

CONTINGENCY = _build_scored_query(
    "SELECT source, target, c AS k11, h - c AS k12, t - c AS k21, n - h - t + c AS k22 FROM scored"
)

MIN_SUPPORT = f"{CONTINGENCY} WHERE c >= 2"

G2_SCORE = _build_scored_query("SELECT source, target, score FROM scored")

MIN_LLR = f"{G2_SCORE} WHERE score >= 1"

SORT_BY_SCORE = f"{COLLOCATIONS_G2} ORDER BY score DESC, source, target"

TOP_FOLLOWERS = _build_scored_query("""SELECT source, target, c AS pair_count,
        (row_number() OVER (PARTITION BY source ORDER BY c DESC, target))::INT AS rank,
        c / h AS probability
    FROM scored WHERE c > 1 QUALIFY rank <= 5""")

COLLOCATIONS_BY_FEED = build_query(
    f"""SELECT feed, source, target, c AS pair_count, score FROM scored WHERE {MEETS_THRESHOLDS}
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY score DESC, source, target) <= 20""",
    PAIRS_CTE,
    scored_cte("feed"),
)

EVENT_COLLOCATIONS = build_query(
    f"""SELECT source, target, c AS pair_count, h::DOUBLE * t / n AS expected, score
    FROM scored WHERE {MEETS_THRESHOLDS}""",
    EVENT_HISTORY_CTE,
    """pairs AS (
        SELECT event_type AS source,
            lead(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS target
        FROM history QUALIFY source != ' ' AND target != ' ')""",
    SCORED_CTE,
)

FREQUENCY_COVERAGE = _build_scored_query("""SELECT source, target, c AS pair_count,
        row_number() OVER by_count AS rank, sum(c) OVER by_count / n AS coverage
    FROM scored WINDOW by_count AS (ORDER BY c DESC, source, target)""")

THRESHOLD_SWEEP = _build_scored_query(
    """SELECT min_support, min_score, count(c) AS pairs_kept,
        coalesce(sum(c), 0)::BIGINT AS observations, count(DISTINCT source) AS sources
    FROM settings LEFT JOIN scored ON c >= min_support AND score >= min_score GROUP BY ALL""",
    """settings AS (
        SELECT *, unnest([1, 4, 7, 11, 100]) AS min_score
        FROM (SELECT unnest([1, 2, 5, 10, 50]) AS min_support))""",
)

ASSOCIATION_MEASURES = _build_scored_query(f"""SELECT source, target, c AS pair_count,
        if(c < e, -score, score) AS signed_g2,
        log2(c / e) AS pmi,
        2 * c / (h + t) AS dice,
        (c - e) / sqrt(c) AS t_score,
        n * (c * n - h * t)::DOUBLE ** 2 / (h::DOUBLE * t * (n - h) * (n - t)) AS chi_square
    FROM (SELECT *, h::DOUBLE * t / n AS e FROM scored) WHERE {MEETS_THRESHOLDS}""")

AVOIDED_PAIRS = _build_scored_query(
    f"""SELECT source, target, c AS pair_count, h::DOUBLE * t / n AS expected,
        {g2_expr("c", "h - c", "t - c", "n - h - t + c")} AS score
    FROM counted WHERE 4 * c * n <= h * t""",
    """expected AS (
        SELECT * FROM (SELECT DISTINCT source, h, n FROM scored)
        JOIN (SELECT DISTINCT target, t FROM scored) ON t >= (5 * n + h - 1) // h)""",
    """counted AS (
        SELECT expected.*, coalesce(c, 0) AS c
        FROM expected LEFT JOIN scored USING (source, target))""",
)

TRENDING_PAIRS = build_query(
    f"""SELECT week_start, source, target, a AS pair_count, b AS previous_count,
        {g2_expr("a", "this_week - a", "b", "last_week - b")} AS score
    FROM compared WHERE a >= 2 AND a * last_week > b * this_week AND score >= 6.63""",
    PAIRS_CTE,
    """weekly AS (
        SELECT date_trunc('week', log_date)::DATE AS week_start, source, target, count(*) AS c
        FROM pairs GROUP BY ALL)""",
    "weeks AS (SELECT week_start, sum(c)::BIGINT AS n FROM weekly GROUP BY ALL)",
    """compared AS (
        SELECT now.week_start, now.source, now.target, now.c AS a, coalesce(earlier.c, 0) AS b,
            this.n AS this_week, previous.n AS last_week
        FROM weekly now
        JOIN weeks this ON this.week_start = now.week_start
        JOIN weeks previous ON previous.week_start = now.week_start - 7
        LEFT JOIN weekly earlier ON earlier.week_start = previous.week_start
            AND earlier.source = now.source AND earlier.target = now.target)""",
)
