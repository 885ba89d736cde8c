"""DuckDB reference queries for :mod:`pairstats.plans.files`."""

from pairstats.plans.sql_parts import (
    ENTRIES_CTE,
    ENTRY_TOKENS_CTE,
    PAIRS_CTE,
    SCORED_CTE,
    MEETS_THRESHOLDS,
    TOP_NEIGHBORS_CTE,
    neighbors_cte,
    pairs_cte,
    scored_cte,
    build_query,
    top_five_cte,
)

_WEEK_START_EXPR = "date_trunc('week', log_date)::DATE AS week_start"
_SCORE_FIELD_EXPR = "split_part(line, ',', 3)"
_INTEGER_SCORE_EXPR = f"if(regexp_full_match({_SCORE_FIELD_EXPR}, '[+-]?[0-9]+'), try_cast({_SCORE_FIELD_EXPR} AS BIGINT), NULL)"
_DECIMAL_SCORE_EXPR = rf"""if(
    regexp_full_match({_SCORE_FIELD_EXPR}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast({_SCORE_FIELD_EXPR} AS DOUBLE)), try_cast({_SCORE_FIELD_EXPR} AS DOUBLE), NULL)"""


def _saved_lines_cte(
    table: str, first_column: str, second_column: str, score_expr: str
) -> str:
    return f"""saved AS (
        SELECT *, {score_expr} AS score, score IS NULL AS malformed,
            if(malformed, NULL, split_part(line, ',', 1)) AS {first_column},
            if(malformed, NULL, split_part(line, ',', 2)) AS {second_column}
        FROM {table})"""


def _latest_scores_cte(key_columns: str) -> str:
    return f"""standing AS (
        SELECT {key_columns}, score FROM saved WHERE NOT malformed QUALIFY
            row_number() OVER (PARTITION BY {key_columns} ORDER BY written_at DESC, line_id DESC) = 1)"""


def _cumulative_weeks_cte(table: str) -> str:
    """Build the ``so_far`` CTE, which repeats each row for its own week and every later week."""
    return f"""so_far AS (
        SELECT * FROM {table}
        JOIN (SELECT DISTINCT {_WEEK_START_EXPR} FROM {table}) ON log_date < week_start + 7)"""


_SAVED_BIGRAMS_CTE = _saved_lines_cte(
    "saved_bigram_lines", "source", "target", _DECIMAL_SCORE_EXPR
)
_SAVED_PAIRS_CTE = _saved_lines_cte(
    "saved_neighbor_lines", "word", "neighbor", _INTEGER_SCORE_EXPR
)

TEXT_SCAN = "SELECT line FROM pair_lines"

READ_PAIRS = build_query(
    """SELECT line_id, source, target, source IS NULL AS malformed
    FROM pair_lines LEFT JOIN pairs USING (line_id)""",
    PAIRS_CTE,
)

MALFORMED_LINE_REPORT = build_query(
    r"""SELECT feed,
        CASE len(regexp_extract_all(line, '[^\t-\r\p{Z}]+'))
            WHEN 0 THEN if(line = '', 'empty', 'blank')
            WHEN 1 THEN 'one_field' ELSE 'wrong_separator' END AS reason,
        count(*) AS line_count, count(DISTINCT file_name) AS file_count,
        min(line_id) AS first_line_id
    FROM pair_lines ANTI JOIN pairs USING (line_id) GROUP BY ALL""",
    PAIRS_CTE,
)

READ_ENTRIES = build_query(
    """SELECT line_id, parent, len(children)::INT AS child_count,
        array_to_string(children, ' ') AS children
    FROM entries""",
    ENTRIES_CTE,
)

READ_SCORED_BIGRAMS = build_query(
    "SELECT line_id, scorer, run_date, source, target, score, malformed FROM saved",
    _SAVED_BIGRAMS_CTE,
)

READ_SCORED_PAIRS = build_query(
    "SELECT line_id, run_date, word, neighbor, score, malformed FROM saved",
    _SAVED_PAIRS_CTE,
)

WRITE_SCORED_BIGRAMS = build_query(
    "SELECT line, source, target, score, malformed FROM saved",
    PAIRS_CTE,
    SCORED_CTE,
    f"written AS (SELECT concat_ws(',', source, target, score) AS line FROM scored WHERE {MEETS_THRESHOLDS})",
    _saved_lines_cte("written", "source", "target", _DECIMAL_SCORE_EXPR),
)

WRITE_SCORED_PAIRS = build_query(
    "SELECT concat_ws(',', word, neighbor, score) AS line FROM lists", TOP_NEIGHBORS_CTE
)

SCHEDULED_RERUNS = build_query(
    """SELECT job, week_start, pair, count(*) AS line_count, sum(score) AS score FROM (
        SELECT 'freq' AS job, week_start, source || ',' || target AS pair, score FROM shares
        UNION ALL SELECT 'cooccur', week_start, word || ',' || neighbor, score FROM lists)
    GROUP BY ALL""",
    PAIRS_CTE,
    f"""shares AS (
        SELECT week_start, source, target,
            count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS score
        FROM (SELECT *, {_WEEK_START_EXPR} FROM pairs) GROUP BY week_start, source, target)""",
    ENTRY_TOKENS_CTE,
    neighbors_cte(1),
    f"""weekly AS (
        SELECT {_WEEK_START_EXPR}, word, neighbor, count(*) AS score
        FROM neighbors JOIN entries ON line_id = id GROUP BY ALL)""",
    top_five_cte("weekly", "week_start, word"),
)

RERUN_CHANGES = build_query(
    """SELECT week_start, pair, old.score AS old_score, new.score AS new_score,
        CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'dropped'
            ELSE 'changed' END AS status
    FROM (SELECT run + 1 AS run, pair, score FROM written) AS old
        FULL JOIN written AS new USING (run, pair) JOIN runs USING (run)
    WHERE old_score IS DISTINCT FROM new_score""",
    f"weekly AS (SELECT line, {_WEEK_START_EXPR} FROM pair_lines)",
    "runs AS (SELECT week_start, rank() OVER (ORDER BY week_start) AS run FROM weekly GROUP BY 1)",
    pairs_cte("weekly"),
    scored_cte("week_start"),
    f"""written AS (
        SELECT run, source || ',' || target AS pair, sum(score) AS score
        FROM scored JOIN runs USING (week_start) WHERE {MEETS_THRESHOLDS} GROUP BY ALL)""",
)

REFRESHED_COLLOCATIONS = build_query(
    f"""SELECT week_start, source || ',' || target AS pair,
        count(*) AS line_count, sum(score) AS score
    FROM scored WHERE {MEETS_THRESHOLDS} GROUP BY ALL""",
    _cumulative_weeks_cte("pair_lines"),
    pairs_cte("so_far"),
    scored_cte("week_start"),
)

REFRESHED_COOCCURRENCE = build_query(
    """SELECT week_start, word || ',' || neighbor AS pair,
        count(*) AS line_count, sum(score)::DOUBLE AS score
    FROM lists GROUP BY ALL""",
    _cumulative_weeks_cte("entry_lines"),
    ENTRY_TOKENS_CTE,
    neighbors_cte(1),
    """weekly AS (
        SELECT week_start, word, neighbor, count(*) AS score
        FROM neighbors JOIN so_far ON line_id = id GROUP BY ALL)""",
    top_five_cte("weekly", "week_start, word"),
)

SAVED_FORMAT_AUDIT = build_query(
    f"""SELECT source, target, pair_count, line AS saved_line,
        if({_INTEGER_SCORE_EXPR} IS NULL, 'unreadable', 'misread') AS outcome
    FROM written WHERE string_split(line, ',')[1:2] != [source, target]""",
    PAIRS_CTE,
    """written AS (
        SELECT source, target, count(*) AS pair_count,
            concat_ws(',', source, target, count(*)) AS line
        FROM pairs GROUP BY source, target)""",
)

SAVED_BIGRAMS_RERANK = build_query(
    """SELECT run_date, source, target, score,
        row_number() OVER (PARTITION BY run_date ORDER BY score DESC, source, target) AS rank
    FROM standing WHERE scorer = 'g_2' AND score >= 10.83""",
    _SAVED_BIGRAMS_CTE,
    _latest_scores_cte("scorer, run_date, source, target"),
)

SAVED_RUNS_DIFF = build_query(
    """SELECT scorer, source, target, older.score AS old_score, newer.score AS new_score,
        CASE WHEN older.score IS NULL THEN 'added' WHEN newer.score IS NULL THEN 'dropped'
            ELSE 'changed' END AS status
    FROM (SELECT * FROM aged WHERE age = 2) older
    FULL JOIN (SELECT * FROM aged WHERE age = 1) newer USING (scorer, source, target)
    WHERE older.score IS DISTINCT FROM newer.score""",
    _SAVED_BIGRAMS_CTE,
    _latest_scores_cte("scorer, run_date, source, target"),
    """aged AS (
        SELECT *, dense_rank() OVER (PARTITION BY scorer ORDER BY run_date DESC) AS age
        FROM standing)""",
)

SAVED_NEIGHBORS_MERGE = build_query(
    "SELECT * FROM lists",
    _SAVED_PAIRS_CTE,
    _latest_scores_cte("run_date, word, neighbor"),
    """merged AS (
        SELECT word, neighbor, sum(score)::BIGINT AS score, count(*) AS run_count
        FROM standing GROUP BY ALL)""",
    top_five_cte("merged"),
)

CALLS_TO_ENTRIES = r"""
    SELECT request_id, source AS parent, min(called_at) AS started_at, count(*) AS child_count,
        source || ' ' || string_agg(target, ' ' ORDER BY called_at, call_id) AS line
    FROM (SELECT DISTINCT * FROM service_calls)
    WHERE request_id IS NOT NULL AND called_at IS NOT NULL
        AND regexp_full_match(source, '[^\t-\r ]+') AND regexp_full_match(target, '[^\t-\r ]+')
    GROUP BY request_id, source"""
