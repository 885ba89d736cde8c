"""DuckDB reference queries for :mod:`pairstats.plans.battles`."""

from collections.abc import Sequence

from pairstats.operators.battles import BATTLE_SCHEMA, CUBE_DIMENSIONS, EXPORT_SCHEMA
from pairstats.plans.battles import COUNTED_COLUMNS
from pairstats.plans.sql_parts import (
    MATRIX_CTE,
    SCORED_CTE,
    MEETS_THRESHOLDS,
    build_query,
    top_five_cte,
)

_COLUMNS = ", ".join(BATTLE_SCHEMA.names)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'
_RAW_FIELD_EXPRS = {
    name: f"fields[{index}]" for index, name in enumerate(EXPORT_SCHEMA.names, 1)
}
_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in BATTLE_SCHEMA}
_INVALID_NUMBER_CONDITION = " OR ".join(
    f"""({_RAW_FIELD_EXPRS[name]} IS NOT NULL AND (try_cast({_RAW_FIELD_EXPRS[name]} AS {dtype}) IS NULL
        OR NOT regexp_full_match({_RAW_FIELD_EXPRS[name]}, '[+-]?[0-9]+')))"""
    for name, dtype in _COLUMN_TYPES.items()
    if dtype != "string"
)
_TYPED_COLUMN_EXPRS = ", ".join(
    f"if(status = 'ok', {_RAW_FIELD_EXPRS[name]}, NULL)::{dtype} AS {name}"
    for name, dtype in _COLUMN_TYPES.items()
)

_RECORDS_CTE = f"""split AS (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
    FROM battle_csv_lines WHERE line NOT IN ('', '{",".join(EXPORT_SCHEMA.names)}')),
records AS (
    SELECT line_id, exported_at, status, {_TYPED_COLUMN_EXPRS} FROM (
        SELECT *, CASE
            WHEN NOT regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN}){{25}}') THEN 'bad_shape'
            WHEN {_INVALID_NUMBER_CONDITION} THEN 'bad_number'
            WHEN fields[3] IS NULL THEN 'no_key' ELSE 'ok' END AS status
        FROM split))"""

MERGED_BATTLES_CTE = f"""{_RECORDS_CTE}, newest AS (
    SELECT {_COLUMNS} FROM records WHERE status = 'ok' QUALIFY
        row_number() OVER (PARTITION BY battle_number ORDER BY exported_at DESC, line_id DESC) = 1),
merged AS (
    SELECT *, 'kept' AS origin FROM battles ANTI JOIN newest USING (battle_number)
    UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN battles USING (battle_number)
    UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN battles USING (battle_number))"""


def _value_counts_cte(columns: Sequence[str], blank_rows: bool = False) -> str:
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS column_value, count(*) AS n
        FROM battles GROUP BY ALL UNION ALL SELECT '{name}', NULL, 0 WHERE {blank_rows}"""
        for name in columns
    )
    return f"cells AS ({counts_sql})"


def _ranking_query(section: str, column: str) -> str:
    return f"""SELECT '{section}', row_number() OVER (ORDER BY count(*) DESC, {column} NULLS FIRST)
        AS place, {column}, count(*)
    FROM battles GROUP BY {column} QUALIFY place <= 20"""


TABLE_SCAN = "SELECT * FROM battles"

TYPED_PROJECTION = (
    "SELECT battle_number, year, attacker_king, defender_king FROM battles"
)

FORMAT_ROWS = """SELECT battle_number, 'Battle Number ' || battle_number || ' was defended by '
    || coalesce(defender_king, 'null') || '.' AS message FROM battles"""

PREVIEW = "SELECT * FROM battles ORDER BY battle_number LIMIT 20"

TABLE_REPORT = f"""
    SELECT 'sentence' AS section, battle_number AS position, message AS label,
        NULL::BIGINT AS battle_count
    FROM ({FORMAT_ROWS})
    UNION ALL SELECT 'preview', battle_number, name, NULL FROM ({PREVIEW})
    UNION ALL {_ranking_query("attackers", "attacker_king")}
    UNION ALL {_ranking_query("defenders", "defender_king")}"""

VALUE_COUNTS = build_query(
    """SELECT column_name, column_value, n AS row_count, row_number()
        OVER (PARTITION BY column_name ORDER BY n DESC, column_value NULLS FIRST) AS rank
    FROM cells""",
    _value_counts_cte(COUNTED_COLUMNS),
)

TABLE_PROFILE = build_query(
    """SELECT column_name, sum(n)::BIGINT AS row_count,
        sum(if(column_value IS NULL, n, 0))::BIGINT AS null_count,
        count(column_value) AS distinct_count,
        first(column_value ORDER BY n DESC, column_value) FILTER (column_value IS NOT NULL)
            AS top_value,
        max(if(column_value IS NULL, 0, n)) AS top_count,
        max(length(column_value))::INT AS max_length
    FROM cells GROUP BY column_name""",
    _value_counts_cte(BATTLE_SCHEMA.names, blank_rows=True),
)

KING_LEDGER = """
    SELECT king,
        count(*) FILTER (attacker_king = king) AS attacks,
        count(*) FILTER (defender_king = king) AS defences,
        count(*) FILTER (attacker_king = king AND attacker_outcome = 'won')
            + count(*) FILTER (defender_king = king AND attacker_outcome = 'lost') AS wins,
        count(*) FILTER (attacker_king = king AND attacker_outcome = 'lost')
            + count(*) FILTER (defender_king = king AND attacker_outcome = 'won') AS losses,
        count(DISTINCT nullif(if(attacker_king = king, defender_king, attacker_king), king))
            AS opponents,
        min(year) AS first_year, max(year) AS last_year
    FROM (SELECT *, unnest(list_distinct([attacker_king, defender_king])) AS king FROM battles)
    GROUP BY king"""

_DIMENSIONS = ", ".join(CUBE_DIMENSIONS)
_GROUPING_LABEL_EXPRS = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in CUBE_DIMENSIONS
)

BATTLE_CUBE = f"""
SELECT concat_ws(',', {_GROUPING_LABEL_EXPRS}) AS grouped_by, {_DIMENSIONS}, count(*) AS battle_count,
    count(*) FILTER (attacker_outcome = 'won') AS wins, count(DISTINCT defender_king) AS defenders,
    sum(attacker_size)::BIGINT AS troops, median(attacker_size)::DOUBLE AS median_size
FROM battles GROUP BY CUBE ({_DIMENSIONS}) HAVING count(*) > 0"""

KING_RIVALRIES = build_query(
    f"""SELECT source AS attacker_king, target AS defender_king, c AS battle_count,
        h::DOUBLE * t / n AS expected, score
    FROM scored WHERE {MEETS_THRESHOLDS}""",
    """pairs AS (
        SELECT attacker_king AS source, defender_king AS target FROM battles
        WHERE attacker_king != ' ' AND defender_king != ' ')""",
    SCORED_CTE,
)

COMMANDER_COOCCURRENCE = build_query(
    "SELECT word AS commander, neighbor AS comrade, score AS side_count, rank FROM lists",
    """sides AS (
        SELECT battle_number, unnest([1, 2]) AS side,
            unnest([attacker_commander, defender_commander]) AS listed
        FROM battles)""",
    """members AS (
        SELECT DISTINCT battle_number, side, trim(unnest(string_split(listed, ',')), ' ') AS person
        FROM sides)""",
    """neighbors AS (
        SELECT a.person AS word, b.person AS neighbor
        FROM members a JOIN members b USING (battle_number, side)
        WHERE a.person != b.person AND a.person != '' AND b.person != '')""",
    MATRIX_CTE,
    top_five_cte("matrix"),
)

BATTLE_CSV_LOAD = build_query(
    f"SELECT line_id, status, {_COLUMNS} FROM records", _RECORDS_CTE
)

BATTLE_UPSERT = build_query("SELECT * FROM merged", MERGED_BATTLES_CTE)
