"""DuckDB reference queries for :mod:`pairstats.plans.neighbors`."""

from pairstats.plans.sql_parts import (
    ADJACENT_MATRIX_CTE,
    IS_POSITIVELY_ASSOCIATED,
    ENTRIES_CTE,
    ENTRY_TOKENS_CTE,
    MATRIX_CTE,
    SCORED_CTE,
    MEETS_THRESHOLDS,
    TOP_NEIGHBORS_CTE,
    neighbors_cte,
    build_query,
    top_five_cte,
)

_TOP_TARGETS_CLAUSE = f"""FROM scored WHERE {MEETS_THRESHOLDS} AND {IS_POSITIVELY_ASSOCIATED}
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY score DESC, target) <= 5"""

_PARENT_CHILDREN_CTE = (
    "owned AS (SELECT DISTINCT parent, token FROM tokens WHERE parent != '')"
)

COOCCURRENCE = build_query("SELECT word, neighbor, score FROM lists", TOP_NEIGHBORS_CTE)

ROLLING_COOCCURRENCE = build_query(
    "SELECT * FROM lists",
    ENTRY_TOKENS_CTE,
    neighbors_cte(1),
    """periods AS (
        SELECT end_date, word, neighbor, count(*) AS score
        FROM neighbors JOIN entries ON line_id = id
        JOIN (SELECT DISTINCT log_date AS end_date FROM entry_lines)
            ON log_date BETWEEN end_date - 6 AND end_date
        GROUP BY ALL)""",
    top_five_cte("periods", "end_date, word"),
)

WITH_CHILDREN = build_query(
    "SELECT line_id, parent, len(children)::INT AS child_count FROM entries",
    ENTRIES_CTE,
)

NEIGHBOR_PAIRS = build_query(
    "SELECT word, neighbor FROM neighbors", ADJACENT_MATRIX_CTE
)

PAIR_COUNTS = build_query(
    "SELECT * FROM matrix", ENTRY_TOKENS_CTE, neighbors_cte(2), MATRIX_CTE
)

MIN_COUNT = build_query("SELECT * FROM matrix WHERE score > 1", ADJACENT_MATRIX_CTE)

TOP_NEIGHBORS = build_query("SELECT * FROM lists", TOP_NEIGHBORS_CTE)

NEIGHBOR_LISTS = build_query(
    """SELECT word, count(*) AS neighbor_count, sum(score)::BIGINT AS total,
        string_agg(neighbor || ':' || score, ' ' ORDER BY score DESC, neighbor) AS neighbors
    FROM matrix WHERE score > 1 GROUP BY word""",
    ADJACENT_MATRIX_CTE,
)

MUTUAL_NEIGHBORS = build_query(
    """SELECT a.word, a.neighbor, a.score, a.rank AS neighbor_rank, b.rank AS word_rank
    FROM lists a JOIN lists b ON b.word = a.neighbor AND b.neighbor = a.word
    WHERE a.word < a.neighbor""",
    TOP_NEIGHBORS_CTE,
)

CHILD_SUGGESTIONS = build_query(
    """SELECT *, (row_number() OVER (PARTITION BY parent ORDER BY score DESC, suggestion))::INT
        AS rank
    FROM suggested QUALIFY rank <= 5""",
    TOP_NEIGHBORS_CTE,
    _PARENT_CHILDREN_CTE,
    """suggested AS (
        SELECT owned.parent, neighbor AS suggestion, sum(score)::BIGINT AS score
        FROM owned JOIN lists ON word = token
        ANTI JOIN owned has ON has.parent = owned.parent AND has.token = neighbor
        WHERE neighbor != owned.parent GROUP BY ALL)""",
)

NEIGHBOR_DISTANCE_PROFILE = build_query(
    """SELECT word, follower, sum(n)::BIGINT AS occurrences,
        sum(n * distance) / sum(n) AS mean_distance,
        first(distance ORDER BY n DESC, distance)::INT AS usual_distance,
        max(n) / sum(n) AS usual_share
    FROM tallies GROUP BY ALL HAVING sum(n) >= 5""",
    ENTRY_TOKENS_CTE,
    neighbors_cte(5),
    """tallies AS (
        SELECT word, neighbor AS follower, distance, count(*) AS n
        FROM neighbors WHERE distance > 0 GROUP BY ALL)""",
)

WINDOW_SWEEP = build_query(
    """SELECT reach::INT AS "window", min_count, count(*) AS pairs_kept,
        sum(score)::BIGINT AS observations, count(DISTINCT word) AS words
    FROM (SELECT *, unnest([0, 1, 4, 9]) AS min_count FROM matrices)
    WHERE score > min_count GROUP BY ALL""",
    ENTRY_TOKENS_CTE,
    neighbors_cte(5),
    """matrices AS (
        SELECT reach, word, neighbor, count(*) AS score
        FROM (SELECT *, unnest(range(abs(distance), 6)) AS reach FROM neighbors) GROUP BY ALL)""",
)

NEIGHBORS_BY_G2 = build_query(
    f"SELECT source AS word, target AS neighbor, c AS pair_count, score {_TOP_TARGETS_CLAUSE}",
    ENTRY_TOKENS_CTE,
    neighbors_cte(2),
    "pairs AS (SELECT word AS source, neighbor AS target FROM neighbors)",
    SCORED_CTE,
)

PARENT_CHILD_G2 = build_query(
    f"SELECT source AS parent, target AS child, c AS pair_count, score {_TOP_TARGETS_CLAUSE}",
    ENTRY_TOKENS_CTE,
    "pairs AS (SELECT parent AS source, token AS target FROM tokens)",
    SCORED_CTE,
)

WHOLE_ENTRY_COOCCURRENCE = build_query(
    "SELECT * FROM lists",
    ENTRY_TOKENS_CTE,
    "bags AS (SELECT id, token, count(*) AS copies FROM tokens GROUP BY ALL)",
    """met AS (
        SELECT a.token AS word, b.token AS neighbor,
            a.copies * (b.copies - (a.token = b.token)::INT) AS times
        FROM bags a JOIN bags b USING (id))""",
    """matrix AS (
        SELECT word, neighbor, sum(times)::BIGINT AS score, count(*) AS line_count
        FROM met WHERE times > 0 GROUP BY ALL)""",
    top_five_cte("matrix"),
)

BASKET_COOCCURRENCE = build_query(
    "SELECT word AS part_key, neighbor AS neighbor_key, score AS order_count, rank FROM lists",
    "baskets AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem)",
    """neighbors AS (
        SELECT a.l_partkey AS word, b.l_partkey AS neighbor
        FROM baskets a JOIN baskets b USING (l_orderkey) WHERE a.l_partkey != b.l_partkey)""",
    MATRIX_CTE,
    top_five_cte("matrix"),
)

SIMILAR_PARENTS = build_query(
    """SELECT a.parent AS parent_a, b.parent AS parent_b, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.token = b.token AND a.parent < b.parent
    GROUP BY a.parent, b.parent, a.size, b.size HAVING jaccard >= 0.5""",
    ENTRY_TOKENS_CTE,
    _PARENT_CHILDREN_CTE,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY parent) AS size FROM owned QUALIFY size >= 5)",
)

FREQUENT_CHILD_RUNS = build_query(
    """SELECT array_to_string(run, ' ') AS children, len(run)::INT AS child_count,
        count(DISTINCT line_id) AS line_count, count(DISTINCT parent) AS parent_count
    FROM runs GROUP BY run HAVING line_count >= 5""",
    ENTRIES_CTE,
    "lengths AS (SELECT *, unnest([3, 4, 5]) AS n FROM entries)",
    """runs AS (
        SELECT line_id, parent,
            unnest([children[i:i + n - 1] FOR i IN range(1, len(children) - n + 2)]) AS run
        FROM lengths)""",
)

FREQUENT_CHILD_SETS = build_query(
    """SELECT array_to_string(items, ' ') AS children, len(items)::INT AS child_count,
        count(*) AS line_count, count(*) / (SELECT count(*) FROM entries) AS support
    FROM held WHERE len(items) > 1 GROUP BY items""",
    ENTRY_TOKENS_CTE,
    "members AS (SELECT DISTINCT id, token FROM tokens)",
    """held AS (
        SELECT id, [token] AS items FROM members
        UNION ALL
        SELECT id, list_append(items, token) FROM held JOIN members USING (id)
        WHERE token > items[-1] AND len(items) < 4
        QUALIFY count(*) OVER (PARTITION BY items, token)
            >= greatest(10, (SELECT count(*) FROM entries) / 1000))""",
)
