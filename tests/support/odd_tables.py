"""Small tables covering the edge cases that the jobs must handle.

All data, including the malformed lines, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow
import pyarrow.parquet as parquet
from pyspark.sql.pandas.types import to_arrow_schema

from pairstats.operators.battles import BATTLE_SCHEMA, EXPORT_SCHEMA

# The last two tokens sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TOKENS = [
    "null",
    "A",
    "1,000",
    "7,8,9",
    '"q"',
    "\\",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
]
TOKENS = (
    ["hub"] * 12
    + list("abcdefghij")
    + EDGE_CASE_TOKENS
    + ["no\u00a0break", "end\u2028"]
)
NAMES = TOKENS + [None, "", " ", "  ", " a", "a\tb"]
MALFORMED_LINES = [
    "\ufeffa b",
    "",
    " ",
    "   ",
    "a",
    "a ",
    "a\tb",
    " a b",
    "a  b",
    "  a",
    "a b  ",
]
MISSPELLED_TEXT = "Tu be, or nt to bee! To b\U00010400 or no\u0301t to hb hub: zzz ho"
# Just before the spring-forward DST transition in the test time zone.
START_TIME = datetime(2025, 3, 9, 1, 30)


def _make_arrival_metadata(rng):
    day = date(2025, 3, 3) + timedelta(rng.choice([0, 1, 6, 7, 8, 13, 21, 27, 28]))
    landed_at = datetime(day.year, day.month, day.day) + timedelta(
        days=rng.choice([1, 1, 9])
    )
    feed = rng.choice(["big", "big", "small", ""])
    return {
        "feed": feed,
        "file_name": f"{feed}/{day}",
        "log_date": day,
        "landed_at": landed_at,
    }


def _make_pair_lines(rng):
    lines = MALFORMED_LINES * 3 + [
        " ".join(rng.choices(TOKENS, k=3)) for _ in range(900)
    ]
    lines += ["loyal friend"] * 200
    trending_row = {
        **_make_arrival_metadata(rng),
        "log_date": date(2025, 3, 11),
        "line": "new craze",
    }
    return [{**_make_arrival_metadata(rng), "line": line} for line in lines] + [
        trending_row
    ] * 20


def _make_entry_lines(rng):
    lines = (
        MALFORMED_LINES * 3
        + ["p a a a", "p\x0bb\x0cc \t d\t"] * 6
        + ["solo lonely"] * 6
    )
    for _ in range(150):
        separator = rng.choice([" ", " ", "\t", "  "])
        lines.append(separator.join(rng.choices(TOKENS, k=rng.choice([1, 2, 5, 9]))))
    lines.append(" ".join(["wide", *TOKENS, *(f"rare{n}" for n in range(200))] * 2))
    return [{**_make_arrival_metadata(rng), "line": line} for line in lines]


def _make_service_calls(rng):
    calls = []
    for call_id in range(600):
        called_at = START_TIME + timedelta(minutes=20 * rng.randrange(12))
        delay_seconds = rng.choice([0, 1, -30, 3600, 3600.000001, 250_000])
        calls.append(
            {
                "call_id": call_id,
                "request_id": rng.choice([None, 1, 1, 1, 2, -3]),
                "source": rng.choice(NAMES),
                "target": rng.choice(NAMES),
                "called_at": rng.choice([None] + [called_at] * 9),
                "received_at": called_at + timedelta(seconds=delay_seconds),
            }
        )
    return calls + calls[::7]


def _make_saved_lines(rng, raw_scores, **extra_columns):
    lines = [
        f"{rng.choice(['a', 'b', '', '1,000'])},{rng.choice(TOKENS)},{rng.choice(raw_scores)}"
        for _ in range(400)
    ]
    return [
        {
            **{name: rng.choice(values) for name, values in extra_columns.items()},
            "run_date": date(2025, 2, rng.choice([10, 17, 24])),
            "file_name": "part-00000",
            "written_at": START_TIME + timedelta(hours=rng.randrange(2)),
            "line": line,
        }
        for line in lines + ["", "a", "a,b", "a,,b,2", ",,3"]
    ]


def _make_battle(rng, battle_number):
    battle = {
        field.name: rng.choice(
            NAMES if field.dataType.typeName() == "string" else [None, 0, 1, 410, -5]
        )
        for field in BATTLE_SCHEMA
    }
    for side in ("attacker_commander", "defender_commander"):
        commanders = ",".join(
            rng.choices(["Ann", " Ann ", "Bo", "Cy", "", " ", "\tBo"], k=4)
        )
        battle[side] = rng.choice([None, "", commanders, commanders])
    outcome = rng.choice(["won", "lost", "Won", None])
    return {
        **battle,
        "battle_number": battle_number,
        "attacker_outcome": outcome,
        "defender_4": None,
    }


def _make_export_line(rng):
    battle = _make_battle(rng, rng.choice([None, *range(180, 220)]))
    battle["year"] = rng.choice([410] * 9 + ["+07", "12k", "3.5", " 4", 2**31])
    fields = [
        "" if battle[name] is None else str(battle[name])
        for name in EXPORT_SCHEMA.names
    ]
    quote_all = rng.random() < 0.2
    line = ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or {",", '"'} & set(field)
            else field
        )
        for field in fields
    )
    return rng.choice([line] * 8 + [line[:30], line + ",x", 'a"' + line, ""])


def _make_battle_csv_lines(rng):
    lines = [",".join(EXPORT_SCHEMA.names)] * 2 + [
        _make_export_line(rng) for _ in range(200)
    ]
    return [
        {
            "file_name": "export.csv",
            "exported_at": START_TIME + timedelta(days=rng.randrange(3)),
            "landed_at": START_TIME + timedelta(days=rng.randrange(9)),
            "line": line,
        }
        for line in lines
    ]


def _documents(rng):
    texts = [None, "", " \n", "one", "la " * 41]
    for _ in range(40):
        words = rng.choices(TOKENS + ["to be or\nnot to\x0bbe"] * 4, k=30)
        texts.append(" ".join(words))
    langs = ["en", "", None]
    return [
        {"doc_id": doc_id, "text": text, "lang": rng.choice(langs), "source": "test"}
        for doc_id, text in enumerate(texts + texts[:8])
    ] + [{"doc_id": -1, "text": MISSPELLED_TEXT, "lang": "en", "source": "test"}]


def _events(rng):
    events = [
        {
            "event_id": rng.randrange(60),
            "ts": rng.choice(
                [None] + [START_TIME + timedelta(hours=3 * rng.randrange(80))] * 19
            ),
            "user_id": rng.choice([None, 1, 1, 1, 2, 3]),
            "event_type": rng.choice([None, "", " ", "view", "view", "buy", "log in"]),
        }
        for _ in range(400)
    ]
    return events + events[::5]


def _make_lineitem_rows(rng):
    items = [(rng.randrange(60), rng.choice([None, *range(12)])) for _ in range(400)]
    items += [
        (order, part) for order in (-1, -2) for part in range(300) if part % -order == 0
    ]
    return [{"l_orderkey": order, "l_partkey": part} for order, part in items]


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    integers = [
        "2",
        "+3",
        "-1",
        "007",
        "2147483650",
        "4,x",
        "",
        " 2",
        "2.5",
        "9" * 19,
        "\u0663",
    ]
    decimals = [*integers, "10.83", "1.5E1", " .5 ", "12."]
    decimals += ["NaN", "1e999", "1d", "0x1p3", "5\u2028"]
    tables = {
        "pair_lines": _make_pair_lines(rng),
        "entry_lines": _make_entry_lines(rng),
        "service_calls": _make_service_calls(rng),
        "saved_bigram_lines": _make_saved_lines(rng, decimals, scorer=["freq", "g_2"]),
        "saved_neighbor_lines": _make_saved_lines(rng, integers),
        "battles": [
            _make_battle(rng, battle_number) for battle_number in range(-3, 200)
        ],
        "battle_csv_lines": _make_battle_csv_lines(rng),
        "documents": _documents(rng),
        "events": _events(rng),
        "lineitem": _make_lineitem_rows(rng),
    }
    for name, rows in tables.items():
        if name.endswith("_lines"):
            rows = [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]
        schema = to_arrow_schema(BATTLE_SCHEMA) if name == "battles" else None
        parquet.write_table(
            pyarrow.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet"
        )
