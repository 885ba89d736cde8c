"""Row-by-row reference implementations of some built-in queries, in plain Python.

Each public function takes a data folder and returns the expected rows of the query of the same name.
"""

import csv
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, groupby, pairwise, permutations, product
from statistics import fmean, median
from unicodedata import category

from tests.support import brute


def _group_by_key(items):
    groups = defaultdict(list)
    for key, value in items:
        groups[key].append(value)
    return groups


def _significant_pairs(pairs, attracted_only=False):
    """Return ``(source, target, count, G2)`` for pairs meeting both thresholds, by descending G2."""
    significant = [
        (*pair, count, score)
        for pair, (count, score, attracted) in brute.scored(Counter(pairs)).items()
        if count >= 2 and score >= 1 and (attracted or not attracted_only)
    ]
    return sorted(significant, key=lambda row: (-row[3], row))


def _significant_pairs_with_expected(pairs):
    pairs = [pair for pair in pairs if not {None, " "} & set(pair)]
    source_counts, target_counts = (Counter(side) for side in zip(*pairs))
    return [
        (a, b, c, source_counts[a] * target_counts[b] / len(pairs), g2)
        for a, b, c, g2 in _significant_pairs(pairs)
    ]


def _top_neighbors_by_g2(pairs):
    rows_by_source = _group_by_key(
        (row[0], row) for row in _significant_pairs(pairs, attracted_only=True)
    )
    return [row for rows in rows_by_source.values() for row in rows[:5]]


def _documents(folder):
    documents = brute.table(folder, "documents")
    return [(row, re.findall("[^\t-\r ]+", row["text"] or "")) for row in documents]


def _significant_phrases(folder):
    return _significant_pairs(
        [pair for _, tokens in _documents(folder) for pair in pairwise(tokens)], True
    )


def _cooccurrence_matrix(folder, window):
    return brute.matrix([entry.children for entry in brute.entries(folder)], window)


def _parse_integer(text):
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)


def _parse_float(text):
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return float(text) if math.isfinite(float(text)) else None


def _read_saved_runs(folder, table_name, parse_score):
    runs = defaultdict(dict)
    for row in sorted(
        brute.table(folder, table_name), key=lambda r: (r["written_at"], r["line_id"])
    ):
        source, target, raw_score, *_ = (row["line"] + ",,").split(",")
        if parse_score(raw_score) is not None:
            runs[row.get("scorer"), row["run_date"]][source, target] = parse_score(
                raw_score
            )
    return runs


def collocations_by_feed(folder):
    parsed = [
        (r["feed"], brute.fields(r["line"], " "))
        for r in brute.table(folder, "pair_lines")
    ]
    pairs_by_feed = _group_by_key(
        (feed, tuple(fields[:2])) for feed, fields in parsed if len(fields) > 1
    )
    return [
        (feed, *row)
        for feed, pairs in pairs_by_feed.items()
        for row in _significant_pairs(pairs)[:20]
    ]


def event_collocations(folder):
    columns = "user_id", "ts", "event_id", "event_type"
    events = {tuple(map(row.get, columns)) for row in brute.table(folder, "events")}
    sorted_events = sorted(event for event in events if None not in event)
    return _significant_pairs_with_expected(
        [(a[3], b[3]) for a, b in pairwise(sorted_events) if a[0] == b[0]]
    )


def frequency_coverage(folder):
    counts = brute.pair_counts(folder)
    ranked = sorted(counts, key=lambda pair: (-counts[pair], pair))
    for rank, (pair, running_total) in enumerate(
        zip(ranked, accumulate(map(counts.get, ranked))), 1
    ):
        yield *pair, counts[pair], rank, running_total / counts.total()


def token_marginals(folder):
    source_counts, target_counts = (
        Counter(side) for side in zip(*brute.pair_counts(folder).elements())
    )
    return [
        (token, source_counts[token], target_counts[token], source_counts.total())
        for token in source_counts | target_counts
    ]


def top_followers(folder):
    source_counts = {row[0]: row[1] for row in token_marginals(folder)}
    return [
        (*row, row[2] / source_counts[row[0]])
        for row in brute.top_neighbors(brute.pair_counts(folder))
    ]


def trending_pairs(folder):
    dated_pairs = brute.read_dated_pairs(folder)
    pairs_by_week = _group_by_key(
        (day - timedelta(day.weekday()), pair) for day, pair in dated_pairs
    )
    for week_start, current in pairs_by_week.items():
        previous = pairs_by_week.get(week_start - timedelta(7), [])
        for pair, a in Counter(current).items():
            b = previous.count(pair)
            if a >= 2 and a * len(previous) > b * len(current):
                if (
                    score := brute.g2(a, len(current) - a, b, len(previous) - b)
                ) >= 6.63:
                    yield week_start, *pair, a, b, score


def document_collocations(folder):
    pairs = (
        (row["lang"], pair)
        for row, tokens in _documents(folder)
        for pair in pairwise(tokens)
    )
    return [
        (lang, *row)
        for lang, lang_pairs in _group_by_key(pairs).items()
        for row in _significant_pairs(lang_pairs)
    ]


def trigram_collocations(folder):
    trigrams = (
        trigram for _, t in _documents(folder) for trigram in zip(t, t[1:], t[2:])
    )
    return _significant_pairs(
        (f"{first} {second}", third) for first, second, third in trigrams
    )


def document_key_phrases(folder):
    phrases = _significant_phrases(folder)
    for row, tokens in _documents(folder):
        counts = Counter(pairwise(tokens))
        matches = [
            (row["doc_id"], a, b, counts[a, b], g2)
            for a, b, _, g2 in phrases
            if counts[a, b]
        ]
        yield from matches[:3]


def collocation_concordance(folder):
    scores = {(a, b): score for a, b, _, score in _significant_phrases(folder)[:100]}
    for row, tokens in _documents(folder):
        for index, pair in enumerate(pairwise(tokens)):
            if pair in scores:
                contexts = tokens[:index][-5:], tokens[index + 2 :][:5]
                yield row["doc_id"], index + 1, *pair, scores[pair], *map(
                    " ".join, contexts
                )


def document_cooccurrence(folder):
    return brute.top_neighbors(
        brute.matrix([tokens for _, tokens in _documents(folder)], 2)
    )


def mutual_neighbors(folder):
    top_rows = brute.top_neighbors(_cooccurrence_matrix(folder, 1))
    reverse_ranks = {(neighbor, word): rank for word, neighbor, _, rank in top_rows}
    return [
        (*row, reverse_ranks[row[:2]])
        for row in top_rows
        if row[0] < row[1] and row[:2] in reverse_ranks
    ]


def child_suggestions(folder):
    neighbors_by_word = _group_by_key(
        (row[0], row[1:3])
        for row in brute.top_neighbors(_cooccurrence_matrix(folder, 1))
    )
    edges = {
        (e.parent, child)
        for e in brute.entries(folder)
        if e.parent
        for child in e.children
    }
    scores = Counter()
    for parent, child in edges:
        for neighbor, count in neighbors_by_word[child]:
            if neighbor != parent and (parent, neighbor) not in edges:
                scores[parent, neighbor] += count
    return brute.top_neighbors(scores, threshold=0)


def neighbor_distance_profile(folder):
    distances_by_pair = _group_by_key(
        (pair, distance)
        for entry in brute.entries(folder)
        for distance in range(1, 6)
        for pair in zip(entry.children, entry.children[distance:])
    )
    for pair, distances in distances_by_pair.items():
        if len(distances) >= 5:
            mode = max(range(1, 6), key=distances.count)
            yield *pair, len(distances), fmean(distances), mode, distances.count(
                mode
            ) / len(distances)


def window_sweep(folder):
    for window in range(1, 6):
        for threshold in (0, 1, 4, 9):
            if counts := {
                pair: n
                for pair, n in _cooccurrence_matrix(folder, window).items()
                if n > threshold
            }:
                yield window, threshold, len(counts), sum(counts.values()), len(
                    {a for a, _ in counts}
                )


def neighbors_by_g2(folder):
    return _top_neighbors_by_g2(_cooccurrence_matrix(folder, 2))


def parent_child_g2(folder):
    return _top_neighbors_by_g2(
        (entry.parent, c) for entry in brute.entries(folder) for c in entry.children
    )


def frequent_child_runs(folder):
    parents_by_ngram = _group_by_key(
        (ngram, entry.parent)
        for entry in brute.entries(folder)
        for size in (3, 4, 5)
        for ngram in set(zip(*(entry.children[offset:] for offset in range(size))))
    )
    return [
        (" ".join(ngram), len(ngram), len(p), len(set(p)))
        for ngram, p in parents_by_ngram.items()
        if len(p) >= 5
    ]


def unusual_entries(folder):
    training, held_out = brute.split_last_week(brute.entries(folder))
    bigram_counts = Counter(
        bigram for entry in training for bigram in pairwise(entry.children)
    )
    source_counts = Counter(source for source, _ in bigram_counts.elements())
    vocab_size = 1 + len({child for entry in training for child in entry.children})
    for entry in held_out:
        inverse_probs = [
            (source_counts[a] + vocab_size) / (bigram_counts[a, b] + 1)
            for a, b in pairwise(entry.children)
        ]
        if inverse_probs:
            yield entry.line_id, len(inverse_probs), fmean(
                map(math.log, inverse_probs)
            ), math.log(max(inverse_probs))


def neighbor_triangles(folder):
    edges = {
        (a, b)
        for (a, b), count in _cooccurrence_matrix(folder, 1).items()
        if a != b and count > 1
    }
    for word, neighbors in _group_by_key(edges).items():
        is_triangle = [pair in edges for pair in combinations(neighbors, 2)]
        yield word, len(neighbors), sum(is_triangle), fmean(is_triangle or [0])


def service_start_order(folder):
    entries = [entry for entry in brute.entries(folder) if entry.parent]
    edges = {(e.parent, child) for e in entries for child in [e.parent, *e.children]}
    reachable = {
        node: brute.shortest_path_lengths(edges, node)
        for node in {dst for _, dst in edges}
    }
    levels = {}
    for node in sorted(reachable, key=lambda node: len(reachable[node])):
        component = {other for other in reachable[node] if node in reachable[other]}
        levels[node] = max(
            (levels[other] + 1 for other in reachable[node].keys() - component),
            default=0,
        )
        yield node, min(component), levels[node]


def malformed_line_report(folder):
    def classify_line(line):
        return (
            ["blank", "one_field", "wrong_separator"][len(line.split()[:2])]
            if line
            else "empty"
        )

    malformed = [
        r
        for r in brute.table(folder, "pair_lines")
        if len(brute.fields(r["line"], " ")) < 2
    ]
    for key, rows in _group_by_key(
        ((row["feed"], classify_line(row["line"])), row) for row in malformed
    ).items():
        yield *key, len(rows), len({r["file_name"] for r in rows}), min(
            r["line_id"] for r in rows
        )


def multi_path_input_audit(folder):
    rows = sorted(
        brute.table(folder, "pair_lines"),
        key=lambda r: (r["landed_at"], r["file_name"]),
    )
    lines_by_file = _group_by_key(
        ((r["feed"], r["log_date"], r["file_name"]), r["line"]) for r in rows
    )
    originals = {}
    for (feed, day, name), lines in lines_by_file.items():
        original = originals.setdefault((feed, day, *sorted(lines)), name)
        pair_count = sum(len(brute.fields(line, " ")) > 1 for line in lines)
        yield feed, day, name, len(lines), pair_count, (
            None if original == name else original
        )


def saved_format_audit(folder):
    for (source, target), count in brute.pair_counts(folder).items():
        if "," in source + target:
            line = f"{source},{target},{count}"
            outcome = (
                "unreadable"
                if _parse_integer(line.split(",")[2]) is None
                else "misread"
            )
            yield source, target, count, line, outcome


def saved_runs_diff(folder):
    runs = sorted(_read_saved_runs(folder, "saved_bigram_lines", _parse_float).items())
    for scorer, scorer_runs in _group_by_key(
        (scorer, run) for (scorer, _), run in runs
    ).items():
        old, new = [{}, *scorer_runs][-2:]
        for pair in old | new:
            status = (
                "added" if pair not in old else "changed" if pair in new else "dropped"
            )
            if old.get(pair) != new.get(pair):
                yield scorer, *pair, old.get(pair), new.get(pair), status


def saved_neighbors_merge(folder):
    runs = _read_saved_runs(folder, "saved_neighbor_lines", _parse_integer).values()
    counts = _group_by_key(item for run in runs for item in run.items())
    top_rows = brute.top_neighbors(
        {pair: sum(run_counts) for pair, run_counts in counts.items()}
    )
    return [(a, b, score, len(counts[a, b]), rank) for a, b, score, rank in top_rows]


def king_ledger(folder):
    battles = brute.table(folder, "battles")
    sides = "attacker_king", "defender_king"
    for king in {battle[side] for battle in battles for side in sides} - {None}:
        attacks, defences = ([b for b in battles if b[side] == king] for side in sides)
        own_outcomes, opponent_outcomes = (
            Counter(b["attacker_outcome"] for b in group)
            for group in (attacks, defences)
        )
        opponents = {b[side] for b in attacks + defences for side in sides} - {
            None,
            king,
        }
        years = sorted({b["year"] for b in attacks + defences} - {None}) or [None]
        win_loss = (
            own_outcomes["won"] + opponent_outcomes["lost"],
            own_outcomes["lost"] + opponent_outcomes["won"],
        )
        yield king, len(attacks), len(defences), *win_loss, len(opponents), years[
            0
        ], years[-1]


def king_rivalries(folder):
    battles = brute.table(folder, "battles")
    return _significant_pairs_with_expected(
        [(b["attacker_king"], b["defender_king"]) for b in battles]
    )


def commander_cooccurrence(folder):
    pair_counts = Counter()
    for battle in brute.table(folder, "battles"):
        for side in ("attacker_commander", "defender_commander"):
            names = {name.strip(" ") for name in (battle[side] or "").split(",")} - {""}
            pair_counts.update(permutations(names, 2))
    return brute.top_neighbors(pair_counts)


def _parse_exported_battle(line, columns):
    int_columns = (
        "year major_death major_capture attacker_size defender_size summer".split()
    )
    value_bits = {"battle_number": 63, **dict.fromkeys(int_columns, 31)}
    if not re.fullmatch('(("([^"]|"")*"|[^",]*),){25}', line + ","):
        return None
    export_columns = ["name", "year", "battle_number", *columns[3:]]
    battle = {
        name: text or None
        for name, text in zip(export_columns, next(csv.reader([line])))
    }
    for name in filter(battle.get, value_bits):
        battle[name] = _parse_integer(battle[name])
        if (
            battle[name] is None
            or not -(2 ** value_bits[name]) <= battle[name] < 2 ** value_bits[name]
        ):
            return None
    return None if battle["battle_number"] is None else battle


def battle_history(folder):
    battles = brute.table(folder, "battles")
    lines = brute.table(folder, "battle_csv_lines")
    columns = list(battles[0])
    timelines = defaultdict(
        dict, {b["battle_number"]: {None: (None, b)} for b in battles}
    )
    for row in sorted(lines, key=lambda row: (row["exported_at"], row["line_id"])):
        if battle := _parse_exported_battle(row["line"], columns):
            timelines[battle["battle_number"]][row["exported_at"]] = (
                row["line_id"],
                battle,
            )
    for battle_number, timeline in timelines.items():
        versions, previous = [], None
        for exported_at, (line_id, battle) in timeline.items():
            if battle != previous:
                changed_columns = previous and ",".join(
                    c for c in columns if battle[c] != previous[c]
                )
                versions.append((line_id, exported_at, changed_columns))
            previous = battle
        for version, (current, following) in enumerate(
            pairwise([*versions, (None, None)]), 1
        ):
            yield battle_number, version, *current[:2], following[1], current[2]


def _group_by_week(dated_items):
    return sorted(
        _group_by_key(
            (day - timedelta(day.weekday()), item) for day, item in dated_items
        ).items()
    )


def rerun_changes(folder):
    old = {}
    for week_start, pairs in _group_by_week(brute.read_dated_pairs(folder)):
        scores_by_pair = _group_by_key(
            (f"{a},{b}", score) for a, b, _, score in _significant_pairs(pairs)
        )
        new = {pair: sum(scores) for pair, scores in scores_by_pair.items()}
        for pair in old.keys() | new.keys():
            status = (
                "added"
                if pair not in old
                else "dropped" if pair not in new else "changed"
            )
            if old.get(pair) != new.get(pair):
                yield week_start, pair, old.get(pair), new.get(pair), status
        old = new


def scheduled_reruns(folder):
    output_rows = []
    for week_start, pairs in _group_by_week(brute.read_dated_pairs(folder)):
        output_rows += [
            ("freq", week_start, *pair, n / len(pairs))
            for pair, n in Counter(pairs).items()
        ]
    for week_start, sequences in _group_by_week(
        (e.log_date, e.children) for e in brute.entries(folder)
    ):
        top_rows = brute.top_neighbors(brute.matrix(sequences, 1))
        output_rows += [("cooccur", week_start, *row[:3]) for row in top_rows]
    scores_by_key = _group_by_key(
        ((job, week_start, f"{a},{b}"), score)
        for job, week_start, a, b, score in output_rows
    )
    return [
        (*key, len(scores), float(sum(scores))) for key, scores in scores_by_key.items()
    ]


def dependency_catalog(folder):
    entries = [entry for entry in brute.entries(folder) if entry.parent]
    entry_dates = _group_by_key(
        ((e.parent, child), e.log_date) for e in entries for child in e.children
    )
    call_dates = _group_by_key(
        (
            (call["source"], call["target"]),
            call["called_at"] and call["called_at"].date(),
        )
        for call in {
            row["call_id"]: row for row in brute.table(folder, "service_calls")
        }.values()
        if all((call[side] or "").strip(" ") for side in ("source", "target"))
    )
    for pair in entry_dates.keys() | call_dates.keys():
        counts = len(entry_dates[pair]), len(call_dates[pair])
        status = (
            "both" if all(counts) else "entries_only" if counts[0] else "calls_only"
        )
        days = {*entry_dates[pair], *call_dates[pair]} - {None}
        yield *pair, *counts, status, min(days, default=None), max(
            days, default=None
        ), len(days)


def battle_cube(folder):
    dimensions = "attacker_king", "region", "year", "battle_type"
    all_battles = brute.table(folder, "battles")
    for grouping_set in product(*((name, None) for name in dimensions)):
        for group_key, battles in _group_by_key(
            (tuple(map(b.get, grouping_set)), b) for b in all_battles
        ).items():
            sizes = [
                b["attacker_size"] for b in battles if b["attacker_size"] is not None
            ]
            yield (
                ",".join(filter(None, grouping_set)),
                *group_key,
                len(battles),
                sum(b["attacker_outcome"] == "won" for b in battles),
                len({b["defender_king"] for b in battles} - {None}),
                *((sum(sizes), float(median(sizes))) if sizes else (None, None)),
            )


def spelling_suggestions(folder):
    words_by_doc = {}
    for row in brute.table(folder, "documents"):
        runs = groupby(row["text"] or "", lambda char: category(char)[0] in "LM")
        words_by_doc[row["doc_id"]] = [
            "".join(run).lower() for is_word, run in runs if is_word
        ]
    word_counts = Counter(word for words in words_by_doc.values() for word in words)
    pair_counts = Counter(
        pair for words in words_by_doc.values() for pair in pairwise(words)
    )
    frequent_words = [word for word, count in word_counts.items() if count >= 10]
    for doc_id, words in words_by_doc.items():
        contexts = zip([None, *words], words, [*words[1:], None])
        for position, (prev_word, word, next_word) in enumerate(contexts, 1):
            candidates = [
                other
                for other in frequent_words
                if word_counts[word] == 1 and brute.is_one_edit_apart(word, other)
            ]
            ranked = sorted(
                (-pair_counts[prev_word, other] - pair_counts[other, next_word], other)
                for other in candidates
            )
            if ranked and ranked[0][0] <= -2:
                yield doc_id, position, word, ranked[0][1], -ranked[0][0]
