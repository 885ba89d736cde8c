"""Brute-force reference implementations used to verify the Spark code."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow.parquet as parquet


class Entry(NamedTuple):
    line_id: int
    log_date: object
    parent: str
    children: list


def table(data_dir, name):
    return parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def fields(line, separator):
    """Split a line on a regex separator, dropping trailing empty fields."""
    parts = re.split(separator, line)
    while parts and not parts[-1]:
        parts.pop()
    return parts


def read_dated_pairs(data_dir):
    parsed_lines = (
        (row["log_date"], fields(row["line"], " "))
        for row in table(data_dir, "pair_lines")
    )
    return [
        (log_date, tuple(parts[:2]))
        for log_date, parts in parsed_lines
        if len(parts) > 1
    ]


def pair_counts(data_dir):
    return Counter(pair for _, pair in read_dated_pairs(data_dir))


def entries(data_dir):
    result = []
    for row in table(data_dir, "entry_lines"):
        parent, *children = fields(row["line"], "[\t-\r ]+") or [""]
        result.append(Entry(row["line_id"], row["log_date"], parent, children))
    return result


def split_last_week(all_entries):
    latest_date = max(entry.log_date for entry in all_entries)
    return (
        [entry for entry in all_entries if (latest_date - entry.log_date).days >= 7],
        [entry for entry in all_entries if (latest_date - entry.log_date).days < 7],
    )


@cache
def g2(k11, k12, k21, k22):
    """Compute the log-likelihood ratio (G2) of a 2x2 contingency table with 50-digit precision."""
    total = k11 + k12 + k21 + k22
    cells = [(k11, k12, k21), (k12, k11, k22), (k21, k22, k11), (k22, k21, k12)]
    with localcontext() as context:
        context.prec = 50
        terms = (
            k * (Decimal(k * total) / ((k + a) * (k + b))).ln()
            for k, a, b in cells
            if k
        )
        return float((2 * sum(terms)).quantize(Decimal("1e-8"), ROUND_HALF_UP))


def scored(counts):
    """Return ``{pair: (count, G2, whether the count exceeds its expected value)}``."""
    source_totals = Counter()
    target_totals = Counter()
    total = sum(counts.values())
    for (source, target), count in counts.items():
        source_totals[source] += count
        target_totals[target] += count
    result = {}
    for pair, c in counts.items():
        s = source_totals[pair[0]]
        t = target_totals[pair[1]]
        result[pair] = (c, g2(c, s - c, t - c, total - s - t + c), c * total > s * t)
    return result


def matrix(sequences, window):
    """Return symmetric co-occurrence counts for items at most ``window`` positions apart."""
    return Counter(
        (items[i], items[j])
        for items in sequences
        for i in range(len(items))
        for j in range(max(i - window, 0), min(i + window + 1, len(items)))
        if i != j and items[i] is not None and items[j] is not None
    )


def top_neighbors(counts, threshold=1, top=5):
    """Return ``(word, neighbor, count, rank)`` for each word's top pairs above ``threshold``."""
    candidates_by_word = defaultdict(list)
    for (word, neighbor), count in counts.items():
        if count > threshold:
            candidates_by_word[word].append((-count, neighbor))
    return [
        (word, neighbor, -count, rank)
        for word, candidates in candidates_by_word.items()
        for rank, (count, neighbor) in enumerate(sorted(candidates)[: max(top, 0)], 1)
    ]


def shortest_path_lengths(edges, start):
    """Return the hop count from ``start`` to each reachable node, using breadth-first search."""
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = distances[next(iter(frontier))] + 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def is_one_edit_apart(first, second):
    """Return whether two strings have a Levenshtein distance of exactly 1, in code points."""
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first != second and (
        first[1:] in (second, second[1:]) or first == second[1:]
    )
