import random
import re
from collections import Counter

import pytest

from pairstats.llm import source_divergence
from pairstats.llm.source_divergence import DivergenceConfig, audit_sources
from tests.llm.samples import EDGE_CASE_ROWS, add_conflicting_columns
from tests.support.frames import assert_same_rows, rows

# The last two terms sort in opposite orders in UTF-8 and UTF-16.
TERMS = [
    "the",
    "The",
    "of",
    "a",
    "É",
    "é",
    "x1y",
    "no\u00a0gap",
    "it's",
    "\uff5e",
    "\U0001f600",
]


def make_docs_df(spark, docs):
    schema = "lang string, source string, text string"
    return add_conflicting_columns(
        spark.createDataFrame(docs, schema).coalesce(3)
    ).checkpoint()


def extract_terms(text):
    matches = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in matches]


def brute_force_divergence(docs, min_documents, top_terms):
    """Yield the expected audit rows by comparing dense, smoothed term distributions per source."""
    docs = [
        (lang or "", source or "", extract_terms(text)) for lang, source, text in docs
    ]
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        doc_freq = Counter(term for _, terms in lang_docs for term in set(terms))
        vocab = {term for term, count in doc_freq.items() if count >= min_documents}
        counts = {
            name: Counter() for name in [None, *(source for source, _ in lang_docs)]
        }
        for source, terms in lang_docs:
            for name in (None, source):
                counts[name].update(term for term in terms if term in vocab)
        p = {
            name: {
                t: 1
                + 10**9 * (term_freq[t] + 5) // (term_freq.total() + 5 * len(vocab))
                for t in vocab
            }
            for name, term_freq in counts.items()
        }
        q = p.pop(None)
        for source, probs in p.items():
            distances = {
                other: sum(abs(probs[t] - p[other][t]) for t in vocab)
                for other in p
                if other != source
            }
            terms = {t: probs[t] - q[t] for t in counts[source] if probs[t] > q[t]}
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(values, key=lambda item: (-values[item], item))[:limit]
                for rank, item in enumerate(ranked, 1):
                    yield lang, source, part, item, values[item], rank


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    vocabulary = TERMS + ["".join(rng.choices("abcdef", k=3)) for _ in range(80)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 25))) for _ in range(70)]
    sources = [*"abcdefg", "a", "a", "a", "", None, "\uff5e", "\U0001f600"]
    records = [
        (rng.choice(["en", "de", "", None]), rng.choice(sources), t) for t in texts * 3
    ]
    records += [("en", rng.choice(sources), texts[0]) for _ in range(100)]
    records += [("en", "odd", text) for _, text in EDGE_CASE_ROWS]
    records += [
        ("en", "silent", None),
        ("en", "mute", "12 34"),
        ("solo", "a", "one"),
    ] * 4
    return records + [("bare", "a", "few"), ("bare", "b", "words")]


def test_audit_matches_brute_force(spark, docs, any_size):
    config = DivergenceConfig(
        min_documents=4, top_terms=7, tile_sources=5, tile_terms=16
    )
    audit_df = audit_sources(make_docs_df(spark, docs), config)
    assert [dtype for _, dtype in audit_df.dtypes] == ["string"] * 4 + ["bigint", "int"]
    assert_same_rows(rows(audit_df), brute_force_divergence(docs, 4, 7))


def test_distinct_texts_are_tokenized_once_per_language(spark, docs, monkeypatch):
    tokenized = []
    original_combine = source_divergence.combine_slices

    def combine_spy(texts_df, *args):
        tokenized.extend(rows(texts_df, "lang", "text", "copies"))
        return original_combine(texts_df, *args)

    monkeypatch.setattr(source_divergence, "combine_slices", combine_spy)
    assert_same_rows(
        rows(audit_sources(make_docs_df(spark, docs))),
        brute_force_divergence(docs, 30, 50),
    )
    expected = Counter((lang or "", text or "") for lang, _, text in docs)
    assert sorted((row[:2], sum(row[2])) for row in tokenized) == sorted(
        expected.items()
    )


def test_probabilities_are_exact_when_bigint_would_overflow(spark):
    near_half_rows = [(10**13 - 5 - delta, 2 * 10**13 - 50, 10) for delta in (0, 1)]
    counts_df = spark.createDataFrame(
        near_half_rows, "count bigint, total bigint, vocabulary bigint"
    )
    actual = rows(counts_df, DivergenceConfig().probability("count", "total"))
    assert actual == [(500_000_001,), (500_000_000,)]


def test_empty_input_returns_no_rows(spark):
    assert rows(audit_sources(make_docs_df(spark, []))) == []
