"""Detection and masking of personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds all anchors: at-signs, URL schemes, keywords and the
leading digits of numbers. A small parser for each PII kind then expands its anchors to the
boundaries of an identifier and validates it. This is linear in text length and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from pairstats.llm import pii_parsers as parsers
from pairstats.llm.tasks import make_text_udf


def _case_variants(words: str) -> list[str]:
    return [
        to_case(word)
        for word in words.split()
        for to_case in (str.lower, str.title, str.upper)
    ]


# Maps each PII kind to its parser and anchors.
_DETECTORS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip_address, [f".{digit}" for digit in string.digits]),
    "card": (parsers.card, list(string.digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in string.digits]),
    "url": (
        parsers.web_address,
        _case_variants("http:// https:// ftp:// sftp:// ssh://"),
    ),
    "handle": (parsers.handle, ["@"]),
    "iban": (parsers.iban, _case_variants("iban account konto compte cuenta")),
    "account": (
        parsers.account,
        _case_variants("account acct konto compte cuenta ssn passport"),
    ),
    "secret": (
        parsers.secret,
        _case_variants("password passwd secret token api_key apikey"),
    ),
    "key": (
        parsers.access_key,
        ["AKIA", "ghp_", "github_pat_", "sk-", "sk_live_", "xoxb-"],
    ),
}
PII_KINDS = tuple(_DETECTORS)

_FINDINGS_SCHEMA = (
    "spans array<struct<kind:string,start:bigint,end:bigint>>, text string"
)


def find_pii(docs: DataFrame) -> DataFrame:
    """Detect and mask PII, returning ``doc_id, spans, text`` for every input row.

    ``spans`` holds ``kind, start, end`` with 0-based code point offsets and an exclusive end. Spans
    are sorted by start, then in :data:`PII_KINDS` order. Spans of the same kind never overlap, but
    spans of different kinds may. In ``text``, each span is replaced by a placeholder for its kind,
    such as ``[EMAIL]``, and overlapping spans share the placeholder of the first.

    Null text is treated as empty and has no spans, and long texts are not truncated. Each row is
    processed independently, even with a null or duplicate id. Other columns are ignored, and empty
    input produces empty output.
    """
    detect_udf = make_text_udf(
        docs.sparkSession, _detect_and_mask_batch, _FINDINGS_SCHEMA
    )
    findings = docs.select("doc_id", "text", detect_udf("text").alias("found"))
    masked_text = coalesce("found.text", "text", lit("")).alias("text")
    return findings.select("doc_id", "found.spans", masked_text)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the sorted ``(kind, start, end)`` spans of the PII in a text."""
    spans, prev_ends = [], dict.fromkeys(PII_KINDS, 0)
    for last_index, (length, kinds) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for kind in kinds:
            if start >= prev_ends[kind]:
                if match := _DETECTORS[kind][0](
                    text, start, last_index + 1, prev_ends[kind]
                ):
                    match_start, prev_ends[kind], is_valid = match
                    if is_valid:
                        spans.append((kind, match_start, prev_ends[kind]))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each of the sorted spans with a placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (_, anchors) in _DETECTORS.items():
        for anchor in anchors:
            _, kinds = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*kinds, kind)))
    automaton.make_automaton()
    return automaton


def _detect_and_mask_batch(texts: pa.Array) -> Iterator[tuple]:
    for text in texts.to_pylist():
        spans = find_spans(text or "")
        yield spans, mask_spans(text, spans) if spans else None
