"""Convert a chat log into training texts, deduplicating conversation snapshots.

A service that logs the full history with every request stores each conversation many times, one
exchange longer each time. A rolling hash over the turns gives every prefix of every conversation
a 128-bit key. A conversation whose full key matches a proper prefix of another is such a snapshot,
and an anti-join removes it before rendering.

Ranking and joins operate on digests only. A long conversation is sorted, hashed and rendered in
parts across many tasks, and only the rendered text is concatenated into a single row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pairstats.llm.frames import KeySet, null_to_empty
from pairstats.operators.ordering import with_rank
from pairstats.operators.skew import join_null_safe
from pairstats.workspace import store

PART_TURNS = 512

_TURN_ORDER = ["turn", "role", "digest"]
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: ``begin``, role, newline, text, ``end``, newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
    split: bool = False,
) -> DataFrame:
    """Render the maximal conversations in a log with columns ``conv_id, turn, role, text``.

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one. Among
    duplicates the smallest id is kept, and ``copies`` counts them. The result has ``conv_id,
    n_turns, copies, text, loss_spans``, with one row per conversation, which Spark limits to 2 GB.
    With ``split`` there is instead one row per ``part_turns`` turns, numbered from 0 in ``part``.
    ``loss_spans`` cover the trained role's messages, including the end marker, as zero-based,
    end-exclusive code point offsets. Markers inside a role or text are escaped by inserting a
    space, to prevent turn injection.

    A null text is treated as empty, long texts are not truncated, and a null role becomes
    ``unknown``. Turn numbers are only used for ordering: nulls sort first, and ties are broken by
    role and then by the text's MD5. Duplicate rows count once. Rows with a null id form one
    conversation, which sorts last. Other columns are ignored, and empty input gives empty output.
    """
    # Wrap the id in a struct so that null ids also match as join keys.
    turns = log.select(
        struct("conv_id").alias("chat"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        unhex(md5(null_to_empty("text"))).alias("digest"),
        null_to_empty("text").alias("text"),
    )
    ranked = with_rank(turns.drop("text").distinct(), _TURN_ORDER, by=["chat"])
    turn_index = store(ranked.withColumn("part", expr(f"(rank - 1) DIV {part_turns}")))
    all_parts = expr(f"explode(sequence(0, (length - 1) DIV {part_turns})) AS part")
    maximal = store(
        _find_maximal_chats(_hash_prefixes(turn_index)).select(
            "chat", all_parts, "copies"
        )
    )

    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER, "text"))).alias("turns")
    grouped = (
        df.groupBy("chat", "part").agg(sorted_turns)
        for df in _assign_parts(turns, turn_index)
    )
    long_df, short_df = (
        _render_parts(df.join(maximal, ["chat", "part"]), template) for df in grouped
    )
    return (
        short_df.union(long_df)
        if split
        else short_df.drop("part").union(_concat_parts(long_df))
    )


def _hash_prefixes(turn_index: DataFrame) -> DataFrame:
    """Return ``chat, is_whole`` and the key ``length, low, high`` for every conversation prefix.

    A prefix's hash is the previous prefix's hash XOR a hash of the new turn and its position. Each
    part can therefore be hashed independently, then combined with the XOR of all preceding parts.
    """
    xors = {
        lane: bit_xor(xxhash64(lit(lane), "rank", "role", "digest"))
        for lane in _HASH_LANES
    }
    part_hashes = turn_index.groupBy("chat", "part").agg(
        F.max("rank").alias("last"), *(xor.alias(lane) for lane, xor in xors.items())
    )
    chat_window = Window.partitionBy("chat")
    prior_parts = chat_window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    prior_hashes = part_hashes.withColumns(
        {
            lane: coalesce(bit_xor(lane).over(prior_parts), lit(0))
            for lane in _HASH_LANES
        }
        | {"last": F.max("last").over(chat_window)}
    )
    part_window = Window.partitionBy("chat", "part").orderBy("rank")
    return turn_index.join(prior_hashes, ["chat", "part"]).select(
        "chat",
        expr("rank = last AS is_whole"),
        col("rank").alias("length"),
        *(
            xor.over(part_window).bitwiseXOR(col(lane)).alias(lane)
            for lane, xor in xors.items()
        ),
    )


def _find_maximal_chats(prefixes: DataFrame) -> DataFrame:
    """Return ``chat, length, copies`` for conversations that are not a prefix of a longer one.

    Both sides are aggregated before the join, so a common prefix is one row and causes no skew.
    """
    join_keys = ["length", *_HASH_LANES]
    min_id = struct(F.min("chat.conv_id").alias("conv_id")).alias("chat")
    chats = (
        prefixes.filter("is_whole")
        .groupBy(*join_keys)
        .agg(min_id, count("*").alias("copies"))
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(*join_keys).distinct()
    return chats.join(proper_prefixes, join_keys, "anti")


def _assign_parts(
    turns: DataFrame, turn_index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the turns of long and of short chats with ``part``. Only long chats need a join."""
    long_df, short_df = KeySet(turn_index.filter("part > 0").select("chat")).split(
        turns
    )
    joined = join_null_safe(
        long_df.distinct(), turn_index.drop("rank"), ["chat", *_TURN_ORDER]
    )
    return joined, short_df.withColumn("part", lit(0).cast("bigint"))


def _concat_parts(parts: DataFrame) -> DataFrame:
    chat_window = Window.partitionBy("conv_id").orderBy("part")
    offset = F.sum(length("text")).over(chat_window) - length("text")
    spans_sql = "transform(loss_spans, it -> (it.start + shift AS start, it.end + shift AS end))"
    shifted = parts.withColumn("shift", offset).withColumn(
        "loss_spans", expr(spans_sql)
    )
    sorted_parts = sort_array(collect_list(struct("part", "text", "loss_spans")))
    return shifted.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.max("copies").alias("copies"),
        array_join(sorted_parts["text"], "").alias("text"),
        flatten(sorted_parts["loss_spans"]).alias("loss_spans"),
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        for marker in (template.begin, template.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def render_turn(turn: Column) -> Column:
        return struct(
            concat(lit(template.begin), escape_markers(turn["role"]), lit("\n")).alias(
                "head"
            ),
            concat(escape_markers(turn["text"]), lit(template.end)).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["size"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], appended).otherwise(acc["spans"])
        return struct((end + 1).alias("size"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<size:bigint,spans:array<struct<start:bigint,end:bigint>>>"
    )
    lines = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit("\n"))
    )
    return parts.withColumn("turns", transform("turns", render_turn)).select(
        "chat.conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "copies",
        array_join(lines, "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
    )
