"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql.functions import lit

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row group rank count key _key _block _word_0 order_0 node cell length prefix text_hash kept"
    " keep_id text_sha256 class_id score threshold rejected found contaminated spans cut hashes ids"
    " piece offset sequence_id host path rule verdict listed payload digest first part chat a.b"
    " hash words failed salt member term luck size stream begin block shard weight target taken"
).split()


def random_text(seed, num_words, vocabulary=5000):
    """Generate a reproducible text of ``num_words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


LONG_TEXT = random_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, LONG_TEXT + " tail"),
    (6, random_text(6, 40)),
    (6, random_text(6, 40)),
    (7, random_text(7, 40)),
    (7, random_text("other", 40)),
    (None, random_text(7, 40)),
    (None, random_text("unnamed", 40)),
    (-8, "é 😀 a\u00a0b \x00"),
    (2**62, "é  😀\na\u00a0b \x00"),
]


def add_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_docs_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` tuples, with a null lang and conflicting columns."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return add_conflicting_columns(
        docs.withColumn("lang", lit(None).cast("string"))
    ).checkpoint()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id):
    """Return a sort key that orders ids ascending with nulls last."""
    return doc_id is None, doc_id or 0
