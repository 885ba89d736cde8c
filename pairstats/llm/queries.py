"""Predefined reports, each applying one operator to a full table in a data directory.

Reports return digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    trim,
)

from pairstats.llm.chat import format_chats
from pairstats.llm.decontamination import find_contamination
from pairstats.llm.exact_dedup import find_exact_duplicates
from pairstats.llm.filter_audit import audit_filters
from pairstats.llm.frames import normalize_whitespace
from pairstats.llm.mixing import DataMixture, cyclic_weights
from pairstats.llm.near_dedup import find_near_duplicates
from pairstats.llm.packing import pack_pieces
from pairstats.llm.pii import find_pii
from pairstats.llm.source_divergence import audit_sources
from pairstats.llm.substring_dedup import remove_repeated_passages
from pairstats.llm.tokenization import tokenize_pieces
from pairstats.llm.toxicity import DEFAULT_THRESHOLD, fit_classifier, classify_toxicity
from pairstats.llm.warc import index_captures, read_archives, write_archives
from pairstats.plans.inputs import documents
from pairstats.sources.folders import Folder
from pairstats.sources.tables import load_table
from pairstats.workspace import new_folder_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
#: PII types that can be detected by pattern alone.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Mixture weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = ()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(documents(spark, data_dir)).drop("text_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII in each document, as counts and as a list of ``kind:start:end`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return find_pii(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_documents(documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicates(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier document, and hash the rest."""
    kept_digest = sha2(trim(normalize_whitespace("text")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps benchmark items, and which items match."""
    overlap = find_contamination(
        documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in the new directory ``output`` and return their index.

    Corrupt records go to its ``_quarantine`` table. The job fails if a page cannot be read back.
    """
    path = output or new_folder_path(spark, "archives")
    pages = load_table(spark, data_dir, "pages", spread_by="page_id")
    write_archives(pages, path)
    index = index_captures(read_archives(spark, path), f"{path}/_quarantine")
    if num_missing := pages.count() - index.count():
        raise OSError(
            f"{num_missing} pages could not be read back; see {path}/_quarantine"
        )
    return index.drop("archive", "offset", "length")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at the default and per-language thresholds."""
    docs = documents(spark, data_dir)
    labels = load_training_labels(spark, data_dir)
    return classify_toxicity(docs, labels, fit_classifier(docs, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the maximal conversations as training texts, with ``start:end`` loss spans."""
    spans = transform(
        "loss_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    chats = format_chats(load_table(spark, data_dir, "conversations"))
    return chats.withColumn("loss_spans", array_join(spans, ","))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture, including repeats."""
    weights = cyclic_weights(load_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return DataMixture(documents(spark, data_dir), weights).usage()


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's distance from the others in its language, and its distinctive terms."""
    return audit_sources(documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per language, at each step of every filter order."""
    return audit_filters(
        documents(spark, data_dir), load_table(spark, data_dir, "labels")
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize with the standard vocabulary, loaded from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(docs, path, END_OF_DOCUMENT, by_word=True)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels for the 80% training split. The rest are held out for model evaluation."""
    return load_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
