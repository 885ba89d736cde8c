"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last are filters: they return the retained rows
unchanged, with all their columns. Every stage treats null text as empty, never truncates long text,
and returns no rows for empty input. Both deduplication stages keep the smallest id (nulls last) and
collapse identical rows into one. The other stages process each row independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pairstats.llm.decontamination import drop_contaminated
from pairstats.llm.exact_dedup import drop_exact_duplicates
from pairstats.llm.near_dedup import drop_near_duplicates
from pairstats.llm.packing import pack_pieces
from pairstats.llm.queries import tokenize_documents, load_training_labels
from pairstats.llm.toxicity import drop_toxic, fit_classifier
from pairstats.plans.inputs import documents
from pairstats.sources.tables import load_table
from pairstats.workspace import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop documents that score above their language's threshold."""
    labels = load_training_labels(spark, sf_dir)
    return drop_toxic(docs, labels, fit_classifier(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, their checksum and its position in a sequence."""
    return pack_pieces(tokenize_documents(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Results are written to the shared directory, and all but the final one are cleaned up.
    """
    docs = documents(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with Scratch() as run_scratch:
        for _, stage in filter_stages:
            with Scratch() as stage_scratch:
                docs = stage_scratch.keep(stage(spark, docs, sf_dir))
        return run_scratch.keep(last_stage(spark, docs, sf_dir))
