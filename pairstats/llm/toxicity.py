"""Score documents for toxicity and filter them with per-language thresholds.

A convolutional classifier is trained on a bounded sample of the labelled texts and broadcast to
score every text in full. Scores depend only on the text. The thresholds are then calibrated on the
scores of all labelled documents. The network is overconfident on its own training data, so
calibration uses out-of-fold scores for those texts.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    octet_length,
    sqrt,
    struct,
    when,
    xxhash64,
)

from pairstats.llm.frames import KeySet, select_id_and_text, look_up, null_to_empty
from pairstats.llm.tasks import map_partitions, release_memory, make_text_udf
from pairstats.llm.text_cnn import TextCNNConfig, TextCNN
from pairstats.workspace import store

MAX_EXAMPLES_PER_CLASS = 4000
MAX_SAMPLE_BYTES = 32 * 2**20
DEFAULT_THRESHOLD = 0.5
#: Critical z-score for a one-sided test at the 5% significance level.
MIN_GAIN_Z_SCORE = 1.645
MIN_CALIBRATION_EXAMPLES = 20
CALIBRATION_FOLDS = 3

_THRESHOLD_STEPS = 100
_MODEL_CHUNK_BYTES = 2**16
_SAMPLE_SCHEMA = pa.schema(
    {"text": pa.string(), "toxic": pa.int32(), "text_hash": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained network and its training texts' out-of-fold scores, keyed by ``text_hash``."""

    network: TextCNN
    fold_scores: Mapping[int, float] = field(default_factory=dict)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    class_examples: int = MAX_EXAMPLES_PER_CLASS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
    shape: TextCNNConfig = TextCNNConfig(),
    num_folds: int = CALIBRATION_FOLDS,
) -> ToxicityClassifier:
    """Train on :func:`sample_training_data`, and cross-validate to get out-of-fold scores.

    Training runs on the bounded sample in a single task, and only the classifier is collected to
    the driver. If there are no labelled documents, the classifier scores every text 0.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Return the model in chunks, because the driver would copy one large value many times.
        model_bytes = zlib.compress(pickle.dumps(_fit(batches, shape, num_folds)), 1)
        for start in range(0, len(model_bytes), _MODEL_CHUNK_BYTES):
            yield pa.record_batch(
                {"piece": [model_bytes[start : start + _MODEL_CHUNK_BYTES]]}
            )

    sample = sample_training_data(docs, labels, class_examples, sample_bytes)
    chunks = map_partitions(sample.coalesce(1), fit_partition, "piece binary").collect()
    model_bytes = b"".join(row.piece for row in chunks)
    return (
        pickle.loads(zlib.decompress(model_bytes))
        if model_bytes
        else _fit([], shape, num_folds)
    )


def _fit(
    batches: Iterable[pa.RecordBatch], shape: TextCNNConfig, num_folds: int
) -> ToxicityClassifier:
    sample = pa.Table.from_batches(
        (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
    )
    sample = sample.sort_by("text_hash")
    texts = sample["text"].combine_chunks()
    labels = np.array(sample["toxic"].to_pylist())
    hashes = sample["text_hash"].to_numpy()
    del sample
    # Stratify the folds: assign each class round-robin so all folds have the same class balance.
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % num_folds
    fold_scores = {}
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        release_memory()
        scores = TextCNN(texts.filter(~held_out), labels[~held_out], shape).score(
            texts.filter(held_out)
        )
        fold_scores.update(zip(hashes[held_out].tolist(), scores.tolist()))
    release_memory()
    network = TextCNN(texts, labels, shape)
    del texts
    release_memory()
    return ToxicityClassifier(network, fold_scores)


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    class_examples: int = MAX_EXAMPLES_PER_CLASS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Return a deterministic sample of the labelled documents as ``text, toxic, text_hash``.

    ``labels`` is joined on ``doc_id``. The sample has at most ``class_examples`` documents per class
    and at most ``sample_bytes`` of text in total. Texts are deduplicated and never truncated, and a
    null text is treated as empty.

    Labels with a null id or a value other than 0 or 1 are ignored. Conflicting labels for the same
    id or text resolve to 1.
    """
    clean_labels, toxic_labels = (
        _clean_labels(labels).filter(col("toxic") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = clean_labels.limit(class_examples).union(
        toxic_labels.limit(class_examples)
    )
    texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    texts = texts.filter(octet_length("text") <= sample_bytes)
    examples = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = store(examples.withColumn("draw", xxhash64("text")))

    sizes = (
        examples.select("draw", octet_length("text"))
        .orderBy("draw")
        .take(2 * class_examples)
    )
    num_within_budget = sum(
        total <= sample_bytes for total in accumulate(size for _, size in sizes)
    )
    cutoff_hash = sizes[num_within_budget - 1].draw if num_within_budget else None
    return examples.filter(col("draw") <= lit(cutoff_hash)).toDF(*_SAMPLE_SCHEMA.names)


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return ``doc_id, lang, text_hash, score`` for every row, with scores between 0 and 1.

    A null text is scored as empty, and long texts are not truncated. Each row is scored
    independently, even if its id or language is null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    spark = docs.sparkSession
    network_bc = spark.sparkContext.broadcast(classifier.network)
    score_udf = make_text_udf(
        spark, lambda texts: network_bc.value.score(texts).tolist(), "double"
    )
    return docs.select("doc_id", "lang", _text_hash(), score_udf("text").alias("score"))


def calibrate_language_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    min_examples: int = MIN_CALIBRATION_EXAMPLES,
    min_z: float = MIN_GAIN_Z_SCORE,
) -> DataFrame:
    """Find the threshold that minimizes classification errors for each language, including null.

    Returns ``lang, threshold, documents``. Thresholds are multiples of 0.01, and ties go to the one
    nearest the default. A language keeps the default if it has fewer than ``min_examples`` documents
    in either class, if no threshold rejects more toxic documents than clean ones, or if the best
    threshold's gain over the default is not statistically significant: a z-score below ``min_z`` in
    a sign test on the documents that the two thresholds classify differently.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    counts = (
        scores.join(_clean_labels(labels), "doc_id", "left")
        .groupBy("lang", score_bin.alias("step"))
        .agg(
            *map(
                expr,
                (
                    "count_if(toxic = 1) toxic",
                    "count_if(toxic = 0) clean",
                    "count(*) n",
                ),
            )
        )
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    total_toxic, total_clean = (
        F.sum(name).over(lang_window) for name in ("toxic", "clean")
    )
    true_pos, false_pos = (F.sum(name).over(desc_window) for name in ("toxic", "clean"))
    # All thresholds down to just above the next non-empty bin reject the same documents.
    lowest_bin = coalesce(lead("step").over(desc_window) + 1, lit(0))
    default_bin = lit(round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    nearest_bin = greatest(lowest_bin, least("step", default_bin))
    true_pos_delta, false_pos_delta = (
        rejected
        - F.sum(when(col("step") >= default_bin, col(name)).otherwise(0)).over(
            lang_window
        )
        for rejected, name in ((true_pos, "toxic"), (false_pos, "clean"))
    )
    is_significant = true_pos_delta - false_pos_delta >= min_z * sqrt(
        F.abs(true_pos_delta + false_pos_delta)
    )
    is_eligible = (
        (least(total_toxic, total_clean) >= min_examples)
        & (true_pos > false_pos)
        & is_significant
    )
    candidates = counts.select(
        "lang",
        "n",
        (true_pos - false_pos).alias("gain"),
        when(is_eligible, nearest_bin).otherwise(default_bin).alias("cut"),
    )
    best_bin = max_by("cut", struct("gain", -F.abs(col("cut") - default_bin), "cut"))
    return candidates.groupBy("lang").agg(
        (best_bin / _THRESHOLD_STEPS).alias("threshold"), F.sum("n").alias("documents")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, classifier: ToxicityClassifier
) -> DataFrame:
    """Run :func:`score_toxicity` and add the per-language ``threshold`` and a ``rejected`` flag."""
    scores = store(score_toxicity(docs, classifier))
    thresholds = calibrate_language_thresholds(
        _apply_out_of_fold_scores(scores, classifier), labels
    )
    joined = look_up(scores, thresholds, ["lang"], "documents")
    return joined.drop("documents").withColumn("rejected", expr("score >= threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, classifier: ToxicityClassifier
) -> DataFrame:
    """Filter out the rows that :func:`classify_toxicity` rejects, leaving the rest unchanged."""
    rejected = classify_toxicity(docs, labels, classifier).filter("rejected")
    rejected_keys = KeySet(rejected.select("doc_id", "lang", "text_hash"))
    return rejected_keys.split(docs, text_hash=_text_hash())[1]


def _apply_out_of_fold_scores(
    scores: DataFrame, classifier: ToxicityClassifier
) -> DataFrame:
    """Replace the scores of training texts with their out-of-fold scores.

    There is at most one per sampled text, so the lookup table is small enough to broadcast.
    """
    columns = {
        "text_hash": pa.array(classifier.fold_scores.keys(), pa.int64()),
        "fold_score": pa.array(classifier.fold_scores.values(), pa.float64()),
    }
    fold_scores = broadcast(scores.sparkSession.createDataFrame(pa.table(columns)))
    joined = scores.join(fold_scores, "text_hash", "left")
    return joined.select(
        "doc_id", "lang", coalesce("fold_score", "score").alias("score")
    )


def _text_hash() -> Column:
    return xxhash64(null_to_empty("text")).alias("text_hash")


def _clean_labels(labels: DataFrame) -> DataFrame:
    int_labels = labels.select("doc_id", col("toxic").cast("int"))
    valid_labels = int_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
