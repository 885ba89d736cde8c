"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. Filters
of several widths are convolved over the full text, max-pooled, and fed to a logistic output unit.

With max pooling, a single word can determine the prediction, so a hash collision must not give a
neutral word the embedding of a predictive one. Each embedding slot therefore stores the hash of its
owner, the most predictive training feature that hashed to it. All other features map to the zero
vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairstats.llm.arrays import mix, run_offsets
from pairstats.llm.tasks import iter_slices
from pairstats.llm.words import ALPHANUMERIC_TABLE, WordBatch

# Number of word positions convolved at a time in a long text.
_BLOCK_WORDS = 8192


@dataclass(frozen=True)
class TextCNNConfig:
    """Network architecture and training hyperparameters."""

    slots: int = 2**18
    dimensions: int = 8
    stem_bytes: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 1.0
    weight_decay: float = 0.01
    seed: int = 0


class TextCNN:
    """A binary classifier, trained deterministically on ``texts`` and their 0/1 ``labels``.

    Training is skipped unless both classes are present. Every score is then the only label seen,
    or 0 if there are no labels.
    """

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        shape: TextCNNConfig = TextCNNConfig(),
    ):
        self._shape, self._span = shape, max(shape.widths)
        self._constant = None if 0 < labels.sum() < len(labels) else float(labels.any())
        if self._constant is None:
            rng = np.random.default_rng(shape.seed)
            self._initialize(*self._evidence(texts, labels), rng)
            self._train(list(self.encode(texts)), labels, rng)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        if self._constant is not None:
            return np.full(len(texts), self._constant)
        pooled = np.array([self._pool(indices)[0] for indices in self.encode(texts)])
        return self._decide(pooled.reshape(len(texts), -1))[1]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the embedding indices of each text's words and stems, padded on both sides."""
        padding = np.full((2, self._span), self._shape.slots, np.int32)
        for features, offsets in self._features(texts):
            slots = (features % self._shape.slots).astype(np.int32)
            indices = np.where(
                self._owners.take(slots) == features, slots, self._shape.slots
            )
            for start, end in pairwise(offsets):
                yield np.concatenate([padding, indices[:, start:end], padding], axis=1)

    def gradients(
        self, batch: list[np.ndarray], labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense weight gradients, the affected embedding indices, and their gradients.
        """
        pooled, positions = zip(*map(self._pool, batch))
        hidden, scores = self._decide(np.array(pooled))
        logit_grads = ((scores - labels) / len(batch)).astype(np.float32)
        pooled_grads = logit_grads[:, None] * self.weights["output"] * (hidden > 0)

        # Only each filter's argmax window gets a gradient. Axes: text, word/stem, filter, position.
        offsets = np.arange(self._span)
        indices = np.array(
            [
                text[:, starts[:, None] + offsets]
                for text, starts in zip(batch, positions)
            ]
        )
        windows = self.embeddings[indices].sum(axis=1)
        dense_grads = {
            "filters": np.einsum("tf,tfpd->fpd", pooled_grads, windows) * self._reach,
            "biases": pooled_grads.sum(axis=0),
            "output": logit_grads @ hidden,
            "intercept": logit_grads.sum(keepdims=True),
        }
        embedding_grads = pooled_grads[:, None, :, None, None] * self.weights["filters"]
        embedding_grads = np.broadcast_to(
            embedding_grads, (*indices.shape, self._shape.dimensions)
        )
        in_vocab = indices < self._shape.slots
        return dense_grads, indices[in_vocab], embedding_grads[in_vocab]

    def _features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, list[int]]]:
        """Yield the word and stem hashes and the per-text offsets for each slice of ``texts``."""
        for text_slice in iter_slices(texts):
            words = WordBatch(pc.utf8_lower(texts[text_slice]), ALPHANUMERIC_TABLE)
            stems = mix(words.hashes(self._shape.stem_bytes))
            yield np.stack([words.hashes(), stems]), words.offsets.tolist()

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation on an encoded text and that window's start."""
        filters = self.weights["filters"].reshape(len(self._reach), -1)
        pooled = np.full(len(filters), -np.inf, np.float32)
        positions = np.zeros(len(filters), np.int64)
        for start in range(0, indices.shape[1] - self._span + 1, _BLOCK_WORDS):
            block = indices[:, start : start + _BLOCK_WORDS + self._span - 1]
            word_vectors, stem_vectors = self.embeddings.take(block, axis=0)
            vectors = word_vectors + stem_vectors
            windows_shape = (len(vectors) - self._span + 1, filters.shape[1])
            windows = np.ndarray(
                windows_shape, vectors.dtype, vectors, strides=vectors.strides
            )
            activations = filters @ windows.copy().T
            block_argmax = activations.argmax(axis=1)
            block_max = activations[np.arange(len(filters)), block_argmax]
            positions = np.where(block_max > pooled, start + block_argmax, positions)
            pooled = np.maximum(pooled, block_max)
        return pooled, positions

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["biases"], 0)
        logits = (hidden * self.weights["output"]).sum(axis=1) + self.weights[
            "intercept"
        ]
        return hidden, 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)

    def _evidence(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features found in at least two texts and their log lift for label 1.

        The log lift is a conservative estimate, floored at 0.
        """
        features, doc_freqs = self._text_frequencies(texts)
        features = features[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        pos_features, pos_freqs = self._text_frequencies(texts.filter(labels == 1))
        positives = np.zeros(len(features))
        _, feature_idx, pos_idx = np.intersect1d(
            features, pos_features, assume_unique=True, return_indices=True
        )
        positives[feature_idx] = pos_freqs[pos_idx]
        # Lower bound of the Wilson interval for the positive rate among texts with each feature.
        z = 3
        margin = z * np.sqrt(positives * (1 - positives / doc_freqs) + z**2 / 4)
        lower_bound = (positives + z**2 / 2 - margin) / (doc_freqs + z**2)
        return features, np.log(np.maximum(lower_bound / labels.mean(), 1))

    def _text_frequencies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        doc_features = [np.empty(0, np.uint64)]
        for features, offsets in self._features(texts):
            sorted_hashes = (
                np.sort(features[:, start:end], axis=None)
                for start, end in pairwise(offsets)
            )
            doc_features.append(
                np.concatenate(
                    [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_hashes]
                )
            )
        doc_features = np.concatenate(doc_features)
        doc_features.sort()
        offsets = run_offsets(doc_features)
        return doc_features[offsets[:-1]], np.diff(offsets)

    def _initialize(
        self, features: np.ndarray, log_lift: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialize the weights, seeding embedding dimension 0 with each feature's log lift.

        This warm start lets the model learn from few labels.
        """
        config = self._shape
        lift_order = np.argsort(-log_lift, kind="stable")
        slots, first_indices = np.unique(
            features[lift_order] % config.slots, return_index=True
        )
        owner_indices = lift_order[first_indices]
        self._owners = np.zeros(config.slots, np.uint64)
        self._owners[slots] = features[owner_indices]
        self.embeddings = np.zeros((config.slots + 1, config.dimensions), np.float32)
        self.embeddings[slots] = rng.normal(0, 0.02, (len(slots), config.dimensions))
        self.embeddings[slots, 0] += (
            3 * log_lift[owner_indices] / log_lift.max(initial=0.5)
        )

        widths = np.repeat(config.widths, config.filters_per_width)
        self._reach = (np.arange(self._span) < widths[:, None])[:, :, None]
        filters = rng.normal(0, 0.3, (len(widths), self._span, config.dimensions))
        weights = {
            "filters": filters * self._reach,
            "biases": np.zeros(len(widths)),
            "output": rng.normal(0.1, 0.1, len(widths)),
            "intercept": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _train(
        self,
        encoded_texts: list[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train the dense weights with Adam and the embeddings with plain SGD.

        SGD keeps the updates to rare words small.
        """
        config = self._shape
        self.weights["intercept"][:] = np.log(labels.mean() / (1 - labels.mean()))
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        batches = np.resize(
            rng.permutation(len(encoded_texts)), (config.steps, config.batch_size)
        )
        for step, batch in enumerate(batches, 1):
            dense_grads, indices, embedding_grads = self.gradients(
                [encoded_texts[i] for i in batch], labels[batch]
            )
            np.subtract.at(
                self.embeddings, indices, config.embedding_rate * embedding_grads
            )
            for name, gradient in dense_grads.items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                scale = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                update = first_moments[name] / (1 - 0.9**step) / scale
                self.weights[name] -= config.learning_rate * (
                    update + config.weight_decay * self.weights[name]
                )
