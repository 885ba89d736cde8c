"""Predict the next child of an entry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, inline

from pairstats.functions.tokens import zip_with_offsets
from pairstats.operators.ordering import top_per_group
from pairstats.operators.skew import join_prefiltered
from pairstats.sizing import bounded_entries, bounded_tasks
from pairstats.sources.tables import write_table
from pairstats.workspace import store

_CONTEXT_KEYS = ["kind", "context"]
_NUM_CONTEXT_KINDS = 5
# Context features used for prediction. Tokens contain no whitespace, so a space is a safe delimiter.
_CONTEXTS_EXPR = f"""stack({_NUM_CONTEXT_KINDS},
    'nothing', '',
    'previous', previous,
    'two previous', concat(earlier, ' ', previous),
    'parent and previous', concat(parent, ' ', previous),
    'parent', parent) AS (kind, context)"""
# Maps each higher-order context kind to the lower-order baseline it must improve on.
_BACKOFF_KINDS = {
    "two previous": "previous",
    "parent and previous": "previous",
    "parent": "nothing",
}


@dataclass(frozen=True)
class NextChildModel:
    """A weighted voting model backed by two stored count tables that are joined, never collected.

    Each context of an entry contributes its most frequent next child as a candidate, then scores
    all candidates by their relative frequency in that context. A pseudocount of 1 in the denominator
    discounts rare contexts, and context kinds that add no information get a low weight.
    """

    #: ``kind, context, child, count``: transition counts from each context to each child.
    steps: DataFrame
    #: ``kind, context, total, agreements, best``: transition statistics aggregated per context.
    contexts: DataFrame

    @classmethod
    def fit(cls, entries: DataFrame, path: str | None = None) -> NextChildModel:
        """Fit on ``parent, children``. No transitions are pruned, however rare.

        If ``path`` is given, the model is saved there during fitting to avoid writing it twice.
        """

        def persist_table(df: DataFrame, name: str) -> DataFrame:
            return store(df) if path is None else write_table(df, f"{path}/{name}")

        trigrams = inline(zip_with_offsets("children", 1, 2)).alias(
            "earlier", "previous", "child"
        )
        with bounded_entries(entries, _NUM_CONTEXT_KINDS, "parent") as partitioned:
            padded = partitioned.selectExpr(
                "parent", "concat(array(NULL, NULL), children) AS children"
            )
            transitions = (
                padded.select("parent", trigrams)
                .selectExpr(_CONTEXTS_EXPR, "child")
                .dropna()
            )
            transition_counts = persist_table(
                transitions.groupBy(*_CONTEXT_KEYS, "child").count(), "steps"
            )
            contexts = transition_counts.groupBy(*_CONTEXT_KEYS).agg(
                F.sum("count").alias("total"),
                expr("sum(count * (count - 1D)) AS agreements"),
                expr("min((-count AS rarity, child)).child AS best"),
            )
            return cls(transition_counts, persist_table(contexts, "contexts"))

    def save(self, path: str) -> NextChildModel:
        """Write the model to ``path`` and return a model backed by the saved tables."""
        transition_counts = write_table(self.steps, f"{path}/steps")
        return NextChildModel(
            transition_counts, write_table(self.contexts, f"{path}/contexts")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextChildModel:
        return cls(
            spark.read.parquet(f"{path}/steps"), spark.read.parquet(f"{path}/contexts")
        )

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the most likely next child. ``line_id`` must be unique.

        Entries with no known context fall back to the most frequent child in the training data.
        """
        with bounded_tasks(
            entries, max(self.steps.count(), _NUM_CONTEXT_KINDS**2 * entries.count())
        ):
            predictions = store(self._winners(entries))
        return entries.join(predictions, "line_id", "left")

    def _winners(self, entries: DataFrame) -> DataFrame:
        """Return ``line_id, predicted`` for entries with at least one candidate."""
        entry_contexts = entries.selectExpr(
            "line_id",
            "parent",
            "try_element_at(children, -2) AS earlier",
            "try_element_at(children, -1) AS previous",
        ).selectExpr("line_id", _CONTEXTS_EXPR)
        matched = join_prefiltered(
            entry_contexts.dropna(subset="context"),
            self.contexts,
            _CONTEXT_KEYS,
            "total",
        )
        # The collected list is bounded: an entry has at most one context of each kind.
        contexts_by_entry = matched.groupBy("line_id").agg(
            expr("collect_list((kind, context, total, best)) AS voters")
        )
        weight_cases = " ".join(
            f"WHEN '{kind}' THEN {weight}D"
            for kind, weight in _compute_vote_weights(self.contexts).items()
        )
        candidates = (
            contexts_by_entry.selectExpr(
                "*", "explode(array_distinct(voters.best)) AS child"
            )
            .selectExpr("line_id", "child", "inline(voters)")
            .withColumn("say", expr(f"CASE kind {weight_cases} ELSE 0 END"))
            # A context with zero weight or a single observation adds nothing to other candidates.
            .filter("child = best OR say > 0 AND total > 1")
        )
        candidate_scores = (
            join_prefiltered(
                candidates, self.steps, [*_CONTEXT_KEYS, "child"], "count"
            ).groupBy("line_id", "child")
            # Integer sums are order-independent, which keeps tie-breaking deterministic.
            .agg(expr("sum(bigint(say * count / (total + 1) * 1e15)) AS tally"))
        )
        top_candidates = top_per_group(
            candidate_scores, ["line_id"], [desc("tally"), "child"], 1
        )
        return top_candidates.selectExpr("line_id", "child AS predicted")


def _compute_vote_weights(contexts: DataFrame) -> dict[str, float]:
    """Compute a vote weight between 0 and 1 for each context kind.

    The weight depends on the odds that two transitions from the same context lead to the same
    child. A kind whose odds are no better than its backoff kind's is treated as noise. An odds
    ratio of 1.5 or more gets full weight.
    """
    agreement = expr("sum(agreements / (total - 1)) / sum(total)")
    agreement_rates = dict(
        contexts.filter("total > 1").groupBy("kind").agg(agreement).collect()
    )
    odds = {
        kind: (rate + 1e-9) / (1 - rate + 1e-9)
        for kind, rate in agreement_rates.items()
    }
    gains = {
        kind: odds[kind] / odds[_BACKOFF_KINDS[kind]] - 1
        for kind in _BACKOFF_KINDS
        if kind in odds
    }
    weights = {
        kind: round(min(max(2 * gain, 0), 1) ** 3, 4) for kind, gain in gains.items()
    }
    return {"previous": 1, **weights}


def predict_last_children(model: NextChildModel, entries: DataFrame) -> DataFrame:
    """Hold out and predict the last child of each entry with at least two children.

    Returns ``line_id, actual, predicted``.
    """
    holdout = entries.filter("size(children) > 1").selectExpr(
        "line_id",
        "parent",
        "element_at(children, -1) AS actual",
        "slice(children, 1, size(children) - 1) AS children",
    )
    return model.predict(holdout).select("line_id", "actual", "predicted")
