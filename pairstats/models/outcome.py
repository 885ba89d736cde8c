"""Predict whether the attacker wins a battle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from pairstats.workspace import materialize_with_count

_IS_LABELLED_EXPR = "coalesce(attacker_outcome IN ('won', 'lost'), false)"

# Use only information known before the battle, to avoid target leakage. The logarithm of a missing
# or non-positive size is null, and null features are ignored.
_FEATURES = {
    "_attacker_king": "attacker_king",
    "_defender_king": "defender_king",
    "_attacker_size": "ln(attacker_size / 1000)",
    "_defender_size": "ln(defender_size / 1000)",
    "_attacker_size_unknown": "ln(attacker_size) IS NULL",
    "_defender_size_unknown": "ln(defender_size) IS NULL",
    "_battle_type": "battle_type",
    "_summer": "string(summer)",
    "_region": "region",
    "_decade": "string(year DIV 10)",
}
# Coarse enough to mask floating-point noise from the order of task aggregation during fitting.
_DECIMALS = 4


def train_test_split(
    battles: DataFrame, test_every: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``, holding out unlabelled battles and every ``test_every``-th number."""
    is_training = F.expr(f"{_IS_LABELLED_EXPR} AND battle_number % {test_every} != 0")
    return battles.filter(is_training), battles.filter(~is_training)


def _with_features(battles: DataFrame) -> DataFrame:
    return battles.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )


@dataclass(frozen=True)
class OutcomeModel:
    """A logistic regression model. Feature hashing avoids the need for a vocabulary of kings."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls, battles: DataFrame, num_features: int = 2**15, l2_penalty: float = 5.0
    ) -> OutcomeModel:
        """Fit on battles that were won or lost. ``l2_penalty`` is each weight's prior precision."""
        labelled = _with_features(battles.filter(_IS_LABELLED_EXPR)).selectExpr(
            *_FEATURES, "double(attacker_outcome = 'won') AS label"
        )
        # Add one featureless win and one loss so the fit is defined even with single-class data.
        prior = battles.sparkSession.range(0, 2, 1, 1).selectExpr("double(id) AS label")
        examples, num_rows = materialize_with_count(
            labelled.unionByName(prior, allowMissingColumns=True)
        )
        hasher = FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=num_features
        )
        classifier = LogisticRegression(
            regParam=l2_penalty / num_rows, standardization=False, tol=1e-4
        )
        pipeline_model = Pipeline(stages=[hasher, classifier]).fit(examples)
        # Drop the training summary: it captures the session in every task that saves or applies the
        # model, and in Spark 4.1 a session that has used an Observation cannot be serialized.
        pipeline_model.stages[-1]._java_obj.setSummary(
            battles.sparkSession._jvm.scala.Option.empty()
        )
        return cls(pipeline_model)

    def save(self, path: str) -> None:
        """Write the model to ``path``, which must not already exist."""
        self.stages.save(path)

    @classmethod
    def load(cls, path: str) -> OutcomeModel:
        return cls(PipelineModel.load(path))

    def predict(self, battles: DataFrame) -> DataFrame:
        """Add ``win_probability``, rounded to 4 decimals and strictly between 0 and 1."""
        epsilon = 10.0**-_DECIMALS
        probability = F.round(vector_to_array("probability")[1], _DECIMALS)
        clipped = greatest(least(probability, lit(1 - epsilon)), lit(epsilon))
        scored = self.stages.transform(_with_features(battles))
        return scored.select(*battles.columns, clipped.alias("win_probability"))
