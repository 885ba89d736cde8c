"""Model training and inference on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairstats.models.holdout import split_latest_days
from pairstats.models.next_child import NextChildModel, predict_last_children
from pairstats.models.outcome import OutcomeModel, train_test_split
from pairstats.models.recommender import recommend_children
from pairstats.models.surprise import score_entry_surprisal
from pairstats.models.topics import TopicModel
from pairstats.models.vectors import train_word_vectors
from pairstats.plans import inputs
from pairstats.sources.tables import load_table, write_table
from pairstats.workspace import new_folder_path


def next_child_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a next-child model, then predict the last child of the last week's entries."""
    train_df, test_df = split_latest_days(inputs.entries(spark, data_dir))
    model = NextChildModel.fit(
        train_df, output or new_folder_path(spark, "next_child_model")
    )
    return predict_last_children(model, test_df)


def unusual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the surprisal of the last week's entries, given the call order in earlier entries."""
    return score_entry_surprisal(*split_latest_days(inputs.entries(spark, data_dir)))


def child_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new children per parent, training on all but the last week."""
    train_df, _ = split_latest_days(inputs.entries(spark, data_dir))
    return recommend_children(train_df)


def word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and write low-dimensional word embeddings in which related words are close."""
    vectors = train_word_vectors(inputs.entries(spark, data_dir))
    return write_table(vectors, output or new_folder_path(spark, "word_vectors"))


def entry_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a topic model of children, and return each entry's topic distribution."""
    entries = inputs.entries(spark, data_dir)
    return (
        TopicModel.fit(entries)
        .save(output or new_folder_path(spark, "entry_topics"))
        .mixes(entries)
    )


def battle_outcome_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model of the attacker's win probability, and score the held-out battles."""
    train_df, test_df = train_test_split(load_table(spark, data_dir, "battles"))
    model = OutcomeModel.fit(train_df)
    model.save(output or new_folder_path(spark, "battle_outcome_model"))
    return model.predict(test_df).selectExpr(
        "battle_number", "attacker_outcome AS actual", "win_probability"
    )
