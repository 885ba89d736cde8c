"""Low-dimensional word embeddings that place co-occurring words close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt

from pairstats.operators.cooccurrence import cooccurrence_matrix, explode_children
from pairstats.operators.skew import join_skew_aware
from pairstats.workspace import materialize, store


def train_word_vectors(
    entries: DataFrame,
    vector_size: int = 32,
    min_occurrences: int = 5,
    num_iterations: int = 2,
) -> DataFrame:
    """Return ``word, occurrences, vector`` for children seen at least ``min_occurrences`` times.

    Each word is initialized with a pseudorandom unit vector hashed from its text. Each iteration
    replaces it with the L2-normalized weighted sum of its own and its neighbors' vectors (based on
    Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019).
    The vectors stay distributed throughout, so the vocabulary need not fit on a single machine.
    """
    counts = explode_children(entries).groupBy(F.col("child").alias("word")).count()
    vocabulary = store(
        counts.filter(F.col("count") >= min_occurrences).toDF("word", "occurrences")
    )
    # Square-root weighting keeps high-frequency neighbors from dominating the sum.
    edges = join_skew_aware(
        cooccurrence_matrix(entries), vocabulary, ["word"], "occurrences"
    )
    edges = edges.select("word", "neighbor", "score")
    self_loops = vocabulary.select("word", "word", "occurrences")
    weights = materialize(edges.union(self_loops).withColumn("score", sqrt("score")))

    dim_cols = [f"axis_{dim}" for dim in range(vector_size)]
    init_exprs = [f"xxhash64('{col}', word) / {2.0**63}D AS {col}" for col in dim_cols]
    vectors = store(_l2_normalize(vocabulary.selectExpr("word", *init_exprs), dim_cols))
    for _ in range(num_iterations):
        neighbors = join_skew_aware(
            weights, vectors.toDF("neighbor", *dim_cols), ["neighbor"]
        )
        weighted_sums = [expr(f"sum(score * {col}) AS {col}") for col in dim_cols]
        vectors = store(
            _l2_normalize(neighbors.groupBy("word").agg(*weighted_sums), dim_cols)
        )
    vector_expr = f"array({', '.join(dim_cols)}) AS vector"
    return vocabulary.join(vectors, "word").selectExpr(
        "word", "occurrences", vector_expr
    )


def _l2_normalize(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    sum_of_squares = " + ".join(f"{col} * {col}" for col in dim_cols)
    with_norm = vectors.selectExpr("*", f"sqrt({sum_of_squares}) AS length")
    return with_norm.selectExpr(
        "word", *(f"{col} / length AS {col}" for col in dim_cols)
    )
