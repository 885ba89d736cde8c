"""Find parents with similar sets of children, without an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from pairstats.operators.cooccurrence import explode_children
from pairstats.operators.ordering import with_rank
from pairstats.operators.skew import join_lookup, join_tiled
from pairstats.workspace import materialize, store


def similar_parents(
    entries: DataFrame, threshold: float = 0.5, min_children: int = 5
) -> DataFrame:
    """Find pairs of non-empty parents whose child sets have a Jaccard index >= ``threshold``.

    Returns ``parent_a < parent_b``, ``shared`` and ``jaccard``. The result is exact. Candidates
    come from prefix filtering: with each set sorted by ascending child frequency, two similar sets
    must share a child in their prefixes (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008), so children that nearly every parent has generate no candidates.
    No set is collected into a single row.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be in (0, 1], not {threshold}")
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    members = store(explode_children(entries.filter("parent != ''")).distinct())
    set_sizes = members.groupBy("parent").agg(count("*").alias("size"))
    child_frequencies = members.groupBy("child").agg(count("*").alias("popularity"))
    enriched = join_lookup(members, set_sizes, ["parent"], "size")
    enriched = join_lookup(enriched, child_frequencies, ["child"], "popularity")
    eligible = enriched.filter(f"size >= {min_children} AND popularity > 1")

    # In descending frequency order, rank is an upper bound on the overlap with any set whose
    # rarest shared child is this one. The overlap must reach t / (1 + t) of the two sizes summed.
    ranked = with_rank(eligible, [desc("popularity"), "child"], by=["parent"])
    larger_set_prefixes = materialize(
        ranked.filter(f"rank * {denominator} >= {numerator} * size").select(
            "child", "parent", "size", "rank"
        )
    )
    smaller_set_prefixes = larger_set_prefixes.filter(
        f"rank * {numerator + denominator} >= {2 * numerator} * size"
    )
    min_overlap_sql = (
        f"* {numerator + denominator} >= {numerator} * (size + other_size)"
    )
    other_prefixes = larger_set_prefixes.toDF(
        "child", "other", "other_size", "other_rank"
    )
    candidates = store(
        join_tiled(smaller_set_prefixes, other_prefixes, ["child"])
        .filter("size < other_size OR (size = other_size AND parent < other)")
        .filter(f"least(rank, other_rank) {min_overlap_sql}")
        .select("parent", "other", "size", "other_size")
        .distinct()
    )
    overlaps = (
        join_tiled(candidates, members, ["parent"])
        .join(members.toDF("other", "child"), ["other", "child"], "semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
    )
    return overlaps.filter(f"shared {min_overlap_sql}").selectExpr(
        "least(parent, other) AS parent_a",
        "greatest(parent, other) AS parent_b",
        "shared",
        "shared / (size + other_size - shared) AS jaccard",
    )
