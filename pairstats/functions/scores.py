"""Association scores for ordered pairs.

:func:`g2` reads the four cells of a 2x2 contingency table. The other measures read the columns
``pair_count`` (c), ``head_count`` (h), ``tail_count`` (t) and ``total`` (N).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log2, sqrt, try_divide

SCORE_DECIMALS = 8

# The cell count amplifies the rounding error of its observed/expected ratio. At or above this count
# the error would affect the retained decimals, so use log1p(ratio - 1) instead of ln(ratio).
_LARGE_CELL_THRESHOLD = 10_000_000


def g2() -> Column:
    """Return the log-likelihood ratio of ``k11, k12, k21, k22``, rounded half-up to 8 decimals.

    G2 = 2 * sum(cell * ln(cell * N / (row total * column total))) over the nonzero cells
    (Dunning, "Accurate Methods for the Statistics of Surprise and Coincidence", 1993). The score is
    unsigned: strong negative association scores as high as strong positive association.
    """

    def cell_term(cell: str, same_row: str, same_column: str, opposite: str) -> str:
        marginal_product = f"(({cell} + {same_row}) * ({cell} + {same_column}))"
        determinant = f"({cell} * {opposite} - {same_row} * {same_column})"
        return f"""CASE
            WHEN {cell} = 0 THEN 0D
            WHEN {cell} < {_LARGE_CELL_THRESHOLD} THEN {cell} * ln({cell} * {total} / {marginal_product})
            ELSE {cell} * log1p({determinant} / {marginal_product}) END"""

    k11, k12, k21, k22 = (f"double({cell})" for cell in ("k11", "k12", "k21", "k22"))
    total = f"({k11} + {k12} + {k21} + {k22})"
    terms = [
        cell_term(k11, k12, k21, k22),
        cell_term(k12, k11, k22, k21),
        cell_term(k21, k22, k11, k12),
        cell_term(k22, k21, k12, k11),
    ]
    return expr(f"round(greatest(2 * ({' + '.join(terms)}), 0D), {SCORE_DECIMALS})")


def exact_product(left: str, right: str) -> Column:
    """Multiply two count columns as decimals to avoid 64-bit overflow."""
    return expr(f"CAST({left} AS DECIMAL(18)) * CAST({right} AS DECIMAL(18))")


def is_positively_associated() -> Column:
    """Return whether the pair occurs more often than expected by chance: c * N > h * t."""
    return exact_product("pair_count", "total") > exact_product(
        "head_count", "tail_count"
    )


def expected_count() -> Column:
    """Return the expected pair count under independence: h * t / N."""
    return expr("double(head_count) * tail_count / total")


def pmi() -> Column:
    """Return the pointwise mutual information, in bits."""
    return log2(col("pair_count") / expected_count())


def dice() -> Column:
    """Return the Dice coefficient: 2c / (h + t)."""
    return expr("2D * pair_count / (head_count + tail_count)")


def t_score() -> Column:
    """Return the observed minus the expected count, in estimated standard deviations."""
    return (col("pair_count") - expected_count()) / sqrt("pair_count")


def chi_square() -> Column:
    """Return Pearson's chi-square statistic for the 2x2 table, or null if any marginal is zero."""
    determinant = exact_product("pair_count", "total") - exact_product(
        "head_count", "tail_count"
    )
    marginal_product = expr(
        "double(head_count) * tail_count * (total - head_count) * (total - tail_count)"
    )
    return try_divide(col("total") * F.pow(determinant, 2), marginal_product)


def chi_square_tail(statistic_col: str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with one degree of freedom.

    This equals erfc(x) for x = sqrt(statistic / 2). Spark has no erfc, so it is approximated by the
    trapezoidal rule of Chiarella and Reichel (1968) with step 1/2, accurate to about 13 digits.
    """
    x_squared = f"({statistic_col} / 2D)"
    series = " + ".join(
        f"{math.exp(-k * k / 4):.17e} / ({k * k / 4}D + {x_squared})"
        for k in range(1, 14)
    )
    return expr(
        f"""CASE WHEN {statistic_col} <= 0 THEN 1D ELSE
            sqrt({x_squared}) / pi() * exp(-{x_squared}) * (0.5D / {x_squared} + {series})
            - IF(sqrt({x_squared}) < 2 * pi(), 2 / expm1(4 * pi() * sqrt({x_squared})), 0) END"""
    )
