"""Huber regression per make and model, robust to outliers such as mistyped prices.

The loss is ``sum(scale + scale * H(residual / scale)) + alpha * |slopes|^2``, where ``H`` is
quadratic up to ``EPSILON`` and linear beyond (Owen, "A robust hybrid of lasso and ridge regression",
2007). It is convex, and iteratively reweighted least squares (IRLS) reduces it at every step.

An IRLS step needs only a few weighted sums. Segments are therefore split into blocks of bounded size,
and each task solves many blocks at once. This is sufficient for any segment that fits in one block.
A larger segment is initialised with the mean of its blocks' solutions and then iterated to convergence
over all its rows, with the sums computed as Spark aggregations.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf, struct

from forecourt.operators.lookups import Lookup
from forecourt.schemas import LISTING_KEY, SEGMENT_KEY
from forecourt.session import pickle_module_by_value
from forecourt.sources.scratch import checkpoint, materialized

pickle_module_by_value(__name__)

EPSILON = 1.35
BLOCK_ROWS = 20_000

# Blocks of similar size are solved together, in chunks that fit in the CPU cache.
CHUNK_VALUES = 50_000

# A perfect fit would shrink the scale to 0. This floor adds at most MIN_SCALE to the loss per row.
MIN_SCALE = 1e-6

# Convergence threshold for fits of any size. It applies to the sum of a step's per-row loss reduction,
# relative to the scale, and the squared relative change in the scale.
TOLERANCE = 1e-7
MAX_STEPS = 50_000

SOLUTION_SCHEMA = "coefficients array<double>, scale double, settled boolean"


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the maximum number of steps."""


def fit_huber(
    df: DataFrame,
    score_cols: Sequence[str],
    alpha: float,
    fit_intercept: bool,
    block_rows: int = BLOCK_ROWS,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit each segment and return its ``scale`` and ``coefficients`` (one slope per score, then the intercept).

    ``df`` must contain the listing key, the score columns, ``log_price`` and the segment size ``n_rows``.
    Each fit runs up to ``max_steps`` iterations per block and as many again over the whole segment. If it
    still hasn't converged, ``ConvergenceError`` is raised; an unconverged fit is never returned.
    """
    inputs = [*score_cols, "1D" if fit_intercept else "0D"]
    penalties = np.array([alpha] * len(score_cols) + [0.0])

    @pandas_udf(SOLUTION_SCHEMA)
    def solve(points: pd.Series, n_rows: pd.Series) -> pd.DataFrame:
        sizes = points.map(len).sort_values()
        chunks = sizes.groupby(sizes.cumsum() // CHUNK_VALUES).groups.values()
        results = [
            _solve_blocks(points[chunk], n_rows[chunk].to_numpy(), penalties, max_steps)
            for chunk in chunks
        ]
        return pd.concat(results).sort_index()

    block_id_sql = (
        f"pmod(xxhash64({', '.join(LISTING_KEY)}), ceil(n_rows / {block_rows}))"
    )
    means_sql = ", ".join(
        f"avg(solution.coefficients[{i}])" for i in range(len(inputs))
    )
    solutions = checkpoint(
        df.repartition(*SEGMENT_KEY, expr(block_id_sql))
        .groupBy(*SEGMENT_KEY, "n_rows", expr(block_id_sql))
        .agg(
            expr(
                f"flatten(collect_list(array({', '.join(inputs)}, log_price))) AS points"
            )
        )
        .select(*SEGMENT_KEY, solve("points", "n_rows").alias("solution"))
        .groupBy(*SEGMENT_KEY)
        .agg(
            expr(f"array({means_sql}) AS coefficients"),
            expr("avg(solution.scale) AS scale"),
            expr("count(*) = 1 AND every(solution.settled) AS settled"),
        )
    )

    if solutions.where("NOT settled").isEmpty():
        return solutions.drop("settled")
    flagged = Lookup.of(
        solutions.where("NOT settled").select(*SEGMENT_KEY, "settled"), SEGMENT_KEY
    ).attach(df)
    with materialized(
        flagged.where("NOT settled").select(
            *SEGMENT_KEY, "n_rows", *score_cols, "log_price"
        )
    ) as unconverged_df:
        current = solutions.where("NOT settled")
        for _ in range(max_steps):
            updated = _step_segments(
                unconverged_df, current.where("NOT settled"), inputs, penalties
            )
            current = checkpoint(
                updated.unionByName(current.where("settled")).hint("rebalance")
            )
            if current.where("NOT settled").isEmpty():
                return solutions.where("settled").unionByName(current).drop("settled")
    raise ConvergenceError(
        f"{current.where('NOT settled').count()} Huber fits aren't settled after {max_steps} steps"
    )


def _step_segments(
    df: DataFrame, solutions: DataFrame, inputs: Sequence[str], penalties: np.ndarray
) -> DataFrame:
    """Run one distributed IRLS step over all rows of the segments in ``solutions``."""

    @pandas_udf(SOLUTION_SCHEMA)
    def update_solution(sums: pd.DataFrame) -> pd.DataFrame:
        n_terms = len(penalties) + 1
        coefficients, scale, loss_reduction = _irls_step(
            np.stack(sums["products"]).reshape(-1, n_terms, n_terms),
            sums["inverse_weight"].to_numpy(),
            sums["n_rows"].to_numpy(),
            np.stack(sums["coefficients"]),
            sums["scale"].to_numpy(),
            penalties,
        )
        converged = _has_converged(loss_reduction, sums["scale"].to_numpy(), scale)
        return pd.DataFrame(
            {
                "coefficients": coefficients.tolist(),
                "scale": scale,
                "settled": converged,
            }
        )

    prediction_sql = " + ".join(
        f"coefficients[{i}] * {term}" for i, term in enumerate(inputs)
    )
    terms = [*inputs, "residual"]
    products_sql = ", ".join(
        f"sum({x} * {y} / inverse_weight)" for x in terms for y in terms
    )
    sums = (
        Lookup.of(solutions, SEGMENT_KEY)
        .attach(df)
        .where("scale IS NOT NULL")
        .withColumn("residual", expr(f"log_price - ({prediction_sql})"))
        .withColumn(
            "inverse_weight",
            expr(f"greatest(1D, abs(residual) / ({EPSILON}D * scale))"),
        )
        .groupBy(*SEGMENT_KEY, "n_rows", "coefficients", "scale")
        .agg(
            expr(f"array({products_sql}) AS products"),
            expr("sum(inverse_weight) AS inverse_weight"),
        )
    )
    solution = update_solution(
        struct("products", "inverse_weight", "n_rows", "coefficients", "scale")
    )
    return sums.withColumn("solution", solution).select(*SEGMENT_KEY, "solution.*")


def _has_converged(
    loss_reduction: np.ndarray, prev_scale: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return loss_reduction / prev_scale + (scale / prev_scale - 1) ** 2 < TOLERANCE


def _solve_blocks(
    blocks: pd.Series, segment_sizes: np.ndarray, penalties: np.ndarray, max_steps: int
) -> pd.DataFrame:
    """Iterate a batch of blocks to convergence, scaling each block's penalty by its fraction of the segment."""
    n_columns = len(penalties) + 1
    columns = np.concatenate(blocks.to_numpy()).reshape(-1, n_columns).T.copy()
    sizes = blocks.map(len).to_numpy() // n_columns
    block_penalties = (sizes / segment_sizes)[:, None] * penalties
    coefficients = np.zeros(block_penalties.shape)
    scale = np.ones(len(sizes))
    converged = np.zeros(len(sizes), bool)

    active = np.arange(len(sizes))
    for _ in range(max_steps):
        prev_scale = scale[active]
        coefficients[active], scale[active], loss_reduction = _step_blocks(
            columns,
            sizes[active],
            coefficients[active],
            prev_scale,
            block_penalties[active],
        )
        converged[active] = _has_converged(loss_reduction, prev_scale, scale[active])
        unconverged = ~converged[active]
        if not unconverged.any():
            break
        if not unconverged.all():
            columns = columns.compress(np.repeat(unconverged, sizes[active]), axis=1)
            active = active[unconverged]
    return pd.DataFrame(
        {"coefficients": coefficients.tolist(), "scale": scale, "settled": converged},
        blocks.index,
    )


def _step_blocks(
    columns: np.ndarray,
    sizes: np.ndarray,
    coefficients: np.ndarray,
    scale: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``_irls_step`` on blocks stored contiguously in the input and target columns.

    The scale is first updated to the root mean square of the clipped residuals. This also reduces the
    loss, and converges much faster when most rows fit exactly and the scale tends to 0.
    """
    *inputs, target = columns
    offsets = np.cumsum(sizes) - sizes
    residual = target - sum(
        values * np.repeat(coefs, sizes)
        for values, coefs in zip(inputs, coefficients.T)
    )
    clipped = np.minimum(np.abs(residual), np.repeat(EPSILON * scale, sizes))
    scale = np.sqrt(np.add.reduceat(clipped**2, offsets) / sizes).clip(MIN_SCALE)

    inverse_weight = np.maximum(
        1.0, np.abs(residual) / np.repeat(EPSILON * scale, sizes)
    )
    terms = [*inputs, residual]
    products = np.empty((len(sizes), len(terms), len(terms)))
    for i, term in enumerate(terms):
        weighted = term / inverse_weight
        for j in range(i + 1):
            products[:, i, j] = products[:, j, i] = np.add.reduceat(
                weighted * terms[j], offsets
            )
    return _irls_step(
        products,
        np.add.reduceat(inverse_weight, offsets),
        sizes,
        coefficients,
        scale,
        penalties,
    )


def _irls_step(
    products: np.ndarray,
    inverse_weight_sum: np.ndarray,
    n_rows: np.ndarray,
    coefficients: np.ndarray,
    scale: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return updated coefficients and scales for a batch of fits, and a lower bound on the per-row loss reduction.

    ``products`` holds each fit's weighted cross-product matrix of the inputs followed by the residual.
    """
    gram = products[:, :-1, :-1]
    rhs = products[:, :-1, -1]
    rss = products[:, -1, -1]
    ridge = penalties * scale[:, None]
    # Diagonal jitter keeps the system non-singular when an input is all zeros.
    regularized_gram = gram + np.eye(gram.shape[1]) * (ridge + 1e-12)[:, None, :]
    delta = np.linalg.solve(regularized_gram, (rhs - ridge * coefficients)[:, :, None])[
        :, :, 0
    ]

    new_rss = (
        rss
        - 2 * (delta * rhs).sum(axis=1)
        + np.einsum("gi,gij,gj->g", delta, gram, delta)
    )
    scale_cost = EPSILON**2 * (inverse_weight_sum - n_rows) + n_rows
    new_scale = np.sqrt(np.maximum(new_rss / scale_cost, MIN_SCALE**2))

    def loss_bound(
        rss: np.ndarray, scale: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        return (
            rss / scale + scale_cost * scale + (penalties * coefficients**2).sum(axis=1)
        )

    loss_reduction = loss_bound(rss, scale, coefficients) - loss_bound(
        new_rss, new_scale, coefficients + delta
    )
    return coefficients + delta, new_scale, loss_reduction / n_rows
