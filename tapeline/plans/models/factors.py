"""Principal component analysis (PCA) of product returns.

The product-by-product matrix is never materialized. Factors are computed as hourly time series by subspace
iteration: each task multiplies its products' returns by the current basis, and Spark sums the partial results.
Only basis-sized matrices, bounded by the number of hours, are exchanged between the executors and the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from tapeline.operators.returns import compute_hourly_returns
from tapeline.operators.ticks import read_trades
from tapeline.sources.storage import materialize

# Oversampling the subspace makes the leading eigenvectors converge in a few iterations.
_SUBSPACE_SIZE = 128
# Maximum residual of the eigenvector equation for any product's loading.
TOLERANCE = 1e-4
# Eigenvalues below this fraction of the largest are treated as rounding error.
_EPSILON = 1e-9
# Abort if the error does not halve within this many iterations.
_PATIENCE = 25


def compute_principal_factors(
    returns: DataFrame,
    num_factors: int = 3,
    guesses: int = _SUBSPACE_SIZE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the leading principal components of the return correlation matrix, one row per factor and product.

    ``returns`` is the output of ``compute_hourly_returns``, and ``guesses`` is the subspace size. Missing returns
    count as 0 and products with constant returns are excluded. The result is empty if there are fewer products
    than factors. Raises ``ArithmeticError`` if convergence stalls before reaching ``tolerance``.
    """
    hours = np.array(
        returns.agg(sort_array(collect_set("hour"))).first()[0][1:], dtype=np.int64
    )
    series = materialize(_build_nonconstant_series(returns, len(hours)))
    num_products = series.count()
    schema = "factor_no int, product_id string, loading double, variance double, variance_share double"
    if num_products < num_factors:
        return returns.sparkSession.createDataFrame([], schema)

    variances, eigenvectors = _compute_top_eigenpairs(
        series,
        hours,
        num_factors,
        min(max(guesses, num_factors), len(hours)),
        tolerance,
    )
    weights, offsets = _compute_loading_weights(
        series, hours, eigenvectors / np.sqrt(variances), num_factors
    )
    variances = np.pad(variances, (0, num_factors - len(variances)))

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch_offsets = offsets.reindex(
                batch["product_id"], fill_value=0.0
            ).to_numpy()
            loadings = _standardize_returns(batch, hours) @ weights + batch_offsets
            for index, variance in enumerate(variances):
                metrics = {
                    "loading": loadings[:, index],
                    "variance": variance,
                    "variance_share": variance / num_products,
                }
                yield pd.DataFrame(
                    {
                        "factor_no": index + 1,
                        "product_id": batch["product_id"],
                        **metrics,
                    }
                )

    return series.mapInPandas(compute_loadings, schema)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of the products' hourly returns."""
    return compute_principal_factors(
        compute_hourly_returns(read_trades(spark, data_dir))
    )


def _build_nonconstant_series(returns: DataFrame, num_hours: int) -> DataFrame:
    """Collect each product's returns into parallel ``hours`` and ``changes`` arrays, dropping constant series."""
    imputed_return = when(count("*") < num_hours, 0.0)
    varies = least(F.min("change"), imputed_return) < greatest(
        F.max("change"), imputed_return
    )
    per_product = returns.where(col("change").isNotNull()).groupBy("product_id")
    series = per_product.agg(
        collect_list(struct("hour", "change")).alias("points"), varies.alias("varies")
    )
    return series.where("varies").selectExpr(
        "product_id", "points.hour AS hours", "points.change AS changes"
    )


def _standardize_returns(series: pd.DataFrame, hours: np.ndarray) -> np.ndarray:
    """Return one zero-mean, unit-norm row per product, so the dot product of two rows is their correlation."""
    matrix = np.zeros((len(series), len(hours)))
    for row, product_hours, product_returns in zip(
        matrix, series["hours"], series["changes"]
    ):
        row[np.searchsorted(hours, product_hours)] = product_returns
    matrix -= matrix.mean(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_top_eigenpairs(
    series: DataFrame,
    hours: np.ndarray,
    num_factors: int,
    guesses: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_factors`` of the Gram matrix's largest positive eigenvalues and their eigenvectors."""
    gram_product = np.random.default_rng(1).normal(size=(len(hours), guesses))
    errors = []
    while len(errors) <= _PATIENCE or errors[-1] <= errors[-1 - _PATIENCE] / 2:
        basis = np.linalg.qr(gram_product).Q
        gram_product = _multiply_gram_matrix(series, hours, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        top_indices = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues[-1])[::-1][
            :num_factors
        ]
        eigenvalues = eigenvalues[top_indices]
        eigenvectors = eigenvectors[:, top_indices]
        # Each product's returns have unit norm, so this residual bounds the error of every loading.
        errors.append(
            (
                np.linalg.norm(
                    gram_product @ eigenvectors - basis @ eigenvectors * eigenvalues,
                    axis=0,
                )
                / np.sqrt(eigenvalues)
            ).max()
        )
        if errors[-1] <= tolerance:
            return eigenvalues, basis @ eigenvectors
    raise ArithmeticError(
        f"the factors stalled at an error of {errors[-1]:.1e}; more guesses would separate them"
    )


def _multiply_gram_matrix(
    series: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the hour-by-hour Gram matrix of all products' standardized returns by ``basis``."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(basis)
        for batch in batches:
            matrix = _standardize_returns(batch, hours)
            total += matrix.T @ (matrix @ basis)
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    sums = (
        series.mapInPandas(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    return sums.toArrow().sort_by("cell").column(1).to_numpy().reshape(basis.shape)


def _compute_loading_weights(
    series: DataFrame, hours: np.ndarray, weights: np.ndarray, num_factors: int
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return weights and per-product offsets such that ``loadings = standardized returns @ weights + offsets``.

    Offsets are only needed when the return matrix has rank below ``num_factors``. The remaining factors then have
    zero variance, so any loadings orthogonal to the others are valid; those chosen are nonzero on only a few products.
    """
    rank = weights.shape[1]
    if rank == num_factors:
        return weights, pd.DataFrame(
            np.zeros((0, num_factors)), index=pd.Index([], dtype=object)
        )
    first_products = (
        series.orderBy("product_id").limit(num_factors).toArrow().to_pandas()
    )
    offsets = np.linalg.svd(_standardize_returns(first_products, hours) @ weights).U
    offsets[:, :rank] = 0
    return np.pad(weights, ((0, 0), (0, num_factors - rank))), pd.DataFrame(
        offsets, index=first_products["product_id"]
    )
