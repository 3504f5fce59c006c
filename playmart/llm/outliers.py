"""Robust per-group location and covariance estimation using the minimum covariance determinant (MCD).

Each group's estimate is the mean and covariance of its most concentrated subset of points, found
with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): compute distances under
the current estimate, select the closest points, and re-estimate. Each step is a single pass that
aggregates moments by group and narrow distance bin, so no task has to hold an entire group.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    median,
    pandas_udf,
    rint,
    sqrt,
    struct,
)

from playmart.operators.joins import lookup_join, measured
from playmart.storage.scratch import materialize

# Each distance bin is about 3% wider than the previous one.
_BINS_PER_LOG_UNIT = 32


def robust_estimates(
    df: DataFrame,
    group_cols: Sequence[str],
    std_floors: Mapping[str, float],
    support_fraction: float = 0.75,
    num_steps: int = 5,
) -> DataFrame:
    """Estimate each group's ``centre_<i>`` and inverse Cholesky factor ``whiten_<i>_<j>``.

    Null group keys compare equal. ``std_floors`` maps each feature column, which must be non-null, to a
    standard deviation that regularizes the covariance. This keeps near-constant features usable, and
    the regularization is stronger for small groups. ``support_fraction`` is the fraction of points used
    for the estimate. Points are deduplicated first so that heavily repeated rows cannot dominate it.
    """
    distinct_df = materialize(df.select(*group_cols, *std_floors).distinct())
    estimates_df = measured(_medians(distinct_df, group_cols, std_floors))
    for _ in range(num_steps):
        moments_df = _central_moments(
            with_distance(distinct_df, estimates_df, group_cols, std_floors),
            group_cols,
            list(std_floors),
            support_fraction,
        )
        estimates_df = measured(
            _estimates_from_moments(
                moments_df, group_cols, list(std_floors.values()), support_fraction
            )
        )
    return estimates_df


def with_distance(
    df: DataFrame,
    estimates_df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
) -> DataFrame:
    """Add each point's Mahalanobis ``distance`` from its group's estimate, or null if there is no estimate."""
    centred_exprs = [
        f"(`{name}` - centre_{index})" for index, name in enumerate(feature_cols)
    ]
    whitened_exprs = (
        " + ".join(f"whiten_{i}_{j} * {centred_exprs[j]}" for j in range(i + 1))
        for i in range(len(centred_exprs))
    )
    distance = sqrt(expr(" + ".join(f"pow({term}, 2)" for term in whitened_exprs)))
    joined_df = lookup_join(df, estimates_df, group_cols, "left", nulls_match=True)
    return joined_df.select(*df.columns, distance.alias("distance"))


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    half_value, shape = value / 2, dof / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _medians(
    df: DataFrame, group_cols: Sequence[str], std_floors: Mapping[str, float]
) -> DataFrame:
    """Compute the initial estimate from feature medians, quantizing values to keep the aggregation state small."""
    centres = (
        (median(rint(col(name) / (std_floor / 10))) * (std_floor / 10)).alias(
            f"centre_{index}"
        )
        for index, (name, std_floor) in enumerate(std_floors.items())
    )
    whitening_cols = {
        f"whiten_{i}_{j}": lit(1 / std_floor if i == j else 0.0)
        for i, std_floor in enumerate(std_floors.values())
        for j in range(i + 1)
    }
    return df.groupBy(*group_cols).agg(*centres).withColumns(whitening_cols)


def _central_moments(
    df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    support_fraction: float,
) -> DataFrame:
    """Aggregate the count, sums and sums of products of each group's closest points as ``moment_<n>``.

    The selected points are always a majority of the group. The bin at the support cutoff is weighted
    by the fraction of its points needed to reach the cutoff.
    """
    products = combinations_with_replacement(
        ["1D", *(f"`{name}`" for name in feature_cols)], 2
    )
    moment_exprs = {
        f"moment_{index}": " * ".join(pair) for index, pair in enumerate(products)
    }
    distance_bin = floor(log1p("distance") * _BINS_PER_LOG_UNIT).alias("band")
    binned_df = df.groupBy(*group_cols, distance_bin).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in moment_exprs.items())
    )

    group_window = Window.partitionBy(*group_cols)
    bin_count = col("moment_0")
    total_count = F.sum(bin_count).over(group_window)
    preceding_count = F.sum(bin_count).over(group_window.orderBy("band")) - bin_count
    remaining_count = (
        greatest(floor(support_fraction * total_count), floor(total_count / 2) + 1)
        - preceding_count
    )
    weighted_df = binned_df.withColumn(
        "weight", least(remaining_count / bin_count, lit(1.0))
    ).where(col("weight") > 0)
    return weighted_df.groupBy(*group_cols).agg(
        *(expr(f"sum(weight * {name}) AS {name}") for name in moment_exprs)
    )


def _estimates_from_moments(
    moments_df: DataFrame,
    group_cols: Sequence[str],
    std_floors: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    num_features = len(std_floors)
    lower_indices = np.tril_indices(num_features)
    fields = [
        *(f"centre_{index}" for index in range(num_features)),
        *(f"whiten_{i}_{j}" for i, j in zip(*lower_indices)),
    ]
    # Correct for truncation: the central part of a normal distribution has a smaller variance than the whole.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, num_features), num_features + 2
    )

    @pandas_udf(", ".join(f"{field} double" for field in fields))
    def compute_estimates(sums: pd.DataFrame) -> pd.DataFrame:
        count, (i, j) = sums["moment_0"].to_numpy()[:, None, None], np.triu_indices(
            num_features + 1
        )
        means = np.empty((len(sums), num_features + 1, num_features + 1))
        means[:, i, j] = means[:, j, i] = sums.to_numpy() / count[:, 0]
        centres = means[:, 0, 1:]
        scatter = means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
        covariance = consistency_factor * scatter + (
            1 + num_features / count
        ) * np.diag(np.square(std_floors))
        whitening_matrices = np.linalg.inv(np.linalg.cholesky(covariance))
        return pd.DataFrame(
            np.hstack([centres, whitening_matrices[:, *lower_indices]]), columns=fields
        )

    estimate_col = compute_estimates(struct(*moments_df.drop(*group_cols).columns))
    return moments_df.select(*group_cols, estimate_col.alias("estimate")).select(
        *group_cols, "estimate.*"
    )
