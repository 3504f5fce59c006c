"""User embeddings in which users with similar listening histories are close together.

This is a truncated SVD of the user-song matrix, computed by subspace iteration (Halko, Martinsson and Tropp,
"Finding structure with randomness", 2011). Each step is a join and a sum, so a skewed key such as a hit song
or a shared account is aggregated across tasks, whereas ALS would gather all its ratings in one task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, sqrt

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Added to each song's listener count, so that a song with one or two listeners does not get its own latent factor.
_LISTENER_PRIOR = 5

_STEPS_PER_PASS = 3


def compute_user_embeddings(
    interactions: DataFrame, dimensions: int = 20, passes: int = 2
) -> DataFrame:
    """Compute a unit-norm ``taste`` embedding per user from distinct (``user_id``, ``song_no``) pairs."""
    with_degrees = interactions
    for key, degree_column in (("user_id", "songs"), ("song_no", "listeners")):
        with_degrees = lookup_join(
            with_degrees,
            interactions.groupBy(key).agg(count("*").alias(degree_column)),
            [key],
        )
    weight = 1 / sqrt(col("songs") * (col("listeners") + float(_LISTENER_PRIOR)))
    matrix = materialize(
        with_degrees.select("user_id", "song_no", weight.alias("weight"))
    )

    factor_columns = [f"axis{i}" for i in range(dimensions)]
    random_init_exprs = (
        f"hash(user_id, {i}) / 2e9 AS {column}"
        for i, column in enumerate(factor_columns)
    )
    user_factors = (
        matrix.select("user_id").distinct().selectExpr("user_id", *random_init_exprs)
    )
    for _ in range(passes):
        for _ in range(_STEPS_PER_PASS):
            song_factors = _multiply(
                matrix, user_factors, "user_id", "song_no", factor_columns
            )
            user_factors = _multiply(
                matrix, song_factors, "song_no", "user_id", factor_columns
            )
        user_factors = _orthonormalize(materialize(user_factors), factor_columns)

    norm_expr = f"sqrt({' + '.join(f'{column} * {column}' for column in factor_columns)}) + 1e-300 AS length"
    unit_vector_expr = f"array({', '.join(f'{column} / length' for column in factor_columns)}) AS taste"
    return materialize(
        user_factors.selectExpr("*", norm_expr).selectExpr("user_id", unit_vector_expr)
    )


def _multiply(
    matrix: DataFrame,
    vectors: DataFrame,
    join_key: str,
    group_key: str,
    factor_columns: list[str],
) -> DataFrame:
    """Multiply the sparse matrix by the vectors: join on ``join_key`` and take weighted sums per ``group_key``."""
    weighted_sums = (
        F.expr(f"sum(weight * {column}) AS {column}") for column in factor_columns
    )
    return (
        lookup_join(matrix, vectors, [join_key]).groupBy(group_key).agg(*weighted_sums)
    )


def _orthonormalize(user_factors: DataFrame, factor_columns: list[str]) -> DataFrame:
    """Orthonormalize the factor columns, which would otherwise all converge to overall popularity.

    Only the small Gram matrix is collected to the driver. Directions with negligible eigenvalues are zeroed.
    """
    exploded = user_factors.select(
        *factor_columns, posexplode(array(*factor_columns)).alias("row", "value")
    )
    gram_rows = (
        exploded.groupBy("row")
        .agg(*(F.expr(f"sum(value * {column})") for column in factor_columns))
        .collect()
    )
    if not gram_rows:
        return user_factors
    eigenvalues, eigenvectors = np.linalg.eigh([row[1:] for row in sorted(gram_rows)])
    is_significant = eigenvalues > eigenvalues[-1] * 1e-12
    whitening = (
        eigenvectors[:, is_significant]
        / np.sqrt(eigenvalues[is_significant])
        @ eigenvectors[:, is_significant].T
    )
    whitened_exprs = (
        " + ".join(
            f"{coef:.17e} * {column}" for coef, column in zip(row, factor_columns)
        )
        for row in whitening
    )
    return user_factors.selectExpr(
        "user_id",
        *(
            f"{expr} AS {column}"
            for expr, column in zip(whitened_exprs, factor_columns)
        ),
    )
