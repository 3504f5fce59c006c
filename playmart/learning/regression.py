"""Logistic regression trained with MLlib and applied as a native column expression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit


def fit_logistic_regression(examples: DataFrame, regularization: float) -> Column:
    """Fit a boolean ``label`` on a ``features`` array and return an expression for the predicted probability.

    Unlike the model's ``transform``, the expression is code-generated and ships no model to the executors.
    """
    training_df = examples.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(training_df)
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
