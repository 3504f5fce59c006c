"""Monthly user churn prediction."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    last_day,
    lead,
    lit,
    log1p,
    year,
)

from playmart.functions.times import utc_date
from playmart.learning.regression import fit_logistic_regression
from playmart.operators.conform import drop_nulls
from playmart.storage.scratch import materialize


def predict_churn(events: DataFrame, month: date) -> DataFrame:
    """Return the ``churn_probability`` and actual ``churned`` label for each user active in ``month``.

    A logistic regression is trained on the previous month's users, labelled by inactivity in ``month``,
    then applied to the features for ``month``. Later events are used only to set ``churned`` for evaluation.
    If the training data has only one class, every user gets its smoothed churn rate.
    """
    activity = materialize(_monthly_activity(events, month))
    training_data = activity.filter(col("months_later") == -1).withColumnRenamed(
        "churned", "label"
    )
    user_count, churned_count = training_data.agg(count("*"), count_if("label")).first()
    probability = (
        fit_logistic_regression(training_data, 0.02)
        if 0 < churned_count < user_count
        else lit((churned_count + 1) / (user_count + 2))
    )
    scoring_data = activity.filter(col("months_later") == 0)
    return scoring_data.select(
        "user_id", "churned", probability.alias("churn_probability")
    )


def _monthly_activity(events: DataFrame, month: date) -> DataFrame:
    """Build ``features`` per user and month for ``month`` and its two adjacent months.

    ``churned`` is true if the result has no row for the user in the following month.
    """
    day = col("day")
    dated_events = drop_nulls(events, "user_id", "ts").withColumn(
        "day", utc_date(col("ts"))
    )
    months_later = (year(day) - month.year) * 12 + F.month(day) - month.month
    days_to_month_end = datediff(last_day(day), day)
    active_days = bit_count(bit_or(expr("shiftleft(1L, dayofmonth(day))")))
    features = array(
        log1p(count("*")),
        log1p(count_distinct("session_id")),
        log1p(active_days),
        F.min(days_to_month_end),
        F.max(days_to_month_end),
        count_if(col("level") == "paid") / count("*"),
        count_if(col("status") >= 400) / count("*"),
    )
    monthly_features = (
        dated_events.filter(months_later.between(-1, 1))
        .groupBy("user_id", months_later.alias("months_later"))
        .agg(features.alias("features"))
    )
    next_active_month = lead("months_later").over(
        Window.partitionBy("user_id").orderBy("months_later")
    )
    return monthly_features.withColumn(
        "churned", ~next_active_month.eqNullSafe(col("months_later") + 1)
    )
