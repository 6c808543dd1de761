"""Forecasting whether an alarm will have an onset on a given day.

Whether a record is an onset depends on the previous record in arrival order, which may have a
later event time. To prevent data leakage, features use raw activation messages, and training
labels are computed from the log with the records of the scored days excluded.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.operators.spans import liveness_timeline
from bellwright.operators.timeline import last_before
from bellwright.workspace import stage, stage_and_count

# Alarm features available at the start of a day. All are small integers, so the training set
# aggregates to one weighted row per combination, regardless of the number of alarms.
_BASE_FEATURE_COLUMNS = (
    "days_seen",
    "days_raised",
    "raised_this_week",
    "raised_yesterday",
    "weekday",
)

_FEATURE_EXPRS = (
    "ln((days_raised + 0.5D) / (days_seen - days_raised + 0.5D)) * days_seen / (days_seen + 4D)",
    "1D / (days_seen + 1)",
    "raised_this_week / least(greatest(days_seen, 1), 7) - days_raised / greatest(days_seen, 1)",
    "CAST(raised_yesterday AS DOUBLE)",
    "if(weekday >= 5, 1D, 0D)",
)


def forecast_onsets(
    active: DataFrame, first_day: str, horizon_days: int, training_days: int
) -> DataFrame:
    """Return ``name, day, activated, probability`` for alarms with an onset before ``first_day``.

    The model is fitted on the preceding ``training_days``; features use the full history.
    """
    cutoff = f"DATE '{date.fromisoformat(str(first_day))}'"
    examples = _build_daily_examples(
        _daily_activity(active, cutoff), active, cutoff, horizon_days, training_days
    )
    training_set = (
        examples.where(f"day < {cutoff} AND days_seen > 0")
        .groupBy(*_BASE_FEATURE_COLUMNS, "label")
        .count()
    )
    return examples.where(f"day >= {cutoff} AND known").select(
        "name",
        "day",
        "activated",
        _fit_logistic_regression(training_set).alias("probability"),
    )


def _daily_activity(active: DataFrame, cutoff: str) -> DataFrame:
    """Return the activation, onset and label dates of each alarm raised before the cutoff."""
    before_cutoff = f"CAST(ts AS DATE) < {cutoff}"
    timeline = liveness_timeline(active).running_distinct(
        was_live=last_before("live"),
        was_live_then=last_before(f"if({before_cutoff}, live, NULL)"),
    )
    return stage(
        timeline.rows.where("live")
        .selectExpr("*", "CAST(ts AS DATE) AS day")
        .groupBy("name")
        .agg(
            F.expr("collect_set(day) AS raised"),
            F.expr("collect_set(if(was_live, NULL, day)) AS onsets"),
            F.expr(
                f"collect_set(if(was_live_then OR NOT {before_cutoff}, NULL, day)) AS labels"
            ),
        )
        .where(f"array_min(raised) < {cutoff}")
    )


def _build_daily_examples(
    activity: DataFrame,
    active: DataFrame,
    cutoff: str,
    horizon_days: int,
    training_days: int,
) -> DataFrame:
    """Return the `_BASE_FEATURE_COLUMNS` and outcomes per alarm and training or scoring day."""
    training_start = f"greatest(start, {cutoff} - {training_days})"
    return (
        activity.withColumn("start", active.selectExpr("date(min(ts))").scalar())
        .selectExpr(
            "*",
            f"explode(sequence({training_start}, {cutoff} + {horizon_days - 1})) AS day",
        )
        .selectExpr(
            "name",
            "day",
            f"array_min(onsets) < {cutoff} AS known",
            "array_contains(onsets, day) AS activated",
            "CAST(array_contains(labels, day) AS DOUBLE) AS label",
            "datediff(day, start) AS days_seen",
            "size(filter(raised, past -> past < day)) AS days_raised",
            "size(filter(raised, past -> past < day AND past >= day - 7)) AS raised_this_week",
            "CAST(array_contains(raised, day - 1) AS INT) AS raised_yesterday",
            "weekday(day) AS weekday",
        )
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression to weighted examples and return it as a column expression."""
    examples, (positive_count, negative_count) = stage_and_count(
        examples, "label = 1", "label = 0"
    )
    if not (positive_count and negative_count):
        laplace_estimate = (
            "(coalesce(sum(count * label), 0) + 1) / (coalesce(sum(count), 0) + 2)"
        )
        return examples.selectExpr(laplace_estimate).scalar()
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURE_EXPRS)})"))
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        examples.withColumn("features", features)
    )
    terms = (
        F.expr(term) * float(weight)
        for term, weight in zip(_FEATURE_EXPRS, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
