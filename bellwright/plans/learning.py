"""Jobs that train MLlib models on the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.times import MICROS_PER_SECOND
from bellwright.operators.alarm_log import filter_valid_records
from bellwright.operators.changelog import live_records
from bellwright.operators.forecast import forecast_onsets
from bellwright.operators.models import classify_texts, cluster_rows
from bellwright.operators.spans import spans, liveness_timeline
from bellwright.sources.inputs import Inputs, read_table
from bellwright.workspace import stage


def activation_forecast(
    spark: SparkSession,
    inputs: Inputs,
    first_day: str = "2026-03-23",
    days: int = 7,
    training_days: int = 91,
) -> DataFrame:
    """Predict each alarm's daily activation probability for ``days`` days from ``first_day``.

    ``activated`` is the observed outcome, so the result is also a backtest. The model trains on
    the ``training_days`` before ``first_day``, with features computed over the full history.
    """
    active = read_table(spark, inputs, "active_alarms")
    return forecast_onsets(active, first_day, days, training_days)


def priority_suggestions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest each alarm's priority from the text of its rationale and corrective action.

    Every fifth ``seq`` is held out as the ``test`` split, to help estimate the accuracy of the
    suggestions for ``unlabelled`` alarms.
    """
    registered = filter_valid_records(read_table(spark, inputs, "registered_alarms"))
    alarms = stage(
        live_records(registered).selectExpr(
            "name",
            """CASE WHEN value.priority IS NULL THEN 'unlabelled'
                    WHEN seq % 5 = 0 THEN 'test' ELSE 'train' END AS split""",
            "value.priority",
            "concat_ws(' ', value.rationale, value.correctiveaction) AS text",
        )
    )
    labelled = alarms.selectExpr("*", "if(split = 'train', priority, NULL) AS label")
    return classify_texts(labelled).selectExpr(
        "name", "split", "priority", "predicted AS suggested"
    )


def alarm_behaviour_clusters(
    spark: SparkSession, inputs: Inputs, clusters: int = 4
) -> DataFrame:
    """Cluster alarms by activation frequency and duration, e.g. into fleeting and standing alarms.

    ``frequency`` is the log of an alarm's number of closed episodes, and ``persistence`` is the
    mean ``log1p`` of their durations in seconds.
    """
    episodes = spans(liveness_timeline(read_table(spark, inputs, "active_alarms")))
    features = stage(
        episodes.where("end_seq IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr("ln(count(*)) AS frequency"),
            F.expr(f"avg(log1p(duration_us / {MICROS_PER_SECOND})) AS persistence"),
        )
    )
    return cluster_rows(features, ["frequency", "persistence"], clusters)
