"""Merge span rows into one sorted, non-overlapping array per document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellwright.llm.staging import Staged


def with_run_ids(spans: DataFrame, key: str) -> DataFrame:
    """Assign the same ``run`` id to transitively overlapping or adjacent spans within each key."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("opens", F.col("start") > prev_max_end)
    return flagged.withColumn("run", F.count_if("opens").over(window)).drop("opens")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` rows into sorted ``spans`` per ``doc_id``."""
    return (
        with_run_ids(spans, "doc_id")
        .groupBy("doc_id", "run")
        .agg(F.expr("bigint(min(start)) AS start"), F.expr("bigint(max(end)) AS end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def with_spans(texts: DataFrame, spans: Staged) -> DataFrame:
    """Left join the output of `merge_spans` onto ``texts``, defaulting to an empty array."""
    joined = spans.joined_to(texts, "doc_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))
