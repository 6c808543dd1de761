"""Exact percentiles of groups that are too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.operators.timeline import Timeline, key_total, running_sum


def exact_percentiles(
    histogram: DataFrame, key: str, value: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per ``key`` from the ``count`` of each distinct ``value``.

    Spark's built-in exact ``percentile`` holds all of a group's values in one task's memory.
    """
    timeline = Timeline.of(histogram.where(f"{value} IS NOT NULL"), [key], [value])
    cumulative_counts = timeline.running(
        reached=running_sum("count"), total=key_total("count")
    ).rows
    return cumulative_counts.groupBy(key).agg(
        *(
            F.expr(
                f"min(if(reached * 100 >= total * {percentile}, {value}, NULL)) AS {name}"
            )
            for name, percentile in percentiles.items()
        )
    )
