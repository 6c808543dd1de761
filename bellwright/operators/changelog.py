"""Convert keyed changelogs to tables. A null ``value`` is a tombstone that deletes its key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact(log: DataFrame, key_cols: Sequence[str], order: str = "seq") -> DataFrame:
    """Return the latest record per key, including tombstones, preserving the log's schema.

    Uses an aggregation instead of a window so that a hot key is reduced to one row per partition
    before the shuffle.
    """
    columns = log.columns
    agg_exprs = [
        F.expr(f"max_by({name}, {order}) AS {name}")
        for name in columns
        if name not in key_cols
    ]
    return log.groupBy(*key_cols).agg(*agg_exprs).selectExpr(*columns)


def live_records(
    log: DataFrame, key_cols: Sequence[str] = ("name",), order: str = "seq"
) -> DataFrame:
    """Return the log's current snapshot: the latest record per key, excluding deleted keys."""
    return compact(log, key_cols, order).where("value IS NOT NULL")


def outer_join(join_key: str = "name", **tables: DataFrame) -> DataFrame:
    """Full outer join key-value tables on ``join_key``.

    Each table's ``value`` becomes a column named after the table, which is null for missing keys.
    """
    sides = [
        table.selectExpr(join_key, f"value AS {alias}")
        for alias, table in tables.items()
    ]
    return reduce(lambda acc, df: acc.join(df, join_key, "full"), sides)
