import random

from bellwright.llm.components import EDGE_SCHEMA, components
from bellwright.llm.staging import Staged


def test_finds_chain_components_without_coalescing_to_one_partition(
    spark, either_plan, capsys
):
    edges = [(n + 3, n) if n % 2 else (n, n + 3) for n in range(60)] * 2
    random.Random(1).shuffle(edges)
    result = components(
        Staged.of(spark.createDataFrame(edges, EDGE_SCHEMA).coalesce(2))
    )
    assert sorted(result.collect()) == [(n, n % 3) for n in range(63)]
    result.explain()
    assert "Coalesce 1" not in capsys.readouterr().out


def test_handles_empty_edge_list(spark):
    assert components(Staged.of(spark.createDataFrame([], EDGE_SCHEMA))).count() == 0
