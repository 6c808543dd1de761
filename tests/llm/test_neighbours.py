import numpy as np
import pyarrow as pa
import pytest

from bellwright.llm.neighbours import BitIndex
from tests.llm.corpora import table

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


@pytest.fixture(scope="module")
def matrix():
    """Return vectors with a non-zero mean and varying norms, a third of which are identical."""
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 48)) + 0.3) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def vectors(spark, matrix):
    return table(spark, list(enumerate(matrix.tolist())), SCHEMA)


def test_recall_scores_and_order_against_brute_force(matrix, vectors):
    result = BitIndex.build(vectors).search(
        vectors.where("vec_id % 2 = 0"), block_numbers=60_000
    )
    rows = np.array(sorted(result.collect())).reshape(1500, 20, 4)
    true_positives = 0
    for query_id, (query_ids, ranks, ids, scores) in zip(
        range(0, 3000, 2), rows.transpose(0, 2, 1)
    ):
        exact_scores = (matrix * matrix[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert set(query_ids) == {query_id} and ranks.tolist() == list(range(1, 21))
        assert np.allclose(scores, exact_scores[ids.astype(int)], rtol=1e-12)
        assert np.lexsort((ids, -scores)).tolist() == list(range(20))
        true_positives += np.isin(
            np.argsort(-exact_scores, kind="stable")[:20], ids
        ).sum()
    assert true_positives >= 0.99 * 1500 * 20


def test_estimates_are_unbiased_and_within_error_bounds(matrix, vectors):
    index = BitIndex.build(vectors.where("vec_id % 3 > 0"))
    rows: pa.Table = index.table.rows.toArrow()
    queries = np.random.default_rng(2).normal(size=(30, 48))
    estimates, errors = map(np.array, zip(*index.quantizer.estimates(queries, rows)))
    exact_scores = queries @ matrix[rows["vec_id"].to_numpy()].T
    z_scores = (estimates - exact_scores) / errors
    assert abs(z_scores.mean()) < 0.05 and (abs(z_scores) < 3).mean() > 0.995
    assert errors.mean() < 0.4 * exact_scores.std()


def test_handles_edge_case_rows_and_empty_index(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = table(spark, rows + list(enumerate(invalid_embeddings, start=10)), SCHEMA)
    result = BitIndex.build(vectors).search(vectors.where("vec_id = 1 OR vec_id >= 10"))
    assert sorted(result.collect()) == [(1, 1, 2, 3.0), (1, 2, 3, 3.0)]
    assert BitIndex.build(table(spark, [], SCHEMA)).search(vectors).count() == 0
