import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from attemptlake.llm import queries
from attemptlake.llm.embedding_dedup import (
    Quantizer,
    estimate_cosines,
    near_duplicate_vectors,
)
from attemptlake.operators.salting import BROADCAST_ROWS_CONF
from tests.llm.support import components, setting, table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(matrix, threshold=0.95):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def random_vector_with_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_cosine_estimates_are_unbiased_with_expected_variance(dimensions):
    rng = np.random.default_rng(0)
    base_vector = rng.standard_normal(dimensions)
    cosines = np.array([0.95, 0.5, 0.0])
    vectors = np.array(
        [
            base_vector,
            *(
                random_vector_with_cosine(rng, base_vector, cosine)
                for cosine in cosines
            ),
        ]
    )
    errors, expected_stds = [], []
    for seed in range(300):
        codes = pa.Table.from_struct_array(Quantizer(1, 1, seed).encode(vectors))
        estimates, variance = estimate_cosines(codes[1:], codes[:1])
        rounding_error = codes["step"].to_numpy()[1:] / 2 / codes["factor"][0].as_py()
        errors.append(estimates[:, 0] - cosines)
        expected_stds.append(np.sqrt(variance * (1 - cosines**2) + rounding_error**2))
    z_scores = np.array(errors) / expected_stds
    assert np.abs(z_scores.mean(axis=0)).max() < 0.2
    assert z_scores.std(axis=0).max() < 1.1 and np.abs(z_scores).max() < 4.5


def test_lsh_table_count_grows_sublinearly_with_vector_count():
    quantizers = [
        Quantizer.sized_for(count, 1024, 0.95, 1e-4) for count in (0, 10**6, 10**9)
    ]
    assert [(quantizer.planes, quantizer.tables) for quantizer in quantizers] == [
        (1, 5),
        (10, 22),
        (20, 73),
    ]


@pytest.mark.parametrize(("cell_size", "broadcast_rows"), [(1024, 1000), (16, 0)])
def test_matches_brute_force_on_skewed_data(spark, cell_size, broadcast_rows):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((500, 48)))
    vectors += [
        random_vector_with_cosine(rng, vectors[i], 0.95 + (-1) ** i * 1e-9)
        for i in range(100)
    ]
    vectors += [vectors[100]] * 200 + [3 * vectors[100]]
    vectors += [
        random_vector_with_cosine(rng, vectors[100], rng.uniform(0.93, 1))
        for _ in range(250)
    ]
    for _ in range(30):
        vectors.append(random_vector_with_cosine(rng, vectors[-1], 0.96))
    matrix = rng.permutation(np.array(vectors))
    with setting(spark, BROADCAST_ROWS_CONF, broadcast_rows):
        embeddings_df = table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
        result_df = near_duplicate_vectors(embeddings_df, cell_size=cell_size)
    assert sorted(result_df.collect()) == brute_force_dedup(matrix)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched_rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
    ]
    matched_rows = [
        (30, [1.0, 0.0]),
        (30, [1.0, 0.0]),
        (31, [1e300, 1e299]),
        (32, [1e-320, 0.0]),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(
            table(spark, unmatched_rows + matched_rows, EMBEDDING_SCHEMA)
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched_rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, _ in matched_rows
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_duplicate_id_does_not_merge_dissimilar_vectors(spark):
    same_id_vectors = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [1.0, None, 0.0]]
    rows = [
        (2, [1.0, 0.1]),
        (3, [0.1, 1.0]),
        *[(5, vector) for vector in same_id_vectors],
    ]
    result_df = near_duplicate_vectors(table(spark, rows, EMBEDDING_SCHEMA))
    expected_matches = [
        (2, 1, 2, True),
        (3, 1, 3, True),
        (5, 1, 2, False),
        (5, 1, 3, False),
    ]
    assert sorted(result_df.collect()) == sorted(
        [*expected_matches, (5, 0, 5, True), (5, 0, 5, True)]
    )


def test_empty_input_returns_empty_output(spark):
    assert near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)).collect() == []


def test_embedding_dedup_query_matches_brute_force(spark, small_data):
    embeddings = pq.read_table(f"{small_data}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_dedup(np.array(embeddings["embedding"].to_pylist()))
    assert sorted(queries.embedding_dedup(spark, small_data).collect()) == expected
