import duckdb
import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import embeddings
from milepost.llm.cross_polytope import CrossPolytopeLSH, rotate, normalize_vectors
from milepost.llm.embeddings import group_embeddings
from milepost.llm.queries import EMBEDDING_GROUPS_SQL
from tests.comparison import assert_same_table
from tests.llm import corpus

_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"


def _rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_rotation_preserves_angles():
    sign_flips = np.random.default_rng(0).choice([-1.0, 1.0], (3, 16, 1))
    rotated = rotate(np.eye(16), sign_flips)
    assert rotated.T @ rotated == pytest.approx(np.eye(16) * 16**3)


@pytest.mark.parametrize(("length", "recall"), [(3, 0.999), (64, 0.999), (300, 0.998)])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(length, recall):
    rng = np.random.default_rng(length)
    unit_vectors = normalize_vectors(rng.normal(size=(3000, length)))
    buckets, neighbor_buckets = (
        CrossPolytopeLSH()
        .buckets(pa.array(list(vectors)))
        .flatten()
        .to_numpy()
        .reshape(3000, 8, 4)
        for vectors in (unit_vectors, _rotate_vectors(unit_vectors, 0.98, rng))
    )

    def compute_collision_rate(other_buckets: np.ndarray, n_probes: int) -> float:
        collisions = (buckets[:, :, :1] == other_buckets[:, :, :n_probes]) | (
            other_buckets[:, :, :1] == buckets[:, :, :n_probes]
        )
        return collisions.any(axis=(1, 2)).mean()

    assert compute_collision_rate(
        neighbor_buckets, 4
    ) >= recall and compute_collision_rate(
        neighbor_buckets, 4
    ) > compute_collision_rate(
        neighbor_buckets, 1
    )
    assert compute_collision_rate(np.roll(neighbor_buckets, 1, axis=0), 4) < (
        0.5 if length == 3 else 0.002
    )


@pytest.mark.parametrize("part_size", [512, 40])
def test_clusters_and_chains_match_brute_force(spark, part_size):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.normal(size=(100, 64)))
    vectors = [
        centroids,
        _rotate_vectors(centroids[[0] * 200], 0.99, rng),
        centroids[[1] * 30],
    ]
    vectors += [_rotate_vectors(centroids, cosine, rng) for cosine in (0.975, 0.985)]
    vectors += [
        _rotate_vectors(centroids[[2] * 60], cosine, rng)
        for cosine in (0.999, 0.9951, 0.984)
    ]
    for _ in range(25):
        vectors.append(_rotate_vectors(vectors[-1][-1:], 0.985, rng))
    shuffled_vectors = rng.permutation(np.vstack(vectors)).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(shuffled_vectors)
    ]
    df = spark.createDataFrame(rows, _SCHEMA)
    with duckdb.connect() as connection:
        connection.register("embeddings", df.toArrow())
        expected = connection.sql(EMBEDDING_GROUPS_SQL).to_arrow_table()
    assert_same_table(group_embeddings(df, part_size=part_size), expected)


def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    near_duplicates = _rotate_vectors(
        normalize_vectors(rng.normal(size=(1, 64)))[[0] * 3000], 0.99999, rng
    )
    df = spark.createDataFrame(
        [(vec_id, vector, 1) for vec_id, vector in enumerate(near_duplicates.tolist())],
        _SCHEMA,
    )
    monkeypatch.setattr(embeddings, "_verified", lambda *args: 1 / 0)
    actual = group_embeddings(df).select("n_links", "component_id").distinct().collect()
    assert actual == [(2999, 0)]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(30, [1e-30, 2e-30], 1), (31, [1e38, 2e38], 1), (31, [1e38, 2e38], 1)]
    rows += [(None, [1.0, 2.0], 1)]
    df = corpus.with_conflicting_columns(spark.createDataFrame(rows, _SCHEMA))
    actual = [
        tuple(row.values()) for row in corpus.listed(group_embeddings(df), "vec_id")
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22]]
    linked = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert actual == [*singletons, *linked, (None, 0, None, True)]


def test_empty_input_returns_no_rows(spark):
    assert group_embeddings(spark.createDataFrame([], _SCHEMA)).collect() == []
