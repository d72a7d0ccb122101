"""Test near-duplicate clustering of texts and vectors against brute-force pairwise comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensefinder.llm import (
    bucket_refinement,
    embedding_dedup,
    jaccard_join,
    linking,
    queries,
)
from sensefinder.llm.embedding_dedup import (
    E8_ROOTS,
    LabelledCosine,
    LatticeHashing,
    find_near_duplicate_vectors,
    nearest_e8_points,
)
from sensefinder.llm.jaccard_join import MinHashBanding, NgramJaccard, band_keys
from sensefinder.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
)
from tests.llm.samples import (
    brute_force_clusters,
    documents,
    prose,
    with_conflicting_columns,
)


def cluster_texts(texts: dict[int, str]) -> dict:
    words_by_doc = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_doc.items()
    }
    return brute_force_clusters(
        texts,
        lambda left, right: 5 * len(shingles[left] & shingles[right])
        >= 4 * len(shingles[left] | shingles[right]),
    )


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )


def rotate_to_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=-1, keepdims=True)


def edited(rng: random.Random, words: list[str], num_edits: int) -> str:
    """Return a near-duplicate text with `num_edits` random word substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = prose(rng, num_added).split()
    return " ".join(words)


def assert_signature_distance_within_bound(
    signature: bucket_refinement.SignatureSpec, left: np.ndarray, right: np.ndarray
) -> None:
    distances = signature.differing(signature.pack(left), signature.pack(right))
    assert distances.mean() == pytest.approx(
        signature.hashes * signature.chance, rel=0.03
    )
    assert distances.mean() + 4.5 * distances.std() <= signature.most_differing


@pytest.fixture
def verified(monkeypatch):
    """Record how many contents a join sends to verification tiles and how many pairs it compares there."""
    verify_tiles, metrics = linking._verify_tiles, {}

    def count_and_verify(items_df, block_assignments_df, tiles_df, similarity):
        grouped_block_sizes = tiles_df.join(
            block_assignments_df.groupBy("block").count(), "block"
        ).groupBy("tile")
        tile_metrics_df = grouped_block_sizes.agg(
            F.expr("sum(count) AS contents"), F.expr("min(count) * max(count) AS pairs")
        )
        metrics.update(
            tile_metrics_df.selectExpr(
                "sum(contents) AS contents", "sum(pairs) AS pairs"
            )
            .first()
            .asDict()
        )
        return verify_tiles(items_df, block_assignments_df, tiles_df, similarity)

    monkeypatch.setattr(linking, "_verify_tiles", count_and_verify)
    return metrics


def test_banding_maximizes_rows_per_band_for_target_recall():
    banding = MinHashBanding.for_recall(0.8, 0.9999, 300)
    assert (
        banding == MinHashBanding(bands=40, rows=7)
        and MinHashBanding(300 // 8, 8).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashBanding.for_recall(0.1, 0.9999, 10)


def test_band_collision_rate_matches_theoretical_probability():
    ngrams = np.random.default_rng(0).integers(0, 2**63, (500, 100), np.uint64)
    counts = np.full(500, 90)
    minhashes = [
        MinHashBanding(40, 7).minima(subset.ravel(), counts)
        for subset in (ngrams[:, :90], ngrams[:, 10:])
    ]
    left_keys, right_keys = map(band_keys, minhashes)
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**7, abs=0.01) and (
        left_keys == right_keys
    ).any(axis=1).all()
    assert_signature_distance_within_bound(
        MinHashBanding(40, 7).signature(0.8),
        *(side.reshape(500, -1) for side in minhashes),
    )


def test_chained_and_dense_text_clusters_match_brute_force_with_small_blocks(
    spark, configure, monkeypatch
):
    configure({BROADCAST_LIMIT_SETTING: "-1", ROWS_PER_SALT_SETTING: "20"})
    monkeypatch.setattr(jaccard_join, "_BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(jaccard_join, "_COLUMNS_PER_PRODUCT", 30)
    rng = random.Random(1)
    chain_words = prose(rng, 500).split()
    base_words = prose(rng, 80).split()
    texts = [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        " ".join([*base_words[:i], prose(rng, 1), *base_words[i + 1 :]])
        for i in rng.choices(range(80), k=100)
    ]
    texts += [texts[40]] * 100 + [prose(rng, rng.randint(1, 50)) for _ in range(70)]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = jaccard_join.jaccard_join(documents(spark, texts_by_id.items()))
    assert {row.doc_id: row[1:] for row in clusters_df.collect()} == cluster_texts(
        texts_by_id
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_all_text_pairs_in_clique_are_linked(threshold):
    rng = random.Random(3)
    similarity = NgramJaccard(5, threshold)
    base_words = prose(rng, 400).split()
    texts = pa.array([edited(rng, base_words, rng.randint(1, 30)) for _ in range(300)])
    clique = texts.filter(similarity.in_clique(texts, similarity.centre(texts)))
    assert (
        1 < len(clique) < len(texts)
        and similarity.linked(clique, slice(None), slice(None)).all()
    )


def test_cliques_with_peripheral_members_and_duplicates_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_DOCUMENTS", 16)
    rng = random.Random(4)
    words = prose(rng, 220).split()
    texts = [
        edited(rng, base_words, rng.randint(1, 5))
        for base_words in (words[:200], words[14:214])
        for _ in range(150)
    ]
    texts_by_id = dict(enumerate(texts + rng.choices(texts, k=50)))
    clusters_df = jaccard_join.jaccard_join(documents(spark, texts_by_id.items()))
    assert {row.doc_id: row[1:] for row in clusters_df.collect()} == cluster_texts(
        texts_by_id
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(NgramJaccard, "linked", None)
    base_text = prose(random.Random(5), 300)
    near_duplicates_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{base_text} ', id) AS text"
    )
    summary_df = (
        jaccard_join.jaccard_join(near_duplicates_df)
        .groupBy("class_id", "n_links", "kept")
        .count()
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        (0, 2999, False, 2999),
        (0, 2999, True, 1),
    ]


def test_texts_sharing_only_a_template_are_not_compared(spark, verified):
    rng = random.Random(6)
    template = prose(rng, 200)
    texts = [f"{template} {prose(rng, 100)}" for _ in range(6000)]
    texts += [f"{text} {prose(rng, 70)}" for text in texts[:100]]
    duplicates_df = jaccard_join.jaccard_join(
        documents(spark, enumerate(texts))
    ).filter("NOT kept")
    assert sorted(duplicates_df.collect()) == [
        (6000 + doc_id, doc_id, 1, False) for doc_id in range(100)
    ]
    assert verified["contents"] < 300 and verified["pairs"] < 600


def test_handles_edge_case_texts(spark):
    long_text = prose(random.Random(2), 150_000)
    cases = [
        (1, None, 1, 0, True),
        (2, "", 2, 0, True),
        (3, "", 3, 0, True),
        (4, "Two words", 4, 1, True),
        (5, " two\nWORDS", 4, 1, False),
        (5, "two other words", 5, 0, True),
        (None, "Two words", None, 0, True),
        (6, long_text, 6, 1, True),
        (7, f"{long_text} more", 6, 1, False),
        (8, long_text[: len(long_text) // 2], 8, 0, True),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in [*cases, cases[3]]])
    )
    expected = sorted(((doc_id, *result) for doc_id, _, *result in cases), key=repr)
    assert (
        sorted(map(tuple, jaccard_join.jaccard_join(documents_df).collect()), key=repr)
        == expected
    )


def test_documents_table_clusters_match_brute_force(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    clusters_df = queries.near_duplicate_documents(spark, small_dir)
    assert {row.doc_id: row[1:] for row in clusters_df.collect()} == cluster_texts(
        texts
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(500, 8))
    lattice_points = nearest_e8_points(points)
    assert (
        len(E8_ROOTS) == 240
        and (lattice_points.sum(axis=1) % 2 == 0).all()
        and (lattice_points % 1 == lattice_points[:, :1] % 1).all()
    )
    assert ((points - lattice_points) @ E8_ROOTS.T).max() <= 1


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_pairs_at_threshold_collide_with_high_probability(dimensions):
    rng = np.random.default_rng(0)
    unit_vectors = rotate_to_cosine(rng, np.zeros((3000, dimensions)), 0)
    sides = unit_vectors, rotate_to_cosine(rng, unit_vectors, 0.93)
    assert_signature_distance_within_bound(
        embedding_dedup.hyperplane_signature(0.93),
        *map(embedding_dedup.hyperplane_bits, sides),
    )
    left_keys, right_keys = (LatticeHashing().keys(side, 0.93) for side in sides)
    assert (
        (left_keys == right_keys[:, :, :1]) | (right_keys == left_keys[:, :, :1])
    ).any(axis=(1, 2)).mean() > 0.995


def test_vector_clique_requires_half_threshold_angle_and_same_label_and_dimension():
    similarity = LabelledCosine(0.93)
    half_angle = math.acos(0.93) / 2
    vectors = [
        [math.cos(factor * half_angle), math.sin(factor * half_angle)]
        for factor in (0.999, -0.999, 1.001, -1.001)
    ]
    rows = [
        *(("a", vector) for vector in vectors),
        ("b", [1.0, 0.0]),
        ("a", [1.0, 0.0, 0.0]),
        ("a", [1.0]),
    ]
    contents = pa.array({"label": label, "vector": vector} for label, vector in rows)
    centre = similarity.centre(contents)
    assert similarity.in_clique(contents, centre).tolist() == [True] * 2 + [False] * 5
    assert not similarity.in_clique(contents[-1:], centre).any()
    adjacency = similarity.linked(contents, slice(None), slice(None))
    assert adjacency[0, 1] and not adjacency[2, 3]


def test_chained_and_dense_vector_clusters_match_brute_force_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 20)
    rng = np.random.default_rng(1)
    unit_vectors = list(rotate_to_cosine(rng, np.zeros((100, 64)), 0))
    for cosine in [0.95] * 20 + [0.929] + [0.931] * 5:
        unit_vectors.append(rotate_to_cosine(rng, unit_vectors[-1], cosine))
    unit_vectors += [
        rotate_to_cosine(rng, unit_vectors[0], 0.98) for _ in range(100)
    ] + [unit_vectors[1]] * 50
    unit_vectors += [
        rotate_to_cosine(rng, unit_vectors[2], cosine)
        for cosine in rng.uniform(0.95, 1, 150)
    ]
    labels = [
        int(vec_id > 200 and vec_id % 5 == 0) for vec_id in range(len(unit_vectors))
    ]
    rows = [
        (vec_id, (vector * (vec_id + 1)).tolist(), labels[vec_id])
        for vec_id, vector in enumerate(unit_vectors)
    ]
    cluster_rows = find_near_duplicate_vectors(embeddings(spark, rows)).collect()
    assert {
        row.vec_id: (row.component_id, row.n_links, row.kept) for row in cluster_rows
    } == brute_force_clusters(
        range(len(unit_vectors)),
        lambda left, right: labels[left] == labels[right]
        and unit_vectors[left] @ unit_vectors[right] >= 0.93,
    )


def test_vectors_sharing_only_a_common_direction_are_not_compared(
    spark, tmp_path, verified
):
    rng = np.random.default_rng(2)
    unit_vectors = rotate_to_cosine(
        rng, np.tile(np.eye(64)[0], (10_000, 1)), math.sqrt(0.5)
    )
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate(
            [*unit_vectors, *rotate_to_cosine(rng, unit_vectors[:100], 0.95)]
        )
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    duplicates_df = queries.near_duplicate_embeddings(spark, str(tmp_path)).filter(
        "NOT kept"
    )
    assert sorted(duplicates_df.collect()) == [
        (10_000 + vec_id, 1, vec_id, False) for vec_id in range(100)
    ]
    assert verified["contents"] < 300 and verified["pairs"] < 600


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singleton_rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singleton_rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 2),
        (7, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e298], 1),
        (3, [1e-300, 0.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*linked_rows, *singleton_rows, (None, [1.0, 0.0], 1)])
    )
    expected = [(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)] + [
        (row[0], 0, row[0], True) for row in [*singleton_rows, [None]]
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(embeddings_df).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_empty_embeddings_return_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
