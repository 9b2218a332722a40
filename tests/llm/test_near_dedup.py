"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from centrate.llm import jobs
from centrate.llm.components import EDGE_SCHEMA, connected_components
from centrate.llm.minhash import MinHash
from centrate.llm.near_dedup import find_near_duplicates
from centrate.llm.staging import staging
from centrate.operators.small_data import create_local_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    edited,
    prose,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples


def brute_force_near_dedup(
    texts: dict, shingle_size: int, min_similarity_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        n_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingles[doc_id] = {
            words[start : start + shingle_size] for start in range(n_shingles)
        }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            min_size
            and 100 * min_size >= min_similarity_pct * max_size
            and component_ids[a] != component_ids[b]
        ):
            n_shared = len(shingles[a] & shingles[b])
            if 100 * n_shared >= min_similarity_pct * (min_size + max_size - n_shared):
                min_id, max_id = sorted([component_ids[a], component_ids[b]])
                component_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in component_ids.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def build_near_duplicate_texts() -> dict:
    """Build test texts with shuffled ids.

    Includes exact duplicates, variants near the similarity threshold, a long chain of overlapping texts, and a pair
    exactly at the threshold.
    """
    page, words = prose(1, 200), prose(2, 700).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[page] * 20,
        page.encode().upper().decode().replace(" ", "\n"),
        *[edited(page, seed, 1) for seed in range(20)],
        *[edited(prose(3, 200), seed, 2 + seed % 3) for seed in range(40)],
        *[" ".join(words[start : start + 200]) for start in range(0, 480, 12)],
        *[prose(4, n_words) for n_words in (22, 19, 16)],
        prose(5, 20_000),
        edited(prose(5, 20_000), 0, 50),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-9))


@pytest.mark.parametrize(
    "tile_shingles", [1 << 20, 10_000], ids=["one tile", "many tiles"]
)
def test_clusters_match_brute_force(spark, tile_shingles):
    texts = build_near_duplicate_texts()
    docs = with_conflicting_columns(
        create_corpus(spark, texts.items()), "KEPT", "parent"
    )
    result = collect_by_doc_id(
        find_near_duplicates(docs, MinHash(3, 85), tile_shingles)
    )
    actual = [
        (doc_id, row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in sorted(result.items())
    ]
    assert actual == brute_force_near_dedup(texts, 3, 85)
    assert all(
        row[name] == "mine"
        for row in result.values()
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_treats_duplicate_ids_as_one_document_and_keeps_null_ids(spark):
    text_a, text_b = prose(1, 100), prose(2, 120)
    rows = [
        (None, text_a),
        (1, edited(text_a, 0, 1)),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (3, edited(text_b, 0, 1)),
    ]
    result_df = find_near_duplicates(create_corpus(spark, rows)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    expected = [
        (None, None, None, True),
        (1, 96, 1, True),
        *[(2, 116, 1, False)] * 3,
        (3, 116, 1, False),
    ]
    assert collect_tuples(result_df.orderBy("doc_id")) == expected


def test_handles_empty_corpus(spark):
    assert find_near_duplicates(create_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("n_shared", [0, 200, 270])
def test_jaccard_estimates_are_unbiased_despite_low_bit_collisions(bits, n_shared):
    minhash = MinHash(bits=bits)
    estimates = []
    for shingles in np.random.default_rng(0).integers(
        0, 2**64, (40, 600 - n_shared), np.uint64
    ):
        signatures = minhash.signatures(
            np.stack([minhash.minima(shingles[:300]), minhash.minima(shingles[-300:])])
        )
        estimates += list(minhash.estimates(signatures[0], signatures[1:]))
    assert signatures[0].nbytes == 256 * bits // 8
    assert np.mean(estimates) == pytest.approx(n_shared / (600 - n_shared), abs=0.03)


def test_connected_components_converges_quickly_on_long_chains(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        (k + 1, k) for k in range(200, 400)
    ]
    stage_calls = []
    with staging(spark, "test") as stage:
        components_df = connected_components(
            create_local_dataframe(spark, edges, EDGE_SCHEMA),
            lambda df: stage_calls.append(1) or stage(df),
        )
        assert dict(collect_tuples(components_df)) == dict.fromkeys(
            range(1, 100), 0
        ) | dict.fromkeys(range(201, 401), 200)
    assert len(stage_calls) <= 14


def test_near_duplicate_report_matches_brute_force(spark, medium_dir):
    expected = brute_force_near_dedup(read_texts_by_id(medium_dir), 3, 85)
    assert (
        sorted(collect_tuples(jobs.near_duplicate_report(spark, medium_dir)))
        == expected
    )
