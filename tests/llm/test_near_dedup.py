"""Tests for near-duplicate clustering against all-pairs Jaccard similarity, plus MinHash and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskspark.llm import queries
from riskspark.llm.components import connected_components
from riskspark.llm.minhash import SimilarityConfig, screen_candidate_pairs, sketch
from riskspark.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from riskspark.workspace import create_local_dataframe
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    to_multiset,
    split_words,
)


def shingles(text, n_words):
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, 1))
        if words
    }


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows, n_words):
    shingle_sets = [(doc_id, shingles(text, n_words)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    component_ids = reference_connected_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if 100 * (n_common := len(left & right))
        >= 80 * (len(left) + len(right) - n_common)
    )
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]


def compute_sketches(texts, likeness):
    return sketch(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}), likeness
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert to_multiset(
        queries.near_dedup(spark, medium_dir).collect()
    ) == run_reference_sql(queries.NEAR_DEDUP_SQL, medium_dir)


def test_edge_case_rows_match_reference(spark):
    docs = documents(spark, make_edge_case_rows())
    expected = reference_near_dedup(make_edge_case_rows(), 5)
    assert to_multiset(find_near_duplicates(docs).collect()) == to_multiset(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_rows = [
        row for row, (*_, is_kept) in zip(make_edge_case_rows(), expected) if is_kept
    ]
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        expected_rows
    )


def test_chains_borderline_clusters_and_shared_passages_match_reference(spark):
    base = generate_text("base", 100)
    passage = generate_text("passage", 70)
    chain_words = generate_text("ribbon", 400).split()
    texts = [replace_random_words(base, seed, seed % 4 + 2) for seed in range(120)]
    texts += [f"{passage} {generate_text(seed // 2, 22)} {seed}" for seed in range(40)]
    texts += [f"{generate_text(-seed, 10 + seed % 20)} {passage}" for seed in range(80)]
    # Adjacent texts in this chain share 80 of 100 shingles; the last text is just below the threshold.
    texts += [
        " ".join(chain_words[start : start + 93]) for start in (*range(0, 250, 10), 251)
    ]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=4), tile_rows=6
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_near_dedup(rows, 4)
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_common", [100, 500, 800])
def test_minhash_signatures_estimate_jaccard_similarity(n_common):
    words = [f"w{i}" for i in range(1000)]
    n_exclusive = (1000 - n_common) // 2
    texts = [" ".join(words[:-n_exclusive]), " ".join(words[n_exclusive:])]
    left, right = compute_sketches(
        texts, SimilarityConfig(shingle_words=1, n_bands=2000, band_rows=1)
    )["bands"].to_pylist()
    assert np.mean(np.equal(left, right)) == pytest.approx(n_common / 1000, abs=0.04)


@pytest.mark.parametrize("n_words", [60, 600, 20_000])
def test_screening_keeps_near_duplicates_and_rejects_unrelated_text(n_words):
    config = SimilarityConfig()
    base = generate_text(n_words, n_words)
    texts = [
        base,
        *(
            replace_random_words(base, step, n_words * step // 200)
            for step in range(1, 10)
        ),
        generate_text("other", n_words),
    ]
    passed = screen_candidate_pairs(
        compute_sketches(texts, config),
        np.zeros(len(texts), int),
        np.arange(len(texts)),
        config,
    )
    is_similar = [config.holds(shingles(base, 5), shingles(text, 5)) for text in texts]
    assert sum(is_similar) > 3 and passed[is_similar].all() and not passed[-1]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((499, leaf) for leaf in range(300, 400)),
        (7, 7),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "one long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in reference_connected_components(edges).items()
        if component_id < node
    )
