"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from skyframe.llm import jaccard
from skyframe.llm.components import lowest_connected
from skyframe.llm.count_tree import GROUPS, CountTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    generate_prose,
    words_of,
)


def shingles_of(text):
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts):
    shingle_sets = list(map(shingles_of, texts))
    pairs = itertools.combinations(range(len(shingle_sets)), 2)
    return {
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    }


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    base_text = generate_prose(1, 120)
    footer = generate_prose(2, 40)
    chain_words = generate_prose(3, 200).split()
    texts = EDGE_CASE_TEXTS * 2 + [
        "One",
        "É",
        "é",
        "a b c d",
        "A B C D",
        "a b c d e",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [
        replace_random_words(base_text, seed, rng.randint(0, 6)) for seed in range(200)
    ]
    texts += [
        f"{generate_prose(seed, rng.randint(1, 14))} {footer}"
        for seed in range(100, 160)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    rng.shuffle(texts)
    return texts, brute_force_similar_pairs(texts)


@pytest.mark.parametrize(("count_links", "tile_classes"), [(True, 40), (False, 5)])
def test_components_and_link_counts_match_brute_force(
    documents, corpus, monkeypatch, count_links, tile_classes
):
    monkeypatch.setattr(jaccard, "_TILE_CLASSES", tile_classes)
    texts, edges = corpus
    component_ids = list(range(len(texts)))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    result = collect_sorted_by_id(
        jaccard.link_similar(documents(texts).repartition(5), count_links=count_links)
    )
    assert [row["n_shingles"] for row in result] == [
        len(shingles_of(text)) for text in texts
    ]
    assert [row["component_id"] for row in result] == component_ids
    if count_links:
        assert [row["n_links"] for row in result] == np.bincount(
            np.ravel(list(edges)), minlength=len(texts)
        ).tolist()


def test_work_scales_linearly_with_near_duplicate_count(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_CLASSES", 16)
    original_cells = jaccard._cells
    base_text = generate_prose(1, 200)
    row_counts = []

    def spy_on_cells(*args):
        row_counts[-1] += sum(
            row["count"] for row in original_cells(*args).count().collect()
        )
        return original_cells(*args)

    monkeypatch.setattr(jaccard, "_cells", spy_on_cells)
    for n_docs in (400, 800):
        row_counts.append(0)
        assert (
            jaccard.drop_near_duplicates(
                documents(
                    replace_random_words(base_text, seed, 2) for seed in range(n_docs)
                )
            ).count()
            == 1
        )
    assert row_counts[1] < 2.5 * row_counts[0]


def test_class_pairs_expand_to_all_similar_document_pairs(documents, corpus):
    texts, edges = corpus
    members_df, pairs = jaccard.similar_pairs(documents(texts))
    ids_by_class = {}
    for row in collect_sorted_by_id(members_df):
        ids_by_class.setdefault(row["class_id"], []).append(row["doc_id"])
    pairs = pairs.collect()
    similarity_by_pair = {
        tuple(sorted((a, b))): p.similarity
        for p in pairs
        for a in ids_by_class[p.left]
        for b in ids_by_class[p.right]
        if a != b
    }
    assert set(similarity_by_pair) == edges and len(
        {frozenset(pair[:2]) for pair in pairs}
    ) == len(pairs)
    for (a, b), similarity in similarity_by_pair.items():
        left = shingles_of(texts[a])
        right = shingles_of(texts[b])
        assert similarity == pytest.approx(len(left & right) / len(left | right))


def test_drop_near_duplicates_keeps_one_row_per_component(documents):
    long_text = generate_prose(1, 100_000)
    boundary_text = generate_prose(2, 8)
    duplicate_text = generate_prose(3, 30)
    rows = [
        (7, long_text),
        (3, replace_random_words(long_text, 1, 500)),
        (4, boundary_text),
        (5, boundary_text[:-6]),
        (6, f"{boundary_text} x y"),
    ]
    rows += [
        (8, duplicate_text),
        (8, duplicate_text),
        (None, duplicate_text),
        (8, "another text"),
        (9, None),
        (10, None),
        (None, "no id"),
    ]
    deduplicated = collect_sorted_by_id(
        jaccard.drop_near_duplicates(documents(rows).repartition(4))
    )
    assert [row["doc_id"] for row in deduplicated] == [3, 4, 6, 8, 8, 9, 10, None]


def test_count_tree_search_matches_brute_force_overlap_bound():
    rng = np.random.default_rng(1)
    points = (
        rng.integers(0, 5, (30, GROUPS)).repeat(10, axis=0)
        + (rng.random((300, GROUPS)) < 0.3) * 2
    )
    sizes = points.sum(axis=1)
    overlap_bound = np.minimum(points[:, None], points).sum(axis=2)
    expected = set(zip(*np.nonzero(7 * overlap_bound >= 3 * (sizes[:, None] + sizes))))
    assert (
        set(zip(*CountTree(points, sizes).search(points, sizes, Fraction(3, 4))))
        == expected
    )
    assert 300 < len(expected) < 3000


def test_long_chain_forms_single_connected_component(table):
    nodes = random.Random(1).sample(range(100), 40)
    edges = [
        {"a": a, "b": b} for a, b in [*zip(nodes, nodes[1:]), (200, 201), (300, 300)]
    ]
    roots = dict(lowest_connected(table("a bigint, b bigint", *edges)).collect())
    assert roots == {node: min(nodes) for node in nodes if node != min(nodes)} | {
        201: 200
    }
