"""Similarity joins of texts and vectors against comparing every pair."""

import random

import numpy as np
import pytest

from vellum.llm.components import connected_components
from vellum.llm.cover_tree import in_cells, near_vectors, search
from vellum.llm.jaccard import LEAF, Threshold, jaccard_components, links, new_words, shingles


def groups_of(n, linked):
    """The smallest member of each member's group."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def variants(seed, texts, copies, words, edits):
    """Made-up texts with copies in which some words are replaced."""
    draw = random.Random(seed)
    out = []
    for _ in range(texts):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randint(1, words))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(draw.randint(0, edits)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10 ** 6)}"
            out.append(" ".join(copy))
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("width, similarity", [(3, (90, 100)), (5, (80, 100)), (2, (100, 100))])
def test_similar_texts_equal_all_pairs(spark, width, similarity):
    texts = [*variants(width, 40, 6, 120, 6), None, "", " \n", "One", "one", "one two", "ONE\ttwo", "ä b c d e f", "Ä b c d e f"]
    sets = [frozenset(shingles(t, width, new_words()).tolist()) for t in texts]
    least = Threshold(*similarity)
    linked = [(a, b) for b in range(len(sets)) for a in range(b)
              if sets[a] and sets[b] and least.linked(len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             jaccard_components(docs, width=width, similarity=similarity).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, groups_of(len(texts), linked)))}


def test_similarities_below_four_fifths_are_refused():
    with pytest.raises(ValueError, match="0.8"):
        Threshold(79, 100)


def test_a_group_of_copies_larger_than_a_leaf(spark):
    texts = variants(1, 1, LEAF + 150, 60, 0)[:1] * 3
    base = [f"w{i}" for i in range(60)]
    draw = random.Random(7)
    for i in range(LEAF + 150):
        copy = list(base)
        for _ in range(draw.choice([1, 1, 2, 4])):
            copy[draw.randrange(60)] = f"x{i}-{draw.randrange(99)}"
        texts.append(" ".join(copy))
    sets = [shingles(t, 3, new_words()) for t in texts]
    least = Threshold(90, 100)
    linked = [(a, b) for b in range(len(sets)) for a in range(b)
              if least.linked(len(np.intersect1d(sets[a], sets[b])), len(sets[a]), len(sets[b]))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_components(docs, width=3, similarity=(90, 100)).collect()}
    assert [found[i] for i in range(len(texts))] == groups_of(len(texts), linked)


def test_shingles_are_three_words_in_lower_case():
    words = new_words()
    assert len(shingles("a b c d a b c", 3, words)) == 4
    assert (shingles("A B\x0bC", 3, words) == shingles("a b\nc", 3, words)).all()
    assert len(shingles("a b", 3, words)) == 1 and not len(shingles(None, 3, words))
    assert not set(shingles("a\xa0b c", 2, words)) & set(shingles("a b c", 2, words))


def test_the_tree_finds_links_beyond_its_leaves():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 2 ** 64, 200, np.uint64)) for _ in range(60)]
    sets.append(np.unique(np.append(sets[3][5:], np.uint64(7))))
    assert links(sets, list(range(61)), Threshold(9, 10)) in ([(3, 60)], [(60, 3)])


def test_rows_without_id_or_with_one_id_twice(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "e f g h"), (None, "a b c d"), (5, "e f g h"), (None, "zz")],
                                 "doc_id long, text string").selectExpr("*", "'x' AS key", "1 AS n_shingles")
    found = sorted(tuple(r)[::3] for r in jaccard_components(docs, width=3).collect() if r["doc_id"])
    assert found == [(1, 1), (1, 1), (5, 1)]
    assert jaccard_components(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(300)] + [(None, 3), (5, 5)]
    random.Random(1).shuffle(chain)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(300)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def made_vectors(seed=3):
    draw = np.random.default_rng(seed)
    near = [draw.normal(size=16) for _ in range(30)]
    near += [near[i % 5] * draw.uniform(0.5, 2) + draw.normal(size=16) * draw.choice([0, 0.05, 0.2]) for i in range(300)]
    return np.array(near)


def test_tree_search_equals_all_pairs():
    vectors = made_vectors()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    counts, first = search(vectors, np.zeros(len(vectors), bool), 0.98)
    assert (counts == near.sum(1)).all()
    assert groups_of(len(near), zip(*np.nonzero(near))) == first
    second = np.arange(len(vectors)) % 3 == 0
    counts, _ = search(vectors, second, 0.98)
    assert (counts == (near & (second[:, None] != second)).sum(1)).all()


@pytest.mark.parametrize("block", [4096, 40])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("vellum.llm.cover_tree.BLOCK", block)
    vectors = made_vectors()
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, [float("nan")] * 16, 0),
           (905, rows[0][1], None), (906, rows[0][1][:9], 0), (None, rows[1][1], 7), rows[4]]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.arange(len(vectors)) % 2
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    first = groups_of(len(near), zip(*np.nonzero(near)))
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    expected = [(i, int(near[i].sum()), first[i], first[i] == i) for i in [*range(len(near)), 4]]
    expected += [(i, 0, i, True) for i in range(900, 907)] + [(None, 0, None, True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_clustered_vectors_visit_few_cells(spark, monkeypatch):
    monkeypatch.setattr("vellum.llm.cover_tree.BLOCK", 50)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(40, 16))
    vectors = centres[draw.integers(0, 40, 4_000)] + draw.normal(size=(4_000, 16)) * 0.05
    rows = spark.createDataFrame([(1, 16, i, v.tolist()) for i, v in enumerate(vectors)], "label int, length int, row long, vector array<double>")
    dealt = in_cells(rows, 0.98).groupBy("visitor").count().collect()
    found = {r["visitor"]: r["count"] for r in dealt}
    assert found[False] == 4_000 and found.get(True, 0) < 4_000
    assert in_cells(rows, 0.98).select("cell").distinct().count() >= 40


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label string")).count() == 0
