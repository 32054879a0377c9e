"""Periodic runs against trying every period of every stretch."""

import hashlib
import random

import numpy as np
import pytest

from vellum.llm.repeats import branching_tandems, describe_runs, find_runs, numbered_words, periodic_runs, suffix_array


def all_runs(words, least, times):
    """Maximal stretches of each period; those with a smaller period are the same stretch."""
    found = {}
    n = len(words)
    for period in range(1, n):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(least, times * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(seed):
    """Pieces repeated within pieces, with faults."""
    draw = random.Random(seed)
    words = []
    while len(words) < 150:
        piece = [draw.choice("abc") for _ in range(draw.randint(1, 9))]
        piece = piece * draw.randint(1, 9)
        if draw.random() < 0.3:
            piece[draw.randrange(len(piece))] = "x"
        words += piece * draw.choice([1, 1, 3])
    return words


@pytest.mark.parametrize("least, times", [(24, 3), (6, 2), (9, 3), (2, 2)])
def test_runs_equal_trying_every_period(least, times):
    for seed in range(60):
        words = made_up_words(seed)
        _, numbers = numbered_words(" ".join(words))
        assert periodic_runs(numbers, least, times) == all_runs(words, least, times), seed


def test_suffix_array_and_tandems():
    words = np.array([ord(c) for c in "mississippi"])
    order, place, lcp = suffix_array(words)
    assert order.tolist() == [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]
    assert lcp.tolist() == [0, 1, 1, 4, 0, 0, 1, 0, 2, 1, 3]
    assert (place[order] == np.arange(11)).all()
    # ss, ss, pp and the last rotation of "ississ".
    assert branching_tandems(words).tolist() == [[4, 1], [7, 1], [8, 3], [10, 1]]


def test_runs_and_collapsed_texts(spark):
    texts = [None, "", " \n", "a b c", "intro " + "to be or not " * 8 + "end", "x " * 24, "x " * 23, "long\x0btext " * 200_000]
    docs = spark.createDataFrame([(i, t, "r", 5) for i, t in enumerate(texts)] + [(4, texts[4], "r", 5)],
                                 "doc_id long, text string, runs string, start int")
    found = find_runs(docs)
    assert found.columns == ["doc_id", "start", "runs", "collapsed"]
    rows = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()}
    assert rows == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a b c"), 4: ([(1, 32, 4)], "intro to be or not end"),
                    5: ([(0, 24, 1)], "x"), 6: ([], " ".join("x" * 23)), 7: ([(0, 400_000, 2)], "long text")}
    assert found.count() == 9 and find_runs(docs.limit(0)).count() == 0


def test_figures_name_the_run_with_most_periods(spark):
    texts = ["a b c " * 8 + "- " + "d e " * 12 + "- " + "f g " * 12, "none"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    found = describe_runs(find_runs(docs)).orderBy("doc_id").collect()
    assert tuple(found[0]) == (0, 3, 25, 24, 2, 12_000, digest("0,24,3\n25,24,2\n50,24,2\n"), digest("a b c - d e - f g"))
    assert tuple(found[1]) == (1, 0, None, None, None, None, digest(""), digest("none"))
