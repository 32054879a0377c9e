"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter

import pytest

from vellum.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = {w: n for w, n in Counter(r.translate(lower) for r in runs).items() if len(w) >= 5 and n >= 3}
    forms, out = {}, []
    for w, n in counts.items():
        others = [v for v in counts if near(v, w)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * n:
            forms[w] = best
        out.append([w, n, len(others)])
    for row in out:
        root = row[0]
        while root in forms:
            root = forms[root]
        form = forms.get(row[0])
        row[:] = row[0], form, root, row[1], row[2], counts.get(form)
    return sorted(map(tuple, out))


def made_up_texts(seed, letters, longest):
    draw = random.Random(seed)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(4, longest))) for _ in range(300)]
    texts = [" ".join(draw.choice(words[:draw.randint(1, 300)]) for _ in range(60)) for _ in range(120)]
    return [*texts, None, "", "Ähnlich ähnlich ähnlich Ähnlich, ähnlicH Ähnlich×", "x" * 30_000 + " " + "x" * 30_001] * 3


@pytest.mark.parametrize("crowd, letters", [(2_000, "abÉ"), (3, "ab"), (3, "abcdéZ")])
def test_groups_equal_all_pairs(spark, monkeypatch, crowd, letters):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    texts = made_up_texts(len(letters), letters, 9)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert sorted(map(tuple, spelling.group_spellings(docs).collect())) == expected(texts)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbc"]
    texts = [" ".join([w] * (3 * 2 ** i)) for i, w in enumerate(chain)]
    found = spelling.group_spellings(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["word"]: r["root"] for r in found} == dict.fromkeys(chain, "bbbbc")


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b c 1 2 3",)], "text string")
    assert spelling.group_spellings(docs).count() == 0
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_an_acceptor_shares_equal_endings():
    words = sorted(["", "taps", "tops", "tap", "top"])
    acceptor = spelling.Acceptor(words)
    assert sorted(acceptor.shared(0, 0)) == words
    assert len({s for arcs in acceptor.arcs for s in arcs.values()}) == 4
