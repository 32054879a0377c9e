"""Usage reports against plain Python over the landed log."""

import os

import pytest
from rowsets import rows, sorted_tuples

from vellum.operators import usage as operators


def test_pairs_are_of_numbers_in_the_order_of_uris(spark, monkeypatch):
    pairs, count = [], operators.fetched_together
    monkeypatch.setattr(operators, "fetched_together", lambda sets: (pairs.append(count(sets)), pairs[0])[1])
    monkeypatch.setattr(operators, "SETS", 1)
    made_up = [(run, f"http://h/{name}/v1") for run, names in enumerate(["ab", "ba", "abc", "c", "dé"]) for name in names]
    found = operators.related_artifacts(spark.createDataFrame([*made_up, (0, None), (1, "http://h/a/v2")], "run_id long, version_uri string"))
    a, b, c, d, e = (f"http://h/{name}" for name in "abcdé")
    assert rows(found) == sorted_tuples([(a, 1, b, 3, 1.0), (a, 2, c, 1, 0.25), (b, 1, a, 3, 1.0), (b, 2, c, 1, 0.25),
                                         (c, 1, a, 1, 0.25), (c, 2, b, 1, 0.25), (d, 1, e, 1, 1.0), (e, 1, d, 1, 1.0)])
    assert dict(pairs[0].dtypes) == {"a": "int", "b": "int", "together": "bigint"}
