"""Mixing sources: targets against sharing out step by step, draws against their moments, the mix itself."""

import random
from collections import Counter, defaultdict

import pytest

from vellum.llm.mixture import measured, mixed_texts, place_documents, source_targets, split_quotas
from vellum.llm.queries import mixed_documents


def shared_out(sizes, weights, share, repeats):
    """Share by weight; whoever is above the limit stops there, and the others share again."""
    full, rest = {}, share * sum(sizes.values())
    while True:
        open_weight = sum(weights[s] for s in sizes if s not in full)
        got = {s: rest * weights[s] / open_weight for s in sizes if s not in full}
        above = [s for s in got if got[s] > repeats * sizes[s]]
        if not above:
            return full | got
        for s in above:
            full[s] = repeats * sizes[s]
            rest -= full[s]


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_sharing_step_by_step(spark, seed):
    draw = random.Random(seed)
    sizes = {f"s{i}": draw.choice([0, 3, 50, 1000, 40_000]) + i for i in range(12)}
    weights = {s: draw.choice([5, 2, 1]) for s in sizes}
    rows = [(s, sizes[s], weights[s]) for s in sizes]
    found = source_targets(spark.createDataFrame(rows, "source string, source_size long, weight int")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(shared_out(sizes, weights, 1.5, 2))


def test_quotas_are_split_exactly_and_evenly(spark):
    quotas = {1: 4000, 2: 90, 3: 1, 4: 0, 5: 509}
    rows = split_quotas(spark.createDataFrame(list(quotas.items()), "source_no int, quota long"), 50).collect()
    by_source, by_shard = defaultdict(list), Counter()
    for r in rows:
        by_source[r["source_no"]].append(r["quota"])
        by_shard[r["shard"]] += r["quota"]
    assert {s: sum(q) for s, q in by_source.items()} == {s: q for s, q in quotas.items() if q}
    assert set(by_shard) == set(range(50)) and max(by_shard.values()) - min(by_shard.values()) <= 3
    # Blocks of a source in a shard vary as if 92 of 4600 were drawn.
    mean = 4000 / 50
    spread = sum((q - mean) ** 2 for q in by_source[1]) / 50
    assert 0.5 < spread / (92 * 4000 / 4600 * 600 / 4600) < 1.9


def made_up_documents():
    draw = random.Random(2)
    rows = [(i, "w " * draw.choice([1, 5, 40, 300]), draw.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(2000)]
    return [*rows, (None, "x y", "a"), (None, None, None), (5, "twice", "b"), (5, "twice", "b"), (6, "", "a"), (7, " ", "zz")]


def test_taken_words_meet_targets(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, source string").withColumnRenamed("doc_id", "id")
    sized = measured(docs, "id")
    weights = spark.createDataFrame([("a", 1), ("b", 9), ("c", 3), (None, 3), ("zz", 1)], "of string, weight int")
    sources = sized.groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "source_size")
    sources = sources.join(weights, sources["source"].eqNullSafe(weights["of"])).drop("of")
    placed = place_documents(sized, sources, shard_words=2_000)
    rows = placed.collect()
    assert len(rows) == len(made_up_documents())
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["size"] * len(r["shards"])
        target[r["source"]] = r["target"]
        assert len(r["shards"]) <= 2
    assert all(abs(taken[s] - target[s]) <= 150 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, place_documents(sized.repartition(7), sources, shard_words=2_000).collect()))

    mixed = mixed_texts(docs, placed, "id").collect()
    assert sum(len(r["text"].split()) for r in mixed) == sum(taken.values())
    by_shard = defaultdict(list)
    for r in mixed:
        by_shard[r["shard"]].append(r["source"])
    assert len(by_shard) > 50
    assert all(len(set(s)) > 1 for s in by_shard.values() if len(s) > 30)
    assert Counter(r["id"] for r in mixed)[5] == sum(len(r["shards"]) for r in rows if r["key"] == 5)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    assert mixed_documents(spark, str(tmp_path)).count() == 0
