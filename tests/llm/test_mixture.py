"""Source mixing: targets, subset sums, and what the mix takes."""

import itertools
import random

import pytest

from sprintlens.llm.mixture import fit_budget, knapsack, mix_sources, mixed_documents, source_targets


@pytest.mark.parametrize("seed", range(6))
def test_knapsack_equals_brute_force(seed):
    rng = random.Random(seed)
    lengths, counts = rng.sample(range(1, 15), 4), [rng.randint(0, 3) for _ in range(4)]
    sums = {sum(l * n for l, n in zip(lengths, pick)) for pick in itertools.product(*[range(c + 1) for c in counts])}
    for budget in range(0, 60, 3):
        taken = knapsack(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert sum(l * t for l, t in zip(lengths, taken)) == max(s for s in sums if s <= budget)


def test_budget_is_met_exactly_where_single_words_are_left():
    rng = random.Random(1)
    lengths = list(range(0, 3000, 7)) + [1]
    counts = [rng.randint(1, 40) for _ in lengths[:-1]] + [10]
    for budget in (0, 5, 12_345, 1_000_003):
        taken = fit_budget(lengths, counts, budget)
        assert sum(l * t for l, t in zip(lengths, taken)) == budget and all(0 <= t <= c for t, c in zip(taken, counts))


def test_few_long_documents_meet_the_budget():
    for seed in range(6):
        assert fit_budget([4999, 5001, 5010], [1, 1, 1], 10_000, seed) == [1, 1, 0]
    rng = random.Random(2)
    for longest, n in ((20_000, 12), (1_000_000, 14)):
        lengths = sorted(rng.sample(range(longest // 2, longest), n))
        budget = sum(lengths) // 2
        sums = {0}
        for length in lengths:
            sums |= {s + length for s in sums}
        taken = fit_budget(lengths, [1] * n, budget)
        assert sum(l * t for l, t in zip(lengths, taken)) == max(s for s in sums if s <= budget)


def test_targets_share_out_what_limits_cut_off(spark):
    totals = {"a": 100, "b": 1000, "c": 50, "d": 0, None: 400}
    sources = sorted(totals, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    open_, target, left = set(sources), {}, 1.5 * sum(totals.values())
    while True:  # the rule step by step: share by weight, cut at the limit, share the excess again
        rate = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if rate * weights[s] > 2 * totals[s]}
        if not over:
            target |= {s: rate * weights[s] for s in open_}
            break
        target |= {s: 2.0 * totals[s] for s in over}
        left -= sum(2 * totals[s] for s in over)
        open_ -= over
    found = source_targets(spark.createDataFrame(list(totals.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(target)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "c", None]), i) for i in range(900)]
    rows += [(1000 + i, "same text", "a", i) for i in range(500)] + [(2000, None, "a", 0), (None, "x y", "b", 0), (5, "x", None, 1), (5, "x", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()
    assert len(mixed) == len(rows) and all(0 <= r["copies"] <= 2 for r in mixed)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 3
    again = mix_sources(docs.repartition(7)).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixed_documents(docs).count() == sum(r["copies"] for r in mixed)
    assert mixed_documents(docs).columns == docs.columns


def test_equal_rows_are_taken_one_by_one(spark):
    rows = [(7, "w " * 8, "a")] * 100 + [(i, "w " * 20, "b") for i in range(100, 140)] + [(i, "w " * 30, "c") for i in range(200, 240)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("doc.source", "target").agg({"copies": "sum", "size": "max"}).collect():
        assert abs(r["sum(copies)"] * r["max(size)"] - r["target"]) <= r["max(size)"]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
