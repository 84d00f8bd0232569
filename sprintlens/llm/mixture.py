"""Mix sources to target weights by fitting a subset sum to each source's budget.

Documents are counted by source and exact length.  A source's target is met by
whole passes over it and, for what remains, by a number of documents of each
length: first the same share of every length, and a bounded-knapsack dynamic
programme closes the gap.  Where a source has very many lengths, single documents
in seeded order first narrow the gap to a few of its longest documents.  Only the
length histogram is planned on; documents are then taken in seeded hash order
up to a cutoff for their source and length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.common import SPACED_WORD, scan, ship_package, written

WEIGHTS = (3, 1, 2)
#: The mix holds this share of all words; no source is repeated more often than this.
BUDGET_SHARE = 1.5
MAX_PASSES = 2
SEED = 42
#: Steps times words up to which the dynamic programme closes the whole gap; this bounds its time.
WHOLE_GAP = 1 << 29
#: A larger gap is narrowed to this many of the source's longest documents.
GAP_DOCUMENTS = 4
#: Hash ranges that the documents of one source and length are ranked in.
_RANGES = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def knapsack(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many items of each length come closest to ``budget`` without passing it."""
    reach, steps = 1, []
    full, n_bytes = (1 << (budget + 1)) - 1, budget // 8 + 1
    first = np.zeros(budget + 1, np.int32)  # the step that reaches each sum first
    for at, (length, left) in enumerate(zip(lengths, counts)):
        left = min(left, budget // length) if 0 < length <= budget else 0
        part = 1
        while left > 0 and not reach >> budget & 1:
            part = min(part, left)
            moved = reach << part * length & full
            new = moved & ~reach
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(n_bytes, "little"), np.uint8), bitorder="little")
                first[np.flatnonzero(bits)] = len(steps)
                steps.append((at, part))
                reach |= new
            left -= part
            part *= 2
    taken, at_sum = [0] * len(lengths), reach.bit_length() - 1
    while at_sum:
        at, part = steps[first[at_sum]]
        taken[at] += part
        at_sum -= part * lengths[at]
    return taken


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int = SEED) -> list[int]:
    """How many documents of each length to take so that their words come to ``budget``."""
    size, n = np.array(lengths, np.int64), np.array(counts, np.int64)
    total = int((size * n).sum())
    if budget >= total:
        return n.tolist()
    taken = n * budget // total if total * int(n.max(initial=0)) < 2**62 else (n * (budget / total)).astype(np.int64)
    rest = budget - int((size * taken).sum())
    order = np.random.default_rng(seed).permutation(len(size))
    steps = int(np.ceil(np.log2(n - taken + 1)).sum())
    if steps * rest > WHOLE_GAP:
        gap = GAP_DOCUMENTS * int(size.max())
        while rest > gap:
            for i in order:
                if taken[i] < n[i] and size[i] > 0 and rest > gap:
                    taken[i] += 1
                    rest -= int(size[i])
        # Long documents first: few of them span the gap.
        order = order[np.argsort(-size[order], kind="stable")]
    more = knapsack(size[order].tolist(), (n - taken)[order].tolist(), rest)
    taken[order] += np.array(more, np.int64)
    return taken.tolist()


def source_targets(totals: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = BUDGET_SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """``totals`` (``source``, ``source_size``) with the words each source should give.

    Sources take the weights in turn, in code-point order with null last.  What
    a source's limit cuts off is shared out again by weight, which comes to one
    common rate per weight for all sources below their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    limit, weight = F.col("source_size") * max_passes, F.col("weight")
    filling = Window.orderBy(limit / weight, F.col("source").asc_nulls_last())
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(fuller), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0)))
    rated = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("rate", rate)
    below = F.when(F.col("rate") * weight <= limit, F.struct(limit / weight, F.col("rate").alias("rate")))
    common = F.min(below).over(everything)["rate"]
    return rated.select("source", "source_size", F.least(limit.cast("double"), F.coalesce(common * weight, limit)).alias("target"))


def mixing_plan(sizes: DataFrame, seed: int = SEED) -> DataFrame:
    """For each source and length: whole ``passes`` and the hash ``cutoff`` of one pass more.

    ``sizes`` has a row for each document with ``source``, ``size`` and ``pick``, its seeded hash.
    """
    part = F.shiftrightunsigned("pick", 64 - (_RANGES - 1).bit_length())
    counts = written(sizes.groupBy("source", "size", part.alias("part")).agg(F.count("*").alias("n")), "length-counts")
    by_length = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        passes = int(target // total) if total else 0
        rows["passes"] = passes
        rows["more"] = fit_budget(rows["size"].tolist(), rows["n"].tolist(), round(target - passes * total), seed)
        return rows[["source", "size", "source_size", "target", "passes", "more"]]

    same_source = by_length["source"].eqNullSafe(targets["source"])
    plans = by_length.join(targets, same_source).drop(targets["source"]).groupBy("source").applyInPandas(
        plan, "source string, size long, source_size long, target double, passes int, more long")
    plans = written(plans, "mixing-plan")

    group, last = ["source", "size", "part"], "more > before and more <= before + n"
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    ranges = _match(counts.withColumn("before", before), plans, ["source", "size"]).where(last)
    inside = _match(sizes.withColumn("part", part), ranges.select(*group, "before", "more"), group)
    in_order = Window.partitionBy(*group).orderBy("pick")
    inside = inside.select("source", "size", "more", F.struct("part", "pick").alias("cutoff"),
                           (F.row_number().over(in_order) + F.col("before")).alias("rank"),
                           # Rows equal in id and text share a hash; only some of them may be wanted.
                           (F.rank().over(in_order) + F.col("before")).alias("first"),
                           F.count("*").over(in_order.rangeBetween(0, 0)).alias("equal"))
    cutoffs = inside.where("rank = more").select("source", "size", "cutoff", (F.col("more") - F.col("first") + 1).alias("wanted"), "equal")
    return _match(plans, cutoffs, ["source", "size"], "left")


def _match(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, a null key matching a null key, keeping the left side's keys."""
    right = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, on, how).drop(*[f"_{k}" for k in keys])


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with its ``size``, its source's figures and ``copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A null source is a source
    of its own, and a null or empty text has no words.  Rows that are equal in id
    and text are taken one by one.  Reruns with one seed agree.
    """
    ship_package(docs.sparkSession)
    pick = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    keyed = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), pick.alias("pick"))
    plan = written(mixing_plan(written(keyed.select("source", "size", "pick"), "sizes"), seed), "cutoffs")
    part = F.shiftrightunsigned("pick", 64 - (_RANGES - 1).bit_length())
    place = F.struct(part.alias("part"), F.col("pick"))
    rows = _match(keyed, plan, ["source", "size"])
    taken = F.coalesce(place <= F.col("cutoff"), F.lit(False))
    if plan.where("wanted < equal").isEmpty():
        return rows.select("doc", "size", "source_size", "target", (F.col("passes") + taken.cast("int")).alias("copies"))
    split = F.coalesce((place == F.col("cutoff")) & (F.col("wanted") < F.col("equal")), F.lit(False))
    number = F.row_number().over(Window.partitionBy("source", "size", "pick").orderBy("pick"))
    some = rows.where(split).withColumn("taken", number <= F.col("wanted"))
    return rows.where(~split).withColumn("taken", taken).unionByName(some).select(
        "doc", "size", "source_size", "target", (F.col("passes") + F.col("taken").cast("int")).alias("copies"))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = scan(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows of the mix with the columns of ``docs``; a document taken twice is there twice."""
    mixed = mix_sources(docs, seed).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
