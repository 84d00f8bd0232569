"""Character models against Kneser-Ney worked out with dictionaries, held-out accuracy, and odd rows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from sprintlens.llm.language import ORDER, fit, fit_models, identify, language_report


def plain_model(texts: list[str]):
    """Interpolated Kneser-Ney probabilities of one language, by recursion over strings."""
    spelt = [" " * (ORDER - 1) + t + " " for t in texts]
    counts = {ORDER: Counter(t[i:i + ORDER] for t in spelt for i in range(len(t) - ORDER + 1))}
    for n in range(ORDER - 1, 0, -1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])
    discount, context = {}, {n: defaultdict(Counter) for n in counts}
    for n, found in counts.items():
        once, twice = (sum(c == k for c in found.values()) for k in (1, 2))
        discount[n] = once / (once + 2 * twice) if once and twice else 0.75
        for run, c in found.items():
            context[n][run[:-1]][run[-1]] = c

    def p(run: str) -> float:
        if not run:
            return 1 / (len(counts[1]) + 1)
        after = context[len(run)].get(run[:-1])
        if not after:
            return p(run[1:])
        rest = discount[len(run)] * len(after) / after.total()
        return max(after[run[-1]] - discount[len(run)], 0) / after.total() + rest * p(run[1:])

    return lambda text: -sum(math.log2(p(s[i:i + ORDER])) for s in [" " * (ORDER - 1) + text + " "]
                             for i in range(len(s) - ORDER + 1)) / (len(text) + 1)


def sentences(pool: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices(pool, k=rng.randint(1, 5))) for _ in range(40)]
    return [" ".join(rng.choices(words, k=rng.randint(3, 20))) for _ in range(n)]


def test_same_as_the_plain_formula(spark):
    texts = sentences("abcdeé", 40, 1)
    models = fit_models(spark.createDataFrame([("xx", t) for t in texts], "lang string, text string"))
    plain = plain_model(texts)
    for text in texts[:5] + ["abba", "zzz a", "dada é"]:
        assert models.cross_entropies(text)[0] == pytest.approx(plain(text), abs=1e-4)


def test_odd_rows_and_languages(spark):
    rows = [(i, t, lang, 1) for lang, pool in (("aa", "abcde"), ("bb", "cdefgh"), (None, "xyz"))
            for i, t in enumerate(sentences(pool, 150, 3))]
    rows += [(900, None, "aa", 1), (901, "12 .. 7", "bb", 1), (None, "abba", "aa", 1), (5, "日本", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found int")
    found = identify(docs, fit(docs)).select("doc.*", "found.lang", "found.score", "found.accepted").collect()
    known = [r for r in found if r[2] and r[0] is not None and r[0] < 900]
    assert sum(r[2] == r[4] for r in known) >= 0.98 * len(known) and all(0 <= r[5] <= 1 for r in found)
    assert {r[4] for r in found if not r[1] or r[1].startswith("12")} == {"und"}
    foreign = [r for r in found if r[2] is None]
    assert all(r[4] in ("aa", "bb") for r in foreign) and sum(r[6] for r in foreign) < 0.1 * len(foreign)
    assert identify(docs.limit(0), fit(docs)).count() == 0
    assert {r["found"]["lang"] for r in identify(docs, fit(docs.limit(0))).collect()} == {"und"}


def test_held_out_documents_of_tables(spark, sf001):
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = language_report(spark, sf001)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = [r for r in found.collect() if r["held_out"] and r["lang_pred"] != "und"]
    assert len(rows) > 200 and sum(lang[r["doc_id"]] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
