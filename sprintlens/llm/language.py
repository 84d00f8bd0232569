"""Language identification with interpolated Kneser-Ney character models.

For every language a model predicts each character from the four before it.  The
counts are gathered from all labelled texts; orders below the highest count how
many different characters precede a run, as Kneser and Ney proposed, and every
order falls back on the next lower one.  Runs of five characters are packed into
one number and stand in sorted arrays beside the log probability that each
language gives them, so a text is scored with binary searches.  The language whose
model needs the fewest bits a character is chosen.  Documents kept from counting
calibrate how sure a lead over the second best language is, and how many bits a
text of a known language may need before it is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, ship_package, written

ORDER = 5
UNKNOWN = "und"
#: Documents whose checksum has this remainder are held out and never learnt from.
FOLDS, HELD_OUT = 4, 2
#: Numbers a model may hold for its longest runs, over all languages; rarer runs are left to lower orders.
MAX_CELLS = 1 << 21
#: One in so many learnable documents calibrates, and at most about this many of them.
CALIBRATION_SHARE, MAX_CALIBRATION = 16, 20_000
#: The share of texts in a known language that may be rejected, and the least score of an accepted one.
REJECTED_SHARE, LEAST_SCORE = 0.005, 0.5
_BITS = 12
#: Characters beyond the packed range share its codes; this prime spreads them.
_CODES = 4093
#: Characters scored at once, and runs a task counts before it hands them on.
_STEP, _PENDING = 1 << 18, 1 << 21

_find_words = re.compile(r"[^\W\d_]+").findall


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def runs_of(text: str | None) -> Iterator[np.ndarray]:
    """The packed runs that end at each character of a text's words, and at the spaces between them."""
    words = _find_words(text.lower()) if text else []
    if not words:
        return
    spelt = " " * (ORDER - 1) + " ".join(words) + " "
    for at in range(0, len(spelt) - ORDER + 1, _STEP):
        part = spelt[at:at + _STEP + ORDER - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, "<u4").astype(np.int64) % _CODES
        runs = codes[:len(codes) - ORDER + 1].copy()
        for more in range(1, ORDER):
            runs = runs << _BITS | codes[more:len(codes) - ORDER + 1 + more]
        yield runs


@dataclass
class _Level:
    """One order of all models: sorted runs with log probabilities, and sorted contexts with what is left for lower orders."""

    runs: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages over the same runs of characters."""

    def __init__(self, languages: list[str], runs: np.ndarray, counts: np.ndarray):
        """``runs`` are distinct and sorted, ``counts`` has a column for each language."""
        self.languages, tables = languages, [(runs, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            longer, seen = tables[-1]
            shorter, at = np.unique(longer & (1 << _BITS * order) - 1, return_inverse=True)
            preceding = np.zeros((len(shorter), len(languages)))
            np.add.at(preceding, at, seen > 0)
            tables.append((shorter, preceding))
        self._uniform = -np.log(max(2, len(tables[-1][0]) + 1))
        self._levels: list[_Level] = []
        for shorter, seen in reversed(tables):
            self._levels.append(self._level(shorter, seen))

    def _level(self, runs: np.ndarray, counts: np.ndarray) -> _Level:
        once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        discount = np.where(once * twice > 0, once / np.maximum(1, once + 2 * twice), 0.75)
        contexts, at = np.unique(runs >> _BITS, return_inverse=True)
        total, followers = np.zeros((2, len(contexts), len(self.languages)))
        np.add.at(total, at, counts)
        np.add.at(followers, at, counts > 0)
        rest = np.where(total > 0, discount * followers / np.maximum(total, 1), 1.0)
        lower = np.exp(self.log_probabilities(runs & (1 << _BITS * len(self._levels)) - 1))
        p = np.maximum(counts - discount, 0) / np.maximum(total, 1)[at] + rest[at] * lower
        return _Level(runs, np.log(p).astype(np.float32), contexts, np.log(rest).astype(np.float32))

    def log_probabilities(self, runs: np.ndarray, order: int | None = None) -> np.ndarray:
        """The log probability of the last character of each run in every language, by the lowest ``order`` levels."""
        order = len(self._levels) if order is None else order
        if not order:
            return np.full((len(runs), len(self.languages)), self._uniform, np.float32)
        level = self._levels[order - 1]
        at = np.minimum(np.searchsorted(level.runs, runs), len(level.runs) - 1)
        found = level.log_p[at]
        new = np.flatnonzero(level.runs[at] != runs)
        if len(new):
            context = runs[new] >> _BITS
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            rest = np.where((level.contexts[at] == context)[:, None], level.log_rest[at], 0)
            found[new] = rest + self.log_probabilities(runs[new] & (1 << _BITS * (order - 1)) - 1, order - 1)
        return found

    def cross_entropies(self, text: str | None) -> np.ndarray | None:
        """Bits a character that each language's model needs for a text; None for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for runs in runs_of(text):
            runs.sort()  # neighbouring searches then touch the same memory
            total -= self.log_probabilities(runs).sum(axis=0, dtype=np.float64)
            n += len(runs)
        return total / n / np.log(2) if n else None


@dataclass
class Identifier:
    """Language models with the calibration of their verdicts."""

    models: LanguageModels
    #: Leads over the second best language, and the share of right verdicts there.
    leads: np.ndarray
    shares: np.ndarray
    #: The most bits a character for an accepted text of each language.
    limits: np.ndarray

    def best(self, text: str | None) -> tuple[int, float, float] | None:
        """The place of the best language, its lead in bits a character, and its own bits a character."""
        bits = self.models.cross_entropies(text) if self.models.languages else None
        if bits is None:
            return None
        order = np.argsort(bits, kind="stable")
        lead = bits[order[1]] - bits[order[0]] if len(bits) > 1 else np.inf
        return int(order[0]), float(lead), float(bits[order[0]])

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, how likely that is, and whether the text passes for that language at all."""
        found = self.best(text)
        if found is None:
            return UNKNOWN, 0.0, False
        at, lead, bits = found
        score = float(np.interp(min(lead, 1e9), self.leads, self.shares))
        return self.models.languages[at], score, score >= LEAST_SCORE and bits <= self.limits[at]


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run of characters stands in the texts of each language: ``lang``, ``run``, ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: dict[str, list[np.ndarray]] = {}
        size = 0

        def counted() -> Iterator[pd.DataFrame]:
            for lang, parts in pending.items():
                runs, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": runs, "n": n})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for runs in runs_of(text):
                    pending.setdefault(lang, []).append(runs)
                    size += len(runs)
                if size > _PENDING:
                    yield from counted()
                    pending, size = {}, 0
        yield from counted()

    return docs.select("lang", "text").mapInPandas(count, "lang string, run long, n long").groupBy("lang", "run").agg(
        F.sum("n").alias("n"))


def fit_models(docs: DataFrame, max_cells: int = MAX_CELLS) -> LanguageModels:
    """Models of every language of ``docs`` (``lang``, ``text``), counted over all of its texts.

    Only the most frequent runs, up to ``max_cells`` numbers over all languages,
    leave the cluster; this bounds the models whatever the size of the corpus.
    """
    counts = written(count_runs(docs), "character-runs")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModels([], np.empty(0, np.int64), np.empty((0, 0)))
    # Classes of like frequency, at most 64 to a doubling: the highest that fit are kept whole.
    classes = F.floor(F.log2("n") * 64).alias("class")
    room, least = max_cells // len(languages), 0
    for row in sorted(counts.groupBy(classes).agg(F.count("*").alias("size")).collect(), key=lambda r: -r["class"]):
        room -= row["size"]
        if room < 0:
            least = row["class"] + 1
            break
    column = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    kept = counts.where(classes >= least).select("run", column.cast("int").alias("column"), "n").toArrow()
    runs, at = np.unique(kept["run"].to_numpy(), return_inverse=True)
    table = np.zeros((len(runs), len(languages)))
    table[at, kept["column"].to_numpy()] = kept["n"].to_numpy()
    return LanguageModels(languages, runs, table)


def fit(docs: DataFrame, max_cells: int = MAX_CELLS, max_calibration: int = MAX_CALIBRATION) -> Identifier:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a language and are not held out.

    One in ``CALIBRATION_SHARE`` of them is not counted but calibrates scores
    and limits.  Without any such row, scores follow the lead alone and no text
    is too unlike its language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("lang", "text")
    fold = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE))
    models = fit_models(usable.where(fold != 0), max_cells)
    identifier = Identifier(models, np.array([0.0, 1.0]), np.array([0.5, 1.0]), np.full(len(models.languages), np.inf))
    kept_back = usable.where((fold == 0) & F.col("lang").isin(models.languages))
    share = min(1.0, max_calibration / max(1, kept_back.count()))
    kept_back = kept_back.where(F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(1 << 20)) < int(share * (1 << 20)))
    content = spark.sparkContext.broadcast(identifier)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, *best) for lang, text in zip(batch["lang"], batch["text"]) if (best := content.value.best(text))]
            yield pd.DataFrame(found, columns=["lang", "at", "lead", "bits"])

    # At most about max_calibration rows of a few numbers.
    seen = kept_back.mapInPandas(judge, "lang string, at int, lead double, bits double").toPandas()
    if len(seen):
        right = seen["lang"].to_numpy() == np.array(models.languages)[seen["at"]]
        _calibrate(identifier, np.minimum(seen["lead"].to_numpy(), 1e9), right)
        for at, bits in seen[right].groupby("at")["bits"]:
            identifier.limits[at] = bits.quantile(1 - REJECTED_SHARE) * 1.05
    return identifier


def _calibrate(identifier: Identifier, leads: np.ndarray, right: np.ndarray) -> None:
    """Score a lead by the share of right verdicts at like ones, never less for a greater lead."""
    order = np.argsort(leads, kind="stable")
    groups = np.array_split(order, max(1, min(20, len(order) // 20)))
    # One right and one wrong verdict are added to each group, so small ones are not overrated.
    shares = np.maximum.accumulate([(right[g].sum() + 1) / (len(g) + 2) for g in groups])
    identifier.leads = np.concatenate(([0.0], [leads[g].mean() for g in groups]))
    identifier.shares = np.concatenate(([min(0.5, shares[0])], shares))


def identify(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found``: its ``lang``, ``score`` and whether it is ``accepted``.

    A text without letters, a null or an empty one is ``und`` with score 0 and not
    accepted, and so is every text where no language was learnt.  Equally good
    languages go by name.  Repeated rows get equal results.
    """
    content = docs.sparkSession.sparkContext.broadcast(identifier)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([content.value.identify(t) for t in texts], columns=["lang", "score", "accepted"])

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    judged = F.pandas_udf(judge, "lang string, score double, accepted boolean").asNondeterministic()
    return docs.select(F.struct("*").alias("doc"), judged("text").alias("found"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from the labelled documents that are not held out."""
    docs = scan(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify(docs.select("doc_id", "text"), fit(docs)).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
        "found.score", "found.accepted")
