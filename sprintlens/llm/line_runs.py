"""Delete repeated runs of lines with a suffix array over line ids.

Lines that occur once can be in no repeated run; all others get an id, and the
documents become sequences of ids.  Prefix doubling sorts the suffixes of all
sequences: suffixes ranked by their first ``n`` lines are ranked by ``2 n`` from
the pair of their own rank and the rank ``n`` lines on.  Suffixes that agree in
their first ``t`` lines lie side by side in that order, in one interval with a
common prefix of at least ``t``.  ``t`` is chosen for each suffix as the fewest
lines that hold ``min_words`` words, so doubling can stop there, and longer runs
appear as chains of overlapping intervals.  In each interval the first place in
document order is the original, and the lines of all later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, written
from sprintlens.llm.mixture import word_count

MIN_WORDS = 50
#: What a word weighs beside a line; a document has fewer lines.
WORD = 1 << 31
_DOC = ["doc", "version"]
_PLACE = [*_DOC, "pos"]


def _ranked(groups: DataFrame, keys: list[str]) -> DataFrame:
    """``groups`` with a ``rank`` that rises with ``keys``; equal keys must not occur.

    After a global sort, the ids that Spark numbers rows with rise through all partitions.
    """
    return written(groups.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()), "line-ranks")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Each place of a line that occurs more than once: its ``rank`` and its ``weight``.

    A line weighs ``WORD`` for each of its words and 1 more, so every line has
    weight, but no number of empty ones makes up for a word.
    """
    line = F.col("line")
    lines = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("version"),
        F.posexplode(F.split("text", "\n")).alias("pos", "line"),
    ).select(*_PLACE, F.xxhash64(line).alias("h1"), F.xxhash64(F.lit("line"), line).alias("h2"), (word_count(line) * WORD + 1).alias("weight"))
    lines = written(lines, "lines")
    ids = _ranked(lines.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").drop("n"), ["h1", "h2"])
    places = lines.join(ids, ["h1", "h2"]).select(*_PLACE, "rank", "weight")
    # Equal rows are one document; the grouping needs no shuffle beside that by document.
    return written(places.repartition(*_DOC).groupBy(*_PLACE).agg(F.first("rank").alias("rank"), F.first("weight").alias("weight")), "places")


def _doubled(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks by ``2 * step`` lines from ranks by ``step`` lines, for suffixes that share so many."""
    ahead = Window.partitionBy(*_DOC).orderBy("pos").rangeBetween(step, step)
    pairs = written(ranks.select(*_PLACE, F.col("rank").alias("here"), F.first("rank").over(ahead).alias("ahead"))
                    .where("ahead is not null"), "rank-pairs")
    shared = pairs.groupBy("here", "ahead").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return written(pairs.join(_ranked(shared, ["here", "ahead"]), ["here", "ahead"]).select(*_PLACE, "rank"), "suffix-ranks")


def _shortest_runs(places: DataFrame, min_words: int) -> DataFrame:
    """For each line, the shortest runs from it and up to it with ``min_words`` words: ``pos`` and ``t`` lines."""
    least = min_words * WORD
    in_order = Window.partitionBy(*_DOC).orderBy("pos")
    runs = places.withColumn("run", F.col("pos") - F.row_number().over(in_order))
    in_run = Window.partitionBy(*_DOC, "run")
    runs = runs.withColumn("until", F.sum("weight").over(in_run.orderBy("pos"))).withColumn("from", F.col("until") - F.col("weight"))
    forward = in_run.orderBy("from").rangeBetween(0, least - 1)
    backward = in_run.orderBy("until").rangeBetween(1 - least, 0)
    runs = runs.select(
        *_PLACE,
        F.when(F.max("until").over(forward) - F.col("from") >= least, F.count("*").over(forward)).alias("after"),
        F.when(F.col("until") - F.min("from").over(backward) >= least, F.count("*").over(backward)).alias("before"),
    )
    both = F.array(F.struct("pos", F.col("after").alias("t")),
                   F.struct((F.col("pos") - F.col("before") + 1).alias("pos"), F.col("before").alias("t")))
    found = runs.select(*_DOC, F.explode(both).alias("r")).where("r.t is not null")
    return found.select(*_DOC, F.col("r.pos").cast("int").alias("pos"), F.col("r.t").cast("int").alias("t")).distinct()


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs to delete: ``doc``, ``version``, first line ``pos`` and number of lines ``t``."""
    places = repeated_lines(docs)
    runs = written(_shortest_runs(places, min_words).withColumn("level", F.floor(F.log2("t")).cast("int")), "runs")
    deepest = runs.agg(F.max("level")).first()[0]
    ranks, levels = places.select(*_PLACE, "rank"), []
    for level in range(0 if deepest is None else deepest + 1):
        if level:
            ranks = _doubled(ranks, 1 << level - 1)
        # A run of t lines is named by the ranks of its first and its last 2**level lines.
        begin = runs.where(F.col("level") == level)
        last = ranks.select(*_DOC, (F.col("pos")).alias("last"), F.col("rank").alias("end"))
        named = begin.join(ranks, _PLACE).withColumn("last", F.col("pos") + F.col("t") - (1 << level)).join(last, [*_DOC, "last"])
        levels.append(named.select(*_PLACE, "t", "rank", "end"))
    if not levels:
        return runs.select(*_PLACE, "t")
    named = levels[0]
    for more in levels[1:]:
        named = named.union(more)
    named = written(named, "named-runs")
    place = F.struct(*_PLACE)
    firsts = named.groupBy("t", "rank", "end").agg(F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1")
    return named.join(firsts, ["t", "rank", "end"]).where(place > F.col("original")).select(*_PLACE, "t")


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its ``text`` without later copies and the ``removed`` line numbers.

    ``docs`` needs ``doc_id`` and ``text``.  Documents are in order of their id,
    those without one first.  Of every line at least the first copy stays.  A
    run that repeats itself within a document keeps its first round.  Rows equal
    in id and text are one document and share its result.  A null text stays null.
    """
    lines = later_copies(docs, min_words).select(*_DOC, F.explode(F.expr("sequence(pos, pos + t - 1)")).alias("pos"))
    removed = lines.groupBy(*_DOC).agg(F.collect_set("pos").alias("removed"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64("text").alias("version"))
    text = F.col("row.text")
    # The one-row explode keeps the optimizer from splitting the text anew for every line.
    cut = F.explode(F.array(F.when(F.col("removed").isNotNull(), F.split(text, "\n")))).alias("lines")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return rows.join(removed, _DOC, "left").select("row", "removed", cut).select(
        F.col("row").alias("doc"), F.when(F.col("lines").isNull(), text).otherwise(kept).alias("text"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def line_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier place already has."""
    docs = scan(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs).select(
        "doc.doc_id", "text", F.size("removed").cast("long").alias("n_removed"))
