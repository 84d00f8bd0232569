"""Find personal data: strict patterns, and boosted trees over looser candidates.

Strict patterns with their checks (octets, Luhn, digit counts) give the base
spans, which always count.  Generators with high recall propose further spans:
anything around an ``@``, and any run of digits and separators.  Gradient-boosted
trees judge them by format and context.  They learn to tell candidates that
strict patterns confirm from those known to be wrong (failed checksums, dates,
order numbers), without seeing what the patterns test (a leading plus sign, the
checksum), so they recognise the same kind of data in a form that the patterns
miss.  All other candidates have no label and are what the trees decide on, with
a threshold for each kind that is calibrated on held-out documents.

Texts are read once, by Spark's own functions.  Only the spans move afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, written

KINDS = ("email", "ip", "card", "phone")
#: The strict patterns.  Repetition never gives back, so no text takes more than linear time;
#: a mailbox starts where no character of it stands before, or right after the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "mail": r"(?<![^\s<>\x22'(,;:])[^\s@<>\x22'(,;:]++(?:@|\x20?[\[(]at[\])]\x20?)[^\s@<>\x22'),;:]++",
    "number": r"[(]?[0-9](?:[\x20()./-]{0,2}[0-9])++",
}
LEAST_DIGITS = 7
#: Words before a span that say what it is.
CONTEXT = r"(?i)(mail|contact|phone|tel|call|fax|mobile|card|visa|address|ip|host)[^a-z]*$"
#: Words before a number that make it something else, and forms of dates and times.
OTHER_CONTEXT = r"(?i)(order|invoice|item|sku|serial|ticket|tracking|parcel|isbn|issn|ref|reference|version|part)[^a-z]*$"
DATE = (r"^(?:(?:1[0-9]|20)[0-9]{2}([./-]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
        r"|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:1[0-9]|20)[0-9]{2})(?:\x20[0-9]{1,2})?$")
_CONTEXT_CHARS = 24
#: Parts of a text that are gone through as one group; an even number, so each group starts outside a match.
_GROUP_PARTS = 256

MIN_PRECISION = 0.95
_TREES, _DEPTH = 10, 3

_MATCHES = "array<struct<start:int,match:string,before:string>>"
_SPANS = "array<struct<kind:int,start:int,end:int>>"
_LOOSE = "struct<mail:boolean,start:int,match:string,before:string>"
_MARK = "\x01"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, not for every element that a lambda meets."""
    return F.get(F.transform(F.array(value), use), 0)


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: where each starts, its text, and what stands before it.

    The matches are marked, and the text is cut at the marks: every second part is a match.
    Parts are gone through in groups, as appending to one long array copies it each time.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, "\x02"), pattern, f"{_MARK}$0{_MARK}")

    def at_start(at: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"),
                        F.array().cast(_MATCHES).alias("found"))

    def step(state: Column, part: Column) -> Column:
        match = F.struct(state["at"].alias("start"), part.alias("match"), state["before"].alias("before"))
        return F.struct((state["at"] + F.length(part)).alias("at"), (~state["inside"]).alias("inside"),
                        F.right(part, F.lit(_CONTEXT_CHARS)).alias("before"),
                        F.when(state["inside"], F.array_append(state["found"], match)).otherwise(state["found"]).alias("found"))

    def group_step(state: Column, group: Column) -> Column:
        return _bound(F.aggregate(group, at_start(state["at"]), step), lambda own: F.struct(
            own["at"].alias("at"), F.array_append(state["groups"], own["found"]).alias("groups")))

    def in_groups(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(_GROUP_PARTS))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_MATCHES}>").alias("groups"))
        return F.aggregate(F.transform(firsts, lambda first: F.slice(parts, first, _GROUP_PARTS)), none, group_step,
                           lambda state: F.flatten(state["groups"]))

    return _bound(F.split(marked, _MARK), in_groups)


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(number), place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def octets(text: Column) -> Column:
    """Whether every number between dots is at most 255."""
    parts = F.transform(F.split(text, r"\."), lambda x: F.regexp_replace(x, "^0+", ""))
    return F.forall(parts, lambda x: (F.length(x) <= 3) & (F.coalesce(x.try_cast("int"), F.lit(0)) <= 255))


def _passes(kind: str, match: Column) -> Column:
    n = F.length(digits(match))
    return {"email": F.lit(True), "ip": octets(match), "card": n.between(13, 19) & luhn(digits(match)),
            "phone": n.between(9, 15)}[kind]


def _spans(text: Column, kind: str) -> Column:
    kept = F.filter(matches(text, PATTERNS[kind]), lambda m: _passes(kind, m["match"]))
    return F.transform(kept, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"),
                                                (m["start"] + F.length(m["match"])).alias("end")))


def find_spans(docs: DataFrame) -> DataFrame:
    """Base spans and looser candidates of each row: ``doc_id``, ``version``, ``base``, ``loose``.

    Texts without a digit or an ``@`` hold neither, and are passed over.
    """
    text = F.col("text")
    some = F.coalesce(text.rlike("[0-9@]"), F.lit(False))
    mail = F.transform(matches(text, CANDIDATES["mail"]), lambda m: F.struct(F.lit(True).alias("mail"), *_fields(m)))
    number = F.transform(
        F.filter(matches(text, CANDIDATES["number"]), lambda m: F.length(digits(m["match"])) >= LEAST_DIGITS),
        lambda m: F.struct(F.lit(False).alias("mail"), *_fields(m)))
    return docs.select(
        "doc_id", F.xxhash64("text").alias("version"),
        F.when(some, F.concat(*[_spans(text, k) for k in KINDS])).otherwise(F.array().cast(_SPANS)).alias("base"),
        F.when(some, F.concat(mail, number)).alias("loose"))


def _fields(m: Column) -> list[Column]:
    return [m["start"].alias("start"), m["match"].alias("match"), m["before"].alias("before")]


FEATURES = ["is_mail", "length", "n_digits", "n_dots", "n_dashes", "n_spaces", "n_brackets", "n_letters", "groups",
            "longest_group", "first_digit", "glued", "context"]


def candidate_features(found: DataFrame) -> DataFrame:
    """One row for each distinct candidate: its span, what trees see of it, and its ``label``.

    The label is 1 where a base span confirms the candidate and 0 where it is
    known to be wrong: a number of a card's length that fails the checksum, an
    address with a part above 255, a date, a number that its context calls
    something else, a mailbox at a host without a dot.  Others have none.
    """
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast(_LOOSE).alias("c")))
    loose = F.transform("loose", lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.length(c["match"])).alias("end"), c.alias("c")))
    spans = found.select("doc_id", "version", F.explode(F.concat(base, loose)).alias("s")).select("doc_id", "version", "s.*").distinct()
    # A base span overlaps a candidate if one from the left reaches into it, or one from the right starts within it.
    in_text, is_base = Window.partitionBy("doc_id", "version"), F.col("c").isNull()
    from_left = F.max(F.when(is_base, F.col("end"))).over(in_text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    from_right = F.min(F.when(is_base, F.col("start"))).over(in_text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    confirmed = F.coalesce(from_left > F.col("start"), F.lit(False)) | F.coalesce(from_right < F.col("end"), F.lit(False))
    rows = spans.withColumn("confirmed", confirmed).where(~is_base)
    text = F.col("c.match")
    count = lambda pattern: F.length(F.regexp_replace(text, f"[^{pattern}]", "")).cast("double")
    groups = F.filter(F.split(text, "[^0-9]+"), lambda x: x != "")
    kind = F.when(F.col("c.mail"), 0).when(count(".") == 3, 1).when(count("0-9") >= 13, 2).otherwise(3)
    wrong = F.when(kind == 0, ~text.rlike(r"(?:@|[\])]\x20?)[^@.]+\.")).when(kind == 1, ~octets(text)).when(
        kind == 2, ~_passes("card", text)).otherwise(text.rlike(DATE) | F.col("c.before").rlike(OTHER_CONTEXT))
    return rows.select(
        "doc_id", "version", kind.alias("kind"), "start", "end",
        F.when(F.col("confirmed"), 1.0).when(wrong, 0.0).alias("label"),
        F.col("c.mail").cast("double").alias("is_mail"), F.length(text).cast("double").alias("length"),
        count("0-9").alias("n_digits"), count(".").alias("n_dots"), count("-").alias("n_dashes"),
        count(r"\x20").alias("n_spaces"), count("()").alias("n_brackets"), count("A-Za-z").alias("n_letters"),
        F.size(groups).cast("double").alias("groups"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double").alias("longest_group"),
        F.coalesce(F.substring(digits(text), 1, 1).try_cast("double"), F.lit(-1.0)).alias("first_digit"),
        F.col("c.before").rlike(r"[^\s+]$").cast("double").alias("glued"),
        F.col("c.before").rlike(CONTEXT).cast("double").alias("context"))


def fit_trees(candidates: DataFrame) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """Boosted trees and, for each kind, the probability from which a candidate counts; None where there is nothing to tell apart.

    ``candidates`` has the features and ``label``; those without a label take no
    part, and all others do.  Trees see only features, so candidates that agree
    in them are one row weighted by their number.  Every fifth document by hash is
    kept from fitting.  A kind's threshold is the lowest at which those documents'
    accepted candidates are right with ``MIN_PRECISION``, if confirmed and wrong
    ones were equally common.  A kind without both has no threshold.
    """
    kept_back = (F.pmod(F.xxhash64("version"), F.lit(5)) == 0).alias("kept_back")
    alike = written(candidates.where("label is not null").groupBy(kept_back, "kind", "label", "features").agg(
        F.count(F.lit(1)).cast("double").alias("weight")), "labelled-candidates")
    training = alike.where("not kept_back").cache()
    labels = {r["label"] for r in training.select("label").distinct().collect()}
    if len(labels) < 2:
        return None
    trees = GBTClassifier(maxIter=_TREES, maxDepth=_DEPTH, seed=42, weightCol="weight").fit(training)
    training.unpersist()
    probability = F.floor(vector_to_array("probability")[1] * 100)
    bins = trees.transform(alike.where("kept_back")).groupBy("kind", probability.alias("p")).agg(
        F.sum(F.col("weight") * F.col("label")).alias("right"),
        F.sum(F.col("weight") * (1 - F.col("label"))).alias("wrong")).collect()
    thresholds = {}
    for kind in range(len(KINDS)):
        own = sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["p"])
        all_right, all_wrong = sum(r["right"] for r in own), sum(r["wrong"] for r in own)
        if not all_right or not all_wrong:
            continue
        right = wrong = 0.0
        for row in own:
            right, wrong = right + row["right"] / all_right, wrong + row["wrong"] / all_wrong
            if right and right >= MIN_PRECISION * (right + wrong):
                thresholds[kind] = max(0.5, row["p"] / 100)
    return (trees, thresholds) if thresholds else None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` with its ``base`` spans and the ``added`` ones that the trees accept.

    ``docs`` needs ``doc_id`` and ``text``.  Spans are ``kind`` (a place in
    ``KINDS``), ``start`` and ``end`` in code points, the end exclusive, sorted.
    Null and empty texts have none.  Rows equal in id and text get equal spans.
    """
    found = written(find_spans(docs), "personal-data")
    candidates = written(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        candidate_features(found)).drop(*FEATURES), "candidates")
    none = F.array().cast(_SPANS)
    fitted = fit_trees(candidates)
    if fitted is None:
        return found.select("doc_id", "base", none.alias("added"))
    trees, thresholds = fitted
    threshold = F.get(F.array(*[F.lit(thresholds.get(k, 2.0)) for k in range(len(KINDS))]), F.col("kind"))
    accepted = trees.transform(candidates.where("label is null")).where(vector_to_array("probability")[1] >= threshold)
    added = accepted.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    added = added.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "added")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return found.join(added, same, "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(scan(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
