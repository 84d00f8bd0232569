"""Jobs over the follow-up survey: documents, text preparation and corpus statistics.

A document is one survey row: the item id, its follow-up label (1, 0 or
missing) and its three answers composed into one text under their field
headings.  Preparation lower-cases and cleans the text, splits it on white
space, drops stop words and stems what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.functions.text import compose_text, missing_text, normalize_text, rule_tokens, tokenize_whitespace
from sprintlens.operators.ml import split_by_hash
from sprintlens.operators.text import (
    collect_vocabulary, fit_vocabulary, with_counts, long_table, remove_stopwords,
    smoothed_idf, stem_column, stem_tokens, stop_term_list, term_statistics, tfidf_array, top_k,
    unigrams_and_bigrams,
)
from sprintlens.session import cut_lineage, job_folder, spread_for_cpu
from sprintlens.sources.tables import load

FIELDS = [
    ("featureexplanation", "feature_explanation"),
    ("businesspurpose", "business_purpose"),
    ("altsolutions", "alt_solutions"),
]
VOCABULARY_SIZE = 30
DEFAULT_SEED = 42


def documents(notes: DataFrame, sep: str = "\n") -> DataFrame:
    """Survey rows as ``(bbid, label, text)``; rows with all three answers missing are dropped."""
    all_missing = missing_text(FIELDS[0][1]) & missing_text(FIELDS[1][1]) & missing_text(FIELDS[2][1])
    return notes.where(~all_missing).select(
        "bbid",
        F.col("followup").alias("label"),
        compose_text([(name, col) for name, col in FIELDS], sep).alias("text"),
    )


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the survey table in ``folder``, spread over the cores for text work."""
    return spread_for_cpu(documents(load(spark, folder, "followup_notes")))


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isin(0, 1))


def prepare(docs: DataFrame, stop_words: list[str]) -> DataFrame:
    """Add ``tokens`` (normalised, stop words removed, stemmed) and ``text_processed``."""
    words = remove_stopwords(tokenize_whitespace(normalize_text("text")), stop_words)
    staged = docs.withColumn("__words", words)
    stemmed = staged.withColumn("tokens", stem_tokens(staged, F.col("__words"))).drop("__words")
    return stemmed.withColumn("text_processed", F.array_join("tokens", " "))


def unstemmed_tokens(docs: DataFrame, stop_words: list[str]) -> DataFrame:
    """Tokens after normalising and stop-word removal, before stemming."""
    return docs.withColumn("tokens", remove_stopwords(tokenize_whitespace(normalize_text("text")), stop_words))


def prepared(
    spark: SparkSession, folder: str, choose: Callable[[DataFrame], DataFrame] = lambda docs: docs
) -> DataFrame:
    """Every document, or those that ``choose`` keeps, with its processed tokens.

    They are chosen first, so no others are normalised and stemmed.
    """
    return prepare(choose(load_documents(spark, folder)), stop_term_list(load(spark, folder, "stop_terms")))


# ---------------------------------------------------------------- queries


def followup_text_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The document table, written as Parquet to ``out`` and read back."""
    out = job_folder(spark, "followup_text_load", out)
    load_documents(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def followup_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with label 1, with label 0, and all documents."""
    return load_documents(spark, folder).agg(
        F.count_if(F.col("label") == 1).alias("followup"),
        F.count_if(F.col("label") == 0).alias("no_followup"),
        F.count(F.lit(1)).alias("total"),
    )


def followup_text_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Processed text and tokens of every document."""
    return prepared(spark, folder).select("bbid", "label", "text_processed", "tokens")


def corpus_stem_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct normalised token with its stem, occurrences and documents.

    Tokens are counted first; only the distinct tokens are stemmed.
    """
    stops = stop_term_list(load(spark, folder, "stop_terms"))
    stats = term_statistics(unstemmed_tokens(load_documents(spark, folder), stops), "tokens", "token")
    return stats.select("token", stem_column(stats, F.col("token")).alias("stem"), "occurrences", "documents")


def stem_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and occurrences per stem, with the corpus size on every row."""
    docs = prepared(spark, folder)
    n = docs.count()
    stats = term_statistics(docs, "tokens", "stem")
    return stats.select("stem", "documents", "occurrences", F.lit(n).cast("long").alias("n_documents"))


def top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent processed tokens, ranked."""
    counts = prepared(spark, folder).select(F.explode("tokens").alias("term")).groupBy("term").count()
    return top_k(counts, "term", "count", k).select("rank", "term", "count")


def followup_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 30-term vocabulary of labelled documents, indexed alphabetically."""
    return fit_vocabulary(labelled(prepared(spark, folder)), "tokens", VOCABULARY_SIZE)


def labelled_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents with tokens, stemmed once and kept in the checkpoint folder.

    The vocabulary, the corpus size and the vectors each read them again.
    """
    return cut_lineage(labelled(prepared(spark, folder)).select("bbid", "label", "tokens"))


def followup_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled document, the count of each vocabulary term it contains."""
    docs = labelled_prepared(spark, folder)
    vocab = collect_vocabulary(fit_vocabulary(docs, "tokens", VOCABULARY_SIZE), VOCABULARY_SIZE)
    terms = [t for t, _, _ in vocab]
    counted = with_counts(docs, "tokens", terms, "__counts")
    return long_table(counted, ["bbid", "label"], F.col("__counts"), terms, "count").select(
        "bbid", "label", "term", "term_index", F.col("count").cast("long").alias("count")
    )


def followup_tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalised smoothed TF-IDF of the vocabulary terms per labelled document."""
    docs = labelled_prepared(spark, folder)
    vocab = collect_vocabulary(fit_vocabulary(docs, "tokens", VOCABULARY_SIZE), VOCABULARY_SIZE)
    terms = [t for t, _, _ in vocab]
    idf = smoothed_idf(docs.count(), [d for _, _, d in vocab])
    weighted = with_counts(docs, "tokens", terms, "__c").withColumn("__w", tfidf_array(F.col("__c"), idf))
    return long_table(weighted, ["bbid", "label"], F.col("__w"), terms, "weight").select(
        "bbid", "label", "term", "weight"
    )


def followup_bigram_vocabulary(spark: SparkSession, folder: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` most frequent unigrams and bigrams of labelled documents."""
    terms = labelled(prepared(spark, folder)).select(F.explode(unigrams_and_bigrams(F.col("tokens"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("total_count"))
    top = counts.orderBy(F.desc("total_count"), F.asc("term")).limit(k)
    w = Window.orderBy("term")
    return top.select(
        "term",
        (F.row_number().over(w) - 1).cast("int").alias("term_index"),
        F.col("term").contains(" ").alias("is_bigram"),
        "total_count",
    )


def followup_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that occur in two or more documents, with their items and labels.

    Candidates are found by a 64-bit and a 256-bit hash of the text, so only
    the texts of repeated documents are shuffled and compared byte for byte.
    """
    docs = load_documents(spark, folder).withColumn("__h1", F.xxhash64("text")).withColumn(
        "__h2", F.sha2(F.encode("text", "UTF-8"), 256)
    )
    repeated = docs.groupBy("__h1", "__h2").count().where(F.col("count") >= 2).select("__h1", "__h2")
    cand = docs.join(repeated, ["__h1", "__h2"], "left_semi")
    grouped = cand.groupBy("text").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("bbid").alias("items"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "text", "rows", "items", "labels",
        (F.array_contains("labels", 0) & F.array_contains("labels", 1)).alias("conflicting"),
    )


def followup_preview(spark: SparkSession, folder: str, first: int = 11, last: int = 20) -> DataFrame:
    """Documents at positions ``first`` to ``last`` ordered by item id, text and label."""
    order = [F.asc("bbid"), F.asc("text"), F.asc_nulls_first("label")]
    top = load_documents(spark, folder).orderBy(*order).limit(last)
    w = Window.orderBy(*order)
    ranked = top.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") >= first).select("position", "bbid", "label", "text")


def followup_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-up rate of labelled documents per work-item category of their item."""
    cats = (
        load(spark, folder, "work_items").select("bbid", "ref_category")
        .where(F.col("ref_category").isNotNull()).distinct()
    )
    docs = labelled(load_documents(spark, folder)).select("bbid", "label")
    joined = docs.join(cats, "bbid", "inner")
    agg = joined.groupBy("ref_category").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("label") == 1).alias("followups"),
    )
    return agg.select("ref_category", "documents", "followups", (F.col("followups") / F.col("documents")).alias("rate"))


def followup_split(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training or test side of each labelled document, from a seeded hash of its item id."""
    docs = labelled(load_documents(spark, folder))
    return docs.select("bbid", "label", split_by_hash(docs, "bbid", seed).alias("split"))


def followup_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: documents, mean raw characters and tokens, longest and empty documents."""
    docs = prepared(spark, folder)
    n = F.size("tokens")
    return docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg(F.char_length("text")).alias("avg_chars"),
        F.avg(n).alias("avg_tokens"),
        F.max(n).cast("long").alias("max_tokens"),
        F.count_if(n == 0).alias("empty_documents"),
    )


def followup_rule_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Processed text re-tokenised by rule: currency signs, quotes and contractions split off."""
    docs = prepared(spark, folder)
    return docs.select("bbid", "label", "text_processed", rule_tokens("text_processed").alias("tokens"))


def distinct_stems_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and distinct stems per label, in one pass over the corpus.

    Distinct stems are bounded by the vocabulary, not by the number of
    documents, so the count is exact: rows are first reduced map-side to
    distinct (label, stem) pairs, which is cheaper than a distinct-count
    sketch precise enough for a 2% bound.  Each document explodes its tokens
    with their positions (an empty one gives a single row without a stem),
    and its first row counts the document.
    """
    docs = labelled(prepared(spark, folder))
    exploded = docs.select("label", F.posexplode_outer("tokens").alias("__pos", "stem"))
    first = F.col("__pos").isNull() | (F.col("__pos") == 0)
    pairs = exploded.groupBy("label", "stem").agg(F.count_if(first).alias("__docs"))
    return pairs.groupBy("label").agg(
        F.sum("__docs").cast("long").alias("documents"),
        F.count("stem").alias("stems_approx"),
    )


CLOUD_WORDS = 200


def _cloud_tokens(text: Column) -> Column:
    """The words of the word-cloud tokeniser in order, stop words included; one-letter words are left out."""
    cleaned = F.transform(
        F.regexp_extract_all(F.lower(text), F.lit("[a-z']+"), 0),
        lambda w: F.regexp_replace(F.regexp_replace(w, "'s$", ""), "^'+|'+$", ""),
    )
    return F.filter(cleaned, lambda w: F.length(w) >= 2)


def _told_apart(words: DataFrame, stop_words: list[str]) -> DataFrame:
    """``(label, words)`` as ``(label, word)``, one row for each word that is no stop word."""
    rows = words.select("label", F.explode("words").alias("word"))
    return rows.where(~F.col("word").isin(stop_words)) if stop_words else rows


def cloud_counts(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences per label and word, and the plurals merged into their singular as ``(label, word, __base)``.

    A plural (ending in ``s`` but not ``ss``) is merged when the singular also
    occurs under the same label.
    """
    counts = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    singular = counts.select("label", F.col("word").alias("__base"))
    plural = counts.withColumn(
        "__base",
        F.when(F.col("word").endswith("s") & ~F.col("word").endswith("ss"), F.expr("substring(word, 1, length(word) - 1)")),
    )
    merged = plural.join(singular, ["label", "__base"], "left_semi").select("label", "word", "__base")
    mapped = (
        counts.join(merged, ["label", "word"], "left")
        .select("label", F.coalesce("__base", "word").alias("word"), "n")
        .groupBy("label", "word").agg(F.sum("n").cast("long").alias("count"))
    )
    return mapped, merged


def followup_cloud_weights(spark: SparkSession, folder: str, max_words: int = CLOUD_WORDS) -> DataFrame:
    """Per label, the most frequent words of the raw text and their weight against the top word."""
    stops = stop_term_list(load(spark, folder, "stop_terms"))
    docs = labelled(load_documents(spark, folder)).select("label", _cloud_tokens(F.col("text")).alias("words"))
    mapped, _ = cloud_counts(_told_apart(docs, stops))
    w = Window.partitionBy("label").orderBy(F.desc("count"), F.asc("word"))
    top = mapped.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= max_words)
    best = Window.partitionBy("label")
    return top.select(
        "label", "word", "count", (F.col("count") / F.max("count").over(best)).alias("weight")
    )


#: The least association score of a phrase.
PHRASE_SCORE = 30.0


def association(k: Column, a: Column, b: Column, n: Column) -> Column:
    """How much the second word of a pair depends on the first, as a log-likelihood ratio (Dunning, 1993).

    The pair occurs ``k`` times, its words ``a`` and ``b`` times among ``n``.
    """
    log = lambda x: F.log(F.greatest(x, F.lit(1e-10)))
    likelihood = lambda hits, tries, p: hits * log(p) + (tries - hits) * log(1 - p)
    return 2 * (likelihood(k, a, k / a) + likelihood(b - k, n - a, F.try_divide(b - k, n - a))
                - likelihood(k, a, b / n) - likelihood(b - k, n - a, b / n))


def cloud_phrases(spark: SparkSession, folder: str, least_score: float = PHRASE_SCORE) -> DataFrame:
    """Per label, the two-word phrases of the raw text whose words occur together more often than by chance.

    Stop words separate, and plurals are merged as for single words.  Pairs are
    counted before anything is looked up for them, so what moves grows with the
    different pairs.
    """
    stops = stop_term_list(load(spark, folder, "stop_terms"))
    docs = labelled(load_documents(spark, folder))
    docs = cut_lineage(docs.select("label", _cloud_tokens(F.col("text")).alias("words")))
    counts, merged = cloud_counts(_told_apart(docs, stops))
    others = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("words", 1, others).alias("first"), F.slice("words", 2, others).alias("second"))
    pairs = docs.select("label", F.explode(pairs).alias("p")).select("label", "p.first", "p.second")
    if stops:
        pairs = pairs.where(~F.col("first").isin(stops) & ~F.col("second").isin(stops))
    pairs = pairs.groupBy("label", "first", "second").agg(F.count("*").alias("k"))
    for side in ("first", "second"):
        base = merged.select("label", F.col("word").alias(side), "__base")
        pairs = pairs.join(base, ["label", side], "left").withColumn(side, F.coalesce("__base", side)).drop("__base")
    pairs = pairs.groupBy("label", "first", "second").agg(F.sum("k").alias("k"))
    for side, n in (("first", "a"), ("second", "b")):
        pairs = pairs.join(counts.select("label", F.col("word").alias(side), F.col("count").alias(n)), ["label", side])
    scored = pairs.join(counts.groupBy("label").agg(F.sum("count").alias("n")), "label").withColumn(
        "score", association(*[F.col(c).cast("double") for c in ("k", "a", "b", "n")]))
    together = F.col("k") * F.col("n").cast("double") > F.col("a") * F.col("b").cast("double")
    return scored.where((F.col("score") > least_score) & together).select(
        "label", F.concat_ws(" ", "first", "second").alias("phrase"), F.col("k").alias("count"), "score")



# ---------------------------------------------------------------- SQL statements of the same jobs

# Documents composed from the survey rows, as a common table expression.
DOCUMENTS_CTE_SQL = """
docs AS (
  SELECT bbid, followup AS label,
         'featureexplanation: ' || coalesce(feature_explanation, '') || chr(10)
         || 'businesspurpose: ' || coalesce(business_purpose, '') || chr(10)
         || 'altsolutions: ' || coalesce(alt_solutions, '') AS text
  FROM followup_notes
  WHERE NOT (coalesce(feature_explanation, '') = '' AND coalesce(business_purpose, '') = ''
             AND coalesce(alt_solutions, '') = '')
)
"""

FOLLOWUP_TEXT_LOAD_SQL = "WITH " + DOCUMENTS_CTE_SQL + " SELECT bbid, label, text FROM docs"

FOLLOWUP_CLASS_COUNTS_SQL = "WITH " + DOCUMENTS_CTE_SQL + """
SELECT count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0), count(*) FROM docs
"""

FOLLOWUP_DUPLICATE_TEXTS_SQL = "WITH " + DOCUMENTS_CTE_SQL + """
SELECT text, count(*), count(DISTINCT bbid),
       coalesce(list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))), []) AS labels,
       list_contains(list(label), 0) AND list_contains(list(label), 1)
FROM docs GROUP BY text HAVING count(*) >= 2
"""

FOLLOWUP_PREVIEW_SQL = "WITH " + DOCUMENTS_CTE_SQL + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY bbid, text, label NULLS FIRST))::INT AS position, bbid, label, text
  FROM docs) WHERE position BETWEEN 11 AND 20
"""

FOLLOWUP_RATE_BY_CATEGORY_SQL = "WITH " + DOCUMENTS_CTE_SQL + """
, cats AS (SELECT DISTINCT bbid, ref_category FROM work_items WHERE ref_category IS NOT NULL)
SELECT c.ref_category, count(*), count(*) FILTER (WHERE d.label = 1),
       count(*) FILTER (WHERE d.label = 1) / count(*)
FROM docs d JOIN cats c ON d.bbid = c.bbid WHERE d.label IN (0, 1) GROUP BY c.ref_category
"""

FOLLOWUP_CLOUD_WEIGHTS_SQL = "WITH " + DOCUMENTS_CTE_SQL + """
, w AS (
  SELECT label, unnest(list_filter(
           list_transform(regexp_extract_all(lower(text), '[a-z'']+'),
             lambda x: regexp_replace(regexp_replace(x, '''s$', ''), '^''+|''+$', '', 'g')),
           lambda x: length(x) >= 2)) AS word
  FROM docs WHERE label IN (0, 1)
), c AS (
  SELECT label, word, count(*) AS n FROM w WHERE word NOT IN (SELECT term FROM stop_terms) GROUP BY ALL
), m AS (
  SELECT c.label,
         CASE WHEN c.word LIKE '%s' AND c.word NOT LIKE '%ss' AND EXISTS (
                SELECT 1 FROM c c2 WHERE c2.label = c.label AND c2.word = left(c.word, length(c.word) - 1))
              THEN left(c.word, length(c.word) - 1) ELSE c.word END AS word,
         c.n
  FROM c
), t AS (SELECT label, word, sum(n)::BIGINT AS count FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY count DESC, word) AS rk FROM t)
SELECT label, word, count, count / max(count) OVER (PARTITION BY label) FROM r WHERE rk <= 200
"""

# Prepared documents as common table expressions, for engines given a
# ``porter2(word)`` function that stems one word; ``prep`` holds every
# document and ``lab`` the labelled ones.
PREPARED_CTES_SQL = "WITH " + DOCUMENTS_CTE_SQL + r"""
, stops AS (SELECT list(term) AS s FROM stop_terms),
norm AS (
  SELECT bbid, label, text,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           replace(replace(lower(text), '&', ' and '), '£', '$ '),
           '[ ]{2,}', ' ', 'g'), '[.]{2,}', ' ', 'g'), '[^\x00-\x7F]', '', 'g'),
           '[^a-zA-Z0-9_\t\n\x0B\f\r\x1C\x1D\x1E\x1F '' $]', '', 'g') AS n
  FROM docs
), words AS (
  SELECT bbid, label, text,
         list_filter(regexp_split_to_array(n, '[\t\n\x0B\f\r\x1C\x1D\x1E\x1F ]+'), lambda x: x <> '') AS w
  FROM norm
), prep AS (
  SELECT bbid, label, text,
         list_transform(list_filter(w, lambda x: NOT list_contains(stops.s, x)), lambda x: porter2(x)) AS tokens
  FROM words, stops
), lab AS (SELECT * FROM prep WHERE label IN (0, 1))
"""

FOLLOWUP_TEXT_PREPARE_SQL = PREPARED_CTES_SQL + """
SELECT bbid, label, array_to_string(tokens, ' '), tokens FROM prep
"""

TOP_TERMS_SQL = PREPARED_CTES_SQL + """
, c AS (SELECT unnest(tokens) AS term FROM prep)
SELECT * FROM (SELECT (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank, term, count(*) AS count
               FROM c GROUP BY term) WHERE rank <= 20
"""

VOCABULARY_CTE_SQL = """
, occ AS (SELECT unnest(tokens) AS term FROM lab),
cnt AS (SELECT term, count(*) AS total_count FROM occ GROUP BY term),
top AS (SELECT * FROM cnt ORDER BY total_count DESC, term LIMIT 30),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count,
         (SELECT count(*) FROM lab WHERE list_contains(lab.tokens, top.term)) AS documents
  FROM top
)
"""

FOLLOWUP_VOCABULARY_SQL = PREPARED_CTES_SQL + VOCABULARY_CTE_SQL + " SELECT * FROM vocab"

FOLLOWUP_COUNT_VECTORS_SQL = PREPARED_CTES_SQL + VOCABULARY_CTE_SQL + """
SELECT l.bbid, l.label, v.term, v.term_index, len(list_filter(l.tokens, lambda x: x = v.term)) AS c
FROM lab l, vocab v WHERE list_contains(l.tokens, v.term)
"""

FOLLOWUP_TFIDF_VECTORS_SQL = PREPARED_CTES_SQL + VOCABULARY_CTE_SQL + """
, raw AS (
  SELECT l.rowid_ AS r, l.bbid, l.label, v.term,
         len(list_filter(l.tokens, lambda x: x = v.term))
           * (ln((1 + (SELECT count(*) FROM lab)) / (1 + v.documents)) + 1) AS w
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM lab) l, vocab v WHERE list_contains(l.tokens, v.term)
)
SELECT bbid, label, term, w / sqrt(sum(w * w) OVER (PARTITION BY r)) FROM raw
"""

FOLLOWUP_BIGRAM_VOCABULARY_SQL = PREPARED_CTES_SQL + """
, t AS (
  SELECT unnest(tokens) AS term FROM lab
  UNION ALL
  SELECT unnest(list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) FROM lab
), top AS (SELECT term, count(*) AS total_count FROM t GROUP BY term ORDER BY total_count DESC, term LIMIT 30)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT, contains(term, ' '), total_count FROM top
"""

STEM_DOCUMENT_FREQUENCY_SQL = PREPARED_CTES_SQL + """
, o AS (SELECT unnest(tokens) AS stem FROM prep),
d AS (SELECT unnest(list_distinct(tokens)) AS stem FROM prep),
oc AS (SELECT stem, count(*) AS occurrences FROM o GROUP BY stem),
dc AS (SELECT stem, count(*) AS documents FROM d GROUP BY stem)
SELECT stem, documents, occurrences, (SELECT count(*) FROM prep) FROM oc JOIN dc USING (stem)
"""

CORPUS_STEM_MAP_SQL = PREPARED_CTES_SQL + """
, u AS (SELECT list_filter(w, lambda x: NOT list_contains(stops.s, x)) AS t FROM words, stops),
o AS (SELECT unnest(t) AS token FROM u),
d AS (SELECT unnest(list_distinct(t)) AS token FROM u),
oc AS (SELECT token, count(*) AS occurrences FROM o GROUP BY token),
dc AS (SELECT token, count(*) AS documents FROM d GROUP BY token)
SELECT token, porter2(token), occurrences, documents FROM oc JOIN dc USING (token)
"""

FOLLOWUP_TEXT_PROFILE_SQL = PREPARED_CTES_SQL + """
SELECT label, count(*), avg(length(text)), avg(len(tokens)), max(len(tokens)),
       count(*) FILTER (WHERE len(tokens) = 0)
FROM prep GROUP BY label
"""
