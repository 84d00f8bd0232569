"""Corpus operators: stop words, stemming, term statistics and vectors.

Token arrays stay inside each document row wherever possible, so counting
per document needs no shuffle.  Corpus-wide statistics explode tokens and
aggregate them with map-side combining; only results whose size is bounded
by a parameter (a 30-term vocabulary, a 20-term top list) or by a fixed
reference table (the stop-word list) ever reach the driver.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.session import ship_package

def stop_term_list(stop_terms: DataFrame, column: str = "term") -> list[str]:
    """The stop-word table as a list: a fixed reference table that does not grow with the data."""
    words = stop_terms.where(F.col(column).isNotNull()).select(column).distinct()
    return sorted(r[0] for r in words.collect())


def remove_stopwords(tokens: Column, words: list[str]) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def _stem_batch(tokens: pa.Array) -> pa.Array:
    from sprintlens.functions.stemmer import stem

    first, last = tokens.offsets[0].as_py(), tokens.offsets[-1].as_py()
    words = tokens.values.slice(first, last - first).dictionary_encode()
    stems = pa.array([None if w is None else stem(w) for w in words.dictionary.to_pylist()], pa.string())
    return pa.ListArray.from_arrays(pc.subtract(tokens.offsets, first), stems.take(words.indices), mask=tokens.is_null())


def _stem_words(words: pd.Series) -> pd.Series:
    from sprintlens.functions.stemmer import stem

    return words.map(lambda w: None if w is None else stem(w))


def stem_tokens(df: DataFrame, tokens: Column) -> Column:
    """Porter2-stem every token of an array column on the executors.

    Runs on Arrow batches: each distinct word of a batch is stemmed once and
    put back by its index, so no Python object is made for its repeats.  The
    stemmer also keeps a per-worker cache of the words it has seen.
    """
    ship_package(df.sparkSession)
    # Declared nondeterministic so that the optimizer never copies the UDF
    # into an inferred filter below a repartition, which would stem twice.
    udf = F.arrow_udf(_stem_batch, T.ArrayType(T.StringType())).asNondeterministic()
    return udf(tokens)


def stem_column(df: DataFrame, word: Column) -> Column:
    """Porter2 stem of a single-word string column."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(_stem_words, T.StringType()).asNondeterministic()
    return udf(word)


def term_statistics(df: DataFrame, tokens: str, term: str = "term") -> DataFrame:
    """Per distinct token: total occurrences and number of rows containing it.

    Each row emits ``(token, 1, 0)`` for every token and ``(token, 0, 1)`` for
    every distinct token in one explode, and one aggregation sums both, so
    the input is read once.
    """
    hits = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("t"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("t"), F.lit(0).alias("o"), F.lit(1).alias("d"))),
    )
    return df.select(F.explode(hits).alias("__h")).groupBy(F.col("__h.t").alias(term)).agg(
        F.sum("__h.o").cast("long").alias("occurrences"),
        F.sum("__h.d").cast("long").alias("documents"),
    )


def top_k(counts: DataFrame, term: str, count: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``count``, ties by ``term`` in byte order, ranked 1..k.

    Planned as a take-ordered (a bounded top-k per partition, then a merge),
    and the rank is numbered over those ``k`` rows only.
    """
    top = counts.orderBy(F.desc(count), F.asc(term)).limit(k)
    w = Window.orderBy(F.desc(count), F.asc(term))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    return F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda x, i: F.concat(x, F.lit(" "), F.element_at(tokens, i + 2)),
    )


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Every token followed by every adjacent pair."""
    return F.concat(tokens, bigrams(tokens))


def fit_vocabulary(df: DataFrame, tokens: str, max_features: int = 30) -> DataFrame:
    """The ``max_features`` most frequent terms, indexed in ascending byte order.

    Returns ``term``, ``term_index``, ``total_count`` and ``documents``.
    """
    stats = term_statistics(df, tokens)
    top = stats.orderBy(F.desc("occurrences"), F.asc("term")).limit(max_features)
    w = Window.orderBy("term")
    return top.select(
        "term",
        (F.row_number().over(w) - 1).cast("int").alias("term_index"),
        F.col("occurrences").alias("total_count"),
        "documents",
    )


def collect_vocabulary(vocab: DataFrame, max_features: int) -> list[tuple[str, int, int]]:
    """The fitted vocabulary as ``(term, index, documents)`` in index order.

    The vocabulary is bounded by ``max_features``, which is checked here.
    """
    rows = vocab.select("term", "term_index", "documents").orderBy("term_index").collect()
    if len(rows) > max_features:
        raise ValueError("vocabulary larger than max_features")
    return [(r["term"], r["term_index"], r["documents"]) for r in rows]


def with_counts(df: DataFrame, tokens: str, terms: list[str], out: str, vectors: bool = False) -> DataFrame:
    """Add ``out``: counts of each vocabulary term in ``tokens``, in vocabulary order.

    Uses MLlib's count vectoriser with a fixed vocabulary, which counts with
    a hash lookup per token on the JVM.  With ``vectors`` the result stays a
    sparse vector, where there is a vocabulary, and is an array otherwise.
    """
    if not terms:
        return df.withColumn(out, F.array().cast("array<double>"))
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="__cv")
    return model.transform(df).withColumn(out, F.col("__cv") if vectors else vector_to_array("__cv")).drop("__cv")


def with_tfidf(
    df: DataFrame, tokens: str, terms: list[str], idf: list[float], out: str, vectors: bool = False
) -> DataFrame:
    """Add ``out``: the L2-normalised ``count x idf`` of each vocabulary term, all zeros when no term occurs.

    Works on sparse vectors, so time follows the terms in a document and not
    the size of the vocabulary.  ``vectors`` is as in :func:`with_counts`.
    """
    if not terms:
        return df.withColumn(out, F.array().cast("array<double>"))
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="__cv")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="__cv", outputCol="__weighted")
    normalise = Normalizer(p=2.0, inputCol="__weighted", outputCol="__unit")
    unit = normalise.transform(weigh.transform(counter.transform(df)))
    return unit.withColumn(out, F.col("__unit") if vectors else vector_to_array("__unit")).drop("__cv", "__weighted", "__unit")


def tfidf_array(counts: Column, idf: list[float]) -> Column:
    """L2-normalised ``count x idf`` per document; all zeros when no term occurs."""
    raw = F.zip_with(counts, F.array(*[F.lit(float(v)) for v in idf]), lambda c, w: c * w)
    norm = F.sqrt(F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(raw, lambda x: x / norm)).otherwise(F.transform(raw, lambda x: x * 0.0))


def smoothed_idf(n_documents: int, document_frequency: list[int]) -> list[float]:
    """``ln((1 + N) / (1 + df)) + 1`` per term."""
    import math

    return [math.log((1 + n_documents) / (1 + d)) + 1.0 for d in document_frequency]


def long_table(df: DataFrame, ids: list[str], values: Column, terms: list[str], value_name: str) -> DataFrame:
    """Sparse long form of a per-document array: one row per nonzero entry.

    Returns ``ids``, ``term``, ``term_index`` and ``value_name``.
    """
    vocab = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    out = df.select(*ids, F.posexplode(values).alias("term_index", value_name)).where(F.col(value_name) != 0)
    return out.withColumn("term", F.element_at(vocab, F.col("term_index") + 1)).withColumn(
        "term_index", F.col("term_index").cast("int")
    )
