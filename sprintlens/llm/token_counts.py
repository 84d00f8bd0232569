"""Exact token counts with a SentencePiece model, for texts of any length.

A huge text is encoded in overlapping chunks.  Two neighbouring encodings are
spliced at a token boundary that both have in their overlap and that is proven
stable: no piece of the vocabulary holds the two characters that meet there, so
no merge can ever cross it and either side is encoded as if it stood alone.
Where the overlap has no such boundary, it is doubled until it has one or the
text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, ship_package

MODEL_FILE = "piece_bpe_32k.model"
LIMIT = 4096
#: Characters encoded at once, and how many of them the next chunk encodes again.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
_SPACE = "▁"


class Counter:
    """Counts a text's tokens, chunk by chunk where it is long."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._chunk, self._overlap = chunk, overlap
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())
                  if not (self._model.is_control(i) or self._model.is_byte(i) or self._model.is_unknown(i))]
        #: Character pairs inside some piece; a boundary between any other pair is stable.
        self._joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        #: A character that no piece holds.  Put before an inner chunk, it keeps the space that the
        #: model adds in front of every text away from the chunk.
        known = set().union(*pieces)
        self._guard = next(c for c in map(chr, range(1, 0x3000)) if c not in known and not c.isspace())

    def count_all(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self._chunk else "" for t in texts]
        counts = [len(ids) for ids in self._model.encode(short, num_threads=1)]
        return [n if len(t) <= self._chunk else self._count_long(t) for n, t in zip(counts, texts)]

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of ``text[begin:end]`` start, as places in ``text``.

        A character that is spelt out in bytes starts several tokens at one place.
        """
        guard = self._guard if begin else ""
        chunk = guard + text[begin:end]
        coded = np.frombuffer(chunk.encode(), np.uint8)
        characters = np.flatnonzero(coded & 0xC0 != 0x80)  # the model gives places in bytes
        places = [p.begin for p in self._model.encode(chunk, return_type="proto").pieces]
        starts = np.searchsorted(characters, places, side="right") - 1 - len(guard)
        return (starts[starts >= 0] + begin).tolist()

    def _stable(self, text: str, at: int) -> bool:
        pair = text[at - 1:at + 1].replace(" ", _SPACE)
        return len(pair) == 2 and pair not in self._joined

    def _count_long(self, text: str) -> int:
        total, cut = 0, 0  # all tokens that start before the cut are counted
        end = self._chunk
        starts = self._starts(text, 0, end)
        while end < len(text):
            overlap = self._overlap
            splice = None
            while splice is None:
                begin = max(cut, end - overlap)
                next_end = min(begin + overlap + self._chunk, len(text))
                after = self._starts(text, begin, next_end)
                common = set(starts).intersection(after)
                splice = next((p for p in range(end - 1, begin, -1) if p in common and self._stable(text, p)), None)
                if splice is None and begin == cut:
                    splice = cut  # the new chunk starts at a stable boundary and takes the place of the old one
                overlap *= 2
            total += sum(cut <= p < splice for p in starts)
            cut, starts, end = splice, after, next_end
        return total + sum(p >= cut for p in starts)


@lru_cache(maxsize=2)
def counter(model: bytes) -> Counter:
    """The worker's counter for a model file's content."""
    return Counter(model)


def token_count(text: Column, model: bytes, spark: SparkSession) -> Column:
    """The tokens of a text column without added begin and end tokens; 0 for a missing text."""
    ship_package(spark)
    content = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(counter(content.value).count_all(["" if t is None else t for t in texts]), dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long").asNondeterministic()(text)


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with its ``n_tokens``.

    ``docs`` needs a column ``text``.  Null and empty texts have no tokens, and
    repeated rows get equal counts.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    return docs.select(F.struct("*").alias("doc"), token_count(F.col("text"), model, docs.sparkSession).alias("n_tokens"))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4096."""
    docs = scan(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"))
