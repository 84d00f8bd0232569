"""Token ids in binary files: frequency-ranked, byte-aligned, with separate control bytes.

Documents are sorted by id into shards and encoded in blocks.  Each block ranks
its token ids by frequency and writes a rank in one to four bytes, least
significant byte first.  The byte counts stand apart in control bytes, two bits
for each id, so a reader looks up four lengths at once in a 256-row table and
gathers all ids of a block with numpy.

A file is Parquet with one row for each block, so it can be written to and read
from any store that Spark reaches, and a failed task leaves no partial file.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.common import output_path, scan, ship_package, uuid

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Ids after which a block is closed; a document is never split.
BLOCK_IDS = 1 << 20
#: Encoded words a worker remembers; those not met again among the last half of them are forgotten.
_CACHE_WORDS = 800_000
#: Characters of a long text that are cut into words at once.
_STEP = 1 << 20

_BLOCKS = ("shard int, block int, start long, doc_ids array<long>, lengths array<long>, "
           "ranked_ids binary, control binary, data binary")
_DOCUMENTS = "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"

#: A word of Latin letters with at most one space before it, which is never split further.
_plain_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: Pieces that are never joined: plain words, unless an apostrophe or a letter beyond the plain ones follows, single line breaks,
#: and what white space separates.
_chunks = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\s!-&(-@\[-`{-~]|$)|\n(?=\S)|\s*+\S++|\s++").findall
_next_cut = re.compile(r"(?<=\S)(?=\s)").search
#: White space to Python but not to tokenizers.
_DISPUTED = "\x1c\x1d\x1e\x1f"


def _cuts_before_space(definition: dict) -> bool:
    """Whether the tokenizer never joins a character with white space that follows it."""
    split, added = definition.get("pre_tokenizer") or {}, definition.get("added_tokens") or []
    return (
        definition.get("normalizer") is None
        and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in added)
    )


def _coded(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Pieces(dict):
    """The ids of pieces of text, each learnt when it is first asked for.

    Plain words go straight to the model, which is faster than the whole tokenizer.
    """

    def __init__(self, tokenizer):
        self._tokenizer, self._tokenize, self._older = tokenizer, tokenizer.model.tokenize, {}
        #: How the model spells single bytes: as themselves where they are printable, else from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = iter(range(0x100, 0x200))
        self._spelling = {b: b if b in printable else next(other) for b in range(256)}
        self._space = chr(self._spelling[32])

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None and _plain_word(piece):
            if piece.isascii():  # only the space is spelt otherwise
                spelt = self._space + piece[1:] if piece[0] == " " else piece
            else:
                spelt = piece.encode().decode("latin-1").translate(self._spelling)
            ids = _coded([t.id for t in self._tokenize(spelt)])
        elif ids is None:
            ids = self.whole(piece)
        self[piece] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return _coded(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def forget(self) -> None:
        """Keep only what is asked for again before the next call."""
        self._older = dict(self)
        self.clear()


class Encoder:
    """Encodes texts as little-endian 32-bit ids, remembering the words it has seen.

    A byte-level tokenizer splits every text where white space follows another
    character, and where letters end, so each word (with the space before it) can
    be encoded alone.  Other tokenizers, and texts with characters whose class is
    disputed, are encoded whole.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self._by_word = _cuts_before_space(json.loads(definition))
        self._pieces = _Pieces(Tokenizer.from_buffer(definition))

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if not self._by_word or any(c in text for c in _DISPUTED):
            return np.frombuffer(self._pieces.whole(text), "<u4")
        parts, at = [], 0
        while at < len(text):
            cut = _next_cut(text, at + _STEP) if len(text) - at > _STEP else None
            end = cut.start() if cut else len(text)
            if len(self._pieces) > _CACHE_WORDS // 2:
                self._pieces.forget()
            parts.append(b"".join(map(self._pieces.__getitem__, _chunks(text[at:end]))))
            at = end
        return np.frombuffer(parts[0] if len(parts) == 1 else b"".join(parts), "<u4")


@lru_cache(maxsize=2)
def encoder(definition: bytes) -> Encoder:
    """The worker's encoder for a tokenizer file's content."""
    return Encoder(definition)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by rank, the control bytes and the data bytes of ``ids``, which lie within a vocabulary."""
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    ranked = distinct[np.argsort(-counts[distinct], kind="stable")].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[ranked] = np.arange(len(ranked))
    ranks = rank[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[:len(ids)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = ranks.view(np.uint8).reshape(-1, 4)[used]
    return ranked.tobytes(), control.tobytes(), data.tobytes()


#: For each control byte, how many data bytes its four ids take.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def unpack(ranked_ids: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    source = np.frombuffer(data, np.uint8)
    ranks = source[starts].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= source[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ranked_ids, "<u4")[ranks]


def _blocks(encoded: Iterable[tuple[int | None, np.ndarray]], shard: int) -> Iterator[pd.DataFrame]:
    block, start, ids, doc_ids = 0, 0, [], []

    def close() -> pd.DataFrame:
        row = (shard, block, start, doc_ids, [len(x) for x in ids], *pack(np.concatenate(ids)))
        return pd.DataFrame([row], columns=["shard", "block", "start", "doc_ids", "lengths", "ranked_ids", "control", "data"])

    held = 0
    for doc_id, found in encoded:
        ids.append(found)
        doc_ids.append(doc_id)
        held += len(found)
        if held >= BLOCK_IDS:
            yield close()
            block, start, held, ids, doc_ids = block + 1, start + held, 0, [], []
    if ids:
        yield close()


def write_token_files(docs: DataFrame, path: str, definition: bytes, end_id: int = END_ID) -> None:
    """Write the ids of every text of ``docs`` in ascending ``doc_id`` order.

    ``definition`` is the content of a ``tokenizers`` JSON file.  Each document
    ends with ``end_id``; a null or empty text is that id alone.  Rows without
    an id come first, and repeated rows are written as often as they occur.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(content.value)
        end = np.array([end_id], "<u4")
        encoded = ((None if pd.isna(i) else int(i), np.concatenate((own.encode(t), end)))
                   for batch in batches for i, t in zip(batch["doc_id"], batch["text"]))
        yield from _blocks(encoded, TaskContext.get().partitionId())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInPandas(encode, _BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: where its ids start, how many they are and their checksum."""
    ship_package(spark)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    totals = blocks.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    totals = totals.groupBy("shard").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = np.cumsum(row.lengths)
                ids = unpack(row.ranked_ids, row.control, row.data, int(ends[-1]))
                starts = ends - row.lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pd.DataFrame({"shard": row.shard, "doc_id": pd.array(row.doc_ids, "Int64") if None in list(row.doc_ids) else row.doc_ids,
                                    "start": starts + row.start, "n_tokens": row.lengths, "ids_crc32": sums})

    found = blocks.mapInPandas(decode, _DOCUMENTS)
    return found.join(totals.select("shard", before.alias("before")), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return what the files hold."""
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        definition = f.read()
    path = output_path(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_token_files(docs, path, definition)
    return read_token_files(spark, path)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token files and report each one's place and checksum."""
    return token_file_index(scan(spark, folder, "documents").select("doc_id", "text"))
