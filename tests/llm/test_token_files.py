"""Token files: exact round trips, file layout, and odd rows."""

import os
import random
import zlib

import numpy as np
import pytest

from sprintlens.llm import token_files
from sprintlens.llm.token_files import Encoder, TOKENIZER_FILE, pack, read_token_files, unpack, write_token_files


@pytest.fixture(scope="module")
def definition() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        return f.read()


@pytest.mark.parametrize("top, n", [(3, 1), (300, 5000), (1 << 17, 70_001), (1 << 25, 9)])
def test_packed_ids_come_back(top, n):
    ids = (np.random.default_rng(n).pareto(0.5, n) % top).astype("<u4")
    assert np.array_equal(unpack(*pack(ids), n), ids)


def test_frequent_ids_take_one_byte():
    ids = np.array([70_000] * 1000 + list(range(300)), "<u4")
    ranked, control, data = pack(ids)
    assert np.frombuffer(ranked, "<u4")[0] == 70_000 and len(control) == 325 and len(data) == 1300 + 301 - 256


def test_words_encoded_alone_equal_the_whole_text(definition, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "_STEP", 50)
    whole, own, rng = Tokenizer.from_buffer(definition), Encoder(definition), random.Random(4)
    parts = ["it's", " ", "so", ",", ".", ".\n", "a, b.c", "w***", "w_3x", "ß&o", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", " ", "!!", "<|endoftext|>", "don't ", "日本", "🙂", "a1b2", "'", "é", "x" * 70, "Über", " ñandú"]
    for _ in range(800):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        assert own.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_files_hold_every_row_in_order(spark, definition, tmp_path, monkeypatch):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["one", "two", "three"], k=rng.randint(0, 30))), i) for i in range(300)]
    rows += [(None, "no id", 0), (7, None, 0), (7, None, 0), (1000, "", 0)]
    rng.shuffle(rows)
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start int"), path, definition)
    encode = Encoder(definition).encode
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = np.append(encode(text), 0).astype("<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1]) == want


def test_empty_table(spark, definition, tmp_path):
    path = str(tmp_path / "none")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, definition)
    assert read_token_files(spark, path).count() == 0
