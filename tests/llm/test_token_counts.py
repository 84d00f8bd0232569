"""Token counts: spliced chunks equal the whole text's encoding."""

import os
import random

import pytest

from sprintlens.llm.token_counts import MODEL_FILE, Counter, count_tokens


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


@pytest.mark.parametrize("chunk, overlap", [(40, 4), (64, 16), (300, 1)])
def test_chunks_give_the_count_of_the_whole_text(model, chunk, overlap):
    rng = random.Random(chunk)
    parts = ["the ", "  ", "\n", "übergröße", "日本語", "aaaaaaaaaaaaaaaaaaaa", "<s>", "▁", "\t", " x", "🙂", "\x00", "ing", ". ", "=" * 30]
    counter, whole = Counter(model, chunk, overlap), Counter(model)
    for _ in range(60):
        text = "".join(rng.choices(parts, k=rng.randint(1, 200)))
        assert counter.count_all([text]) == whole.count_all([text])


def test_text_without_any_stable_boundary(model):
    text = "=" * 1000
    assert Counter(model, 50, 4).count_all([text]) == Counter(model).count_all([text])


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, 5), (2, "", 6), (3, "one two", 7), (3, "one two", 7)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"))
    assert sorted((r["doc"]["doc_id"], r["doc"]["n_tokens"], r["n_tokens"]) for r in found.collect()) == [
        (1, 5, 0), (2, 6, 0), (3, 7, 2), (3, 7, 2)]
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
