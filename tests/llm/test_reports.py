"""The reports over whole tables against plain Python, column by column."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from sprintlens.llm import fingerprints, line_runs, mixture, page_text, personal_data, simhash, token_counts, token_files, toxicity
from tests.llm.test_personal_data import plain_spans
from tests.llm.test_simhash import plain_simhash


@pytest.fixture(scope="module")
def docs(spark, sf0001) -> dict:
    return {r["doc_id"]: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def rows_of(report, spark, folder) -> dict:
    rows = report(spark, folder).collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_counts(spark, sf0001, docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, r in rows_of(token_counts.token_count_report, spark, sf0001).items():
        text = docs[i]["text"] or ""
        n = len(model.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 4096)


def test_page_texts(spark, sf0001):
    html = {r["page_id"]: (r["url"], r["html"]) for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    found = rows_of(page_text.page_text_report, spark, sf0001)
    assert found.keys() == html.keys()
    for i, r in found.items():
        assert (r["url"], r["n_chars"]) == (html[i][0], len(r["text"])) and r["text"] == page_text.main_text(html[i][1])
        assert all(line == " ".join(line.split()) != "" for line in r["text"].split("\n") if r["text"])


def test_token_files(spark, sf0001, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = rows_of(token_files.token_file_report, spark, sf0001), 0
    for i in sorted(docs):
        ids = np.array([*tokenizer.encode(docs[i]["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_fingerprints_of_edited_and_next_texts(spark, sf0001, docs):
    found, ids = rows_of(fingerprints.fingerprint_report, spark, sf0001), sorted(docs)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = docs[i]["text"] or "", docs[after]["text"] or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        own, other = fingerprints.fingerprint(text), fingerprints.fingerprint(changed)
        r = found[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (own.text(), other.text())
        assert r["near_edited"] == own.likeness(other) and r["near_next"] == own.likeness(fingerprints.fingerprint(following))


def test_line_runs_keep_documents_that_repeat_nothing(spark, sf0001, docs):
    found = rows_of(line_runs.line_run_report, spark, sf0001)
    assert found.keys() == docs.keys() and all(r["text"] == docs[i]["text"] for i, r in found.items() if not r["n_removed"])


def test_toxicity_scores(spark, sf0001, docs):
    found = rows_of(toxicity.toxicity_report, spark, sf0001)
    assert found.keys() == docs.keys()
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)


def test_near_duplicates(spark, sf0001, docs):
    prints = {i: plain_simhash(r["text"]) for i, r in docs.items()}
    group = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for i in docs:
            least = min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed, group[i] = changed or least < group[i], min(least, group[i])
    assert {i: tuple(r)[1:] for i, r in rows_of(simhash.near_duplicate_report, spark, sf0001).items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in docs}


def test_mixed_sources(spark, sf0001, docs):
    found = rows_of(mixture.mixture_report, spark, sf0001)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for i, r in docs.items()}
    for source in {r["source"] for r in docs.values()}:
        own = [i for i in docs if docs[i]["source"] == source]
        assert {found[i]["source_size"] for i in own} == {sum(size[i] for i in own)}
        assert abs(sum(found[i]["taken"] for i in own) - found[own[0]]["target"]) <= max(size[i] for i in own)
        assert all(found[i]["size"] == size[i] and 0 <= found[i]["taken"] <= 2 * size[i] for i in own)


def test_personal_data(spark, sf0001, docs):
    for i, r in rows_of(personal_data.personal_data_report, spark, sf0001).items():
        spans = plain_spans(docs[i]["text"])
        listed = [f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(s[0] == n for s in spans) for n in range(4)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest() and {*listed} <= {*r["spans"].split(","), ""}
