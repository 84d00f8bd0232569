"""SimHash values and groups against plain implementations, and odd rows."""

import random
import re

import pytest
import xxhash

from sprintlens.llm.simhash import components, keep_one_per_group, near_duplicate_groups, near_links, simhash


def plain_simhash(text: str | None, n: int = 3) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_follows_its_definition(spark):
    rng = random.Random(2)
    pool = ["A", "é", "b c", "\x1c", " ", "word,", "日本"]
    for _ in range(200):
        text = "".join(rng.choice(pool) + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(rng.randint(0, 9)))
        assert simhash(text) == plain_simhash(text)
    assert simhash(None) == simhash("") == simhash(" \n") == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_components_equal_those_of_all_pairs(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:25]:
        for _ in range(4):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), bits)
    found = {r["fp"]: r["root"] for r in components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "a"), (9, text + " more", "b"), (9, text + " more", "b"), (7, None, "c"), (3, "", "d"), (None, text, "e"), (11, "one two", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    near = bin(simhash(text) ^ simhash(text + " more")).count("1") <= 2
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, 5), (3, 3), (5, 5), (7, 3), *[(9, 5 if near else 9)] * 2, (11, 11)]
    kept = sorted(r["fp"] for r in keep_one_per_group(docs).collect())
    assert kept == ["a", *([] if near else ["b", "b"]), "d", "f"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0 and keep_one_per_group(docs.limit(0)).count() == 0


def test_rows_go_by_id_and_text_together(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(300)) for w in "ab")
    rows = [(1, text, "first"), (2, text, "copy"), (2, other, "alone"), (None, "no id at all", "x"), (None, "no id at all", "x"), (None, text, "copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string")
    assert sorted(r["version"] for r in keep_one_per_group(docs).collect()) == ["alone", "first", "x"]
