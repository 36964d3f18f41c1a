"""Prefix encoding, hard negatives and conversation repair against plain versions of each."""

from __future__ import annotations

import heapq
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reachwise.llm import conversation_repair as cr
from reachwise.llm import hard_negatives, prefix_encoding


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def reference(vocabulary):
    encoder = prefix_encoding.encoder(vocabulary)
    return tiktoken.Encoding("plain", pat_str=prefix_encoding.SPLIT.pattern, mergeable_ranks=encoder.ranks, special_tokens={})


def made_text(rng: random.Random, length: int) -> str:
    return "".join(rng.choice(" aeinrstl'\n\té中🙂19.!") for _ in range(length))


def test_tokens_equal_those_of_plain_merging(vocabulary, reference):
    encoder, rng = prefix_encoding.encoder(vocabulary), random.Random(1)
    known = list(encoder.ranks)
    texts = [made_text(rng, n % 60) for n in range(1500)]
    texts += [b"".join(rng.choices(known, k=6)).decode("utf-8", "replace") for _ in range(1500)]
    texts += ["a" * 3000, " " * 500 + "x", "ab" * 2000, "<|endoftext|>", "it's we'll 'tis"]
    for text in texts:
        ids = list(encoder.encode(text))
        assert ids == reference.encode_ordinary(text) and encoder.decode(ids) == text.encode()


@pytest.mark.parametrize("window", [3, 40])
def test_long_texts_are_split_alike_in_windows(window):
    text = made_text(random.Random(2), 3000) + " " * 200 + "a" * 300
    assert list(prefix_encoding.pieces(text, window)) == prefix_encoding.SPLIT.findall(text)


def test_edits_and_appends_keep_tokens_exact(vocabulary, reference):
    rng = random.Random(3)
    for n in range(300):
        text = prefix_encoding.EditableText(prefix_encoding.encoder(vocabulary), made_text(rng, 30))
        for _ in range(4):
            start = rng.randint(0, len(text.text))
            end = min(len(text.text), start + rng.choice((0, 0, 1, 6)))
            expected = text.text[:start] + (new := made_text(rng, rng.randint(0, 5))) + text.text[end:]
            text.replace(start, end, new)
            text.append(more := rng.choice(("", "x", " ", "'", "l", " b")))
            assert text.text == expected + more and text.ids() == reference.encode_ordinary(text.text)


def test_documents_round_trip(spark, docs, empty, rows, vocabulary, reference):
    encoded = prefix_encoding.encode(docs.union(docs.where("doc_id = 3")), vocabulary)
    got = encoded.withColumn("bytes", prefix_encoding.decode(F.col("ids"), vocabulary)).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows) + 1
    for r in got:
        assert r.ids == reference.encode_ordinary(texts[r.doc_id]) and bytes(r.bytes) == texts[r.doc_id].encode()
    assert prefix_encoding.encode(empty, vocabulary).count() == 0


@pytest.mark.parametrize("width,size", [(1, 10), (64, 300), (2500, 40), (5, 1 << 25)])
def test_scores_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-size, size, (7, width)), rng.integers(-size, size, (30, width))
    assert (hard_negatives.exact_scores(a, b) == a @ b.T).all()


@pytest.mark.parametrize("block", [16, 1 << 15])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(160, 8)) / 2).astype(np.float32)
    vectors[60:110] = vectors[60]
    rows = [(n, int(rng.integers(3)), v.tolist()) for n, v in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 8), (700, None, [1.0] * 8), (710, 1, None), (720, 1, [float("nan")] * 8), (730, 1, [None] * 8),
           (740, 2, [float("inf")] * 8), (750, 2, [3e38] * 8), (160, 1, [1.0, -2.0]), (170, 2, []), rows[0], rows[61], rows[61]]
    schema = "vec_id long, label int, embedding array<float>"
    table = spark.createDataFrame(rows + odd, schema).withColumns({"q": F.lit(1), "rank": F.lit("x")})
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    known = {n: (label, np.floor(256 * np.resize(np.array(v + [0.0] * 8), 8).astype(float)).astype(int)) for n, label, v in [*rows, odd[7], odd[8]]}
    want = []
    for anchor in range(0, 180, 10):
        label, vector = known[anchor]
        score = {n: int(v @ vector) for n, (_, v) in known.items() if n != anchor}
        order = sorted(score, key=lambda n: (-score[n], n))
        for positive in [n for n in order if known[n][0] == label][:5]:
            fit = [n for n in order if known[n][0] != label and 50 * score[positive] <= 100 * score[n] <= 95 * score[positive]]
            want += [(anchor, positive, k, n, score[positive], score[n]) for k, n in enumerate(fit[:3], 1)]
    assert len(want) > 50 and sorted(got) == sorted(want)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).count() == 0


def plain_edits(initials: str, found: list[str]) -> tuple[int, str]:
    """The cheapest edits by trying all of them in order of cost and alphabet."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        if at == len(initials) and out[-1:] in ("", "a"):
            return cost, audit
        if (at, out[-1:]) in done:
            continue
        done.add((at, out[-1:]))
        steps = [("I", 2, 0, r) for r in "ua"]
        if at < len(initials):
            steps.append(("D", 3, 1, ""))
            if found[at] in ("", "truncated"):
                extra = found[at] == "truncated"
                steps += [("K", extra, 1, initials[at]), *(("R", 2 + extra, 1, r) for r in "ua")]
        for edit, more, taken, role in steps:
            if edit == "D" or role and (out[-1:] + role) in ("s", "u", "su", "ua", "au"):
                heapq.heappush(queue, (cost + more, audit + edit, at + taken, out + role))


def test_cheapest_edits_match_plain_search():
    rng = random.Random(4)
    cases = [p for n in range(5) for p in itertools.product("sua", repeat=n)]
    cases += [tuple(rng.choices(("s", "u", "a", "t", ""), (1, 5, 5, 1, 1), k=rng.randint(5, 12))) for _ in range(400)]
    for initials in cases:
        found = rng.choices(("", "truncated", "blank", "duplicate"), (6, 2, 1, 1), k=len(initials))
        assert cr.cheapest_edits(list(initials), found) == plain_edits(initials, found), (initials, found)


def test_long_conversations_are_repaired():
    initials = list("ua" * 4000)
    del initials[777::1000]
    cost, audit = cr.cheapest_edits(initials, [""] * len(initials))
    assert cost == 16 and len(audit) >= len(initials)


def test_conversations_with_every_fault(spark):
    # Conversations made up for the test.
    schema = "conv_id long, turn long, role string, text string, gaps string"
    turns = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Why?", ""), (1, 3, "assistant", "Because", ""), (1, 3, "assistant", "Because", ""),
             (1, 6, "user", " \n", ""), (2, None, "user", "Hi.", ""), (2, None, "user", "Oh.", ""), (3, 4, None, None, ""), (None, 1, "assistant", "Yes.", "")]
    got = {r.conv_id: r for r in cr.repair(spark.createDataFrame(turns, schema)).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(got[1]) == (3, 1, 1, 1, 1, 7, "KKKDD")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "Because")]
    assert counts(got[2]) == (0, 0, 0, 0, 1, 2, "KR") and [t.role for t in got[2].repaired] == ["user", "assistant"]
    assert counts(got[3]) == (0, 1, 0, 0, 0, 3, "D") and got[3].repaired == []
    assert counts(got[None])[5:] == (2, "IK")
    assert cr.repair(spark.createDataFrame([], schema)).count() == 0
