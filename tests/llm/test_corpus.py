"""Mixing, sharding, exact and near duplicates, and the pipeline, against plain Python."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reachwise.llm import mixing, repeated_text, sharding, simhash
from reachwise.llm.suffix_order import sort_suffixes
from tests.llm.conftest import prose


def test_mix_meets_targets_and_limits(docs, empty, rows):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        assert r["size"] == len((r.doc.text or "").encode().split()) and r.taken <= 3 * r["size"]
        assert r.taken == len(r.positions) * r["size"] and all(0 <= p <= 1 for p in r.positions)
        sizes[r.doc.source] += r["size"]
        taken[r.doc.source] += r.taken
        target[r.doc.source] = r.target
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    longest = max(r["size"] for r in got)
    for source, wanted in target.items():
        assert wanted <= 3 * sizes[source] + 1e-6 and abs(taken[source] - wanted) <= longest / 2 + 1
    assert mixing.mix(empty).count() == 0
    assert mixing.training_order(mixing.mix(docs)).columns == docs.columns


def test_positions_invert_the_demand(spark):
    weights = [3.0, 1.0, 0.0]
    demand = mixing.cumulative_demand(weights)
    df = spark.range(101).select((F.col("id") / 100).alias("s"))
    array = lambda v: F.array(*map(F.lit, v))
    for r in df.select("s", mixing.progress_at(F.col("s"), array(weights), array(demand), 3).alias("t")).collect():
        at = np.linspace(0, r.t, 20001)
        assert abs(np.trapezoid(np.interp(at, [0, 0.5, 1], weights), at) / demand[-1] - r.s) < 1e-3


def test_smallest_capacity_matches_all_partitions():
    rng = random.Random(5)
    for _ in range(60):
        sizes, shards = [rng.randint(0, 9) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        if not sum(sizes):
            continue

        def best(at: int, left: int) -> int:
            if left == 1:
                return sum(sizes[at:])
            return min(max(sum(sizes[at:k]), best(k, left - 1)) for k in range(at, len(sizes) + 1))

        of = sharding.cut(np.array(sizes), shards)
        assert sorted(of) == list(of) and of.max() < shards
        assert np.bincount(of, weights=sizes).max() == best(0, shards) == sharding.smallest_capacity(np.array(sizes), shards)


def test_shards_keep_equal_texts_and_number_rows(docs, empty, rows):
    got = sharding.sharded(docs, 4).collect()
    assert len(got) == len(rows) and "size" in got[0]
    places, slots = {}, collections.defaultdict(list)
    for r in got:
        assert places.setdefault(r.text or "", r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(empty).count() == 0


def test_shards_keep_the_training_order(spark, tmp_path):
    texts = [(n, prose(n, 30), "ab"[n % 2]) for n in range(300)]
    mixed = mixing.mix(spark.createDataFrame(texts, "doc_id long, text string, source string")).checkpoint()
    uses = mixed.select("doc.doc_id", F.explode("positions").alias("position")).collect()
    positions = collections.defaultdict(list)
    for r in sorted(uses, key=lambda r: r.position):
        positions[r.doc_id].append(r.position)
    assert max(map(len, positions.values())) > 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, as from a large table
    mixing.training_order(mixed).write.option("maxRecordsPerFile", 20).parquet(f"{tmp_path}/mixed")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    placed = corpus_pipeline.shard(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    assert len(placed) == len(uses)
    slots, reached = collections.defaultdict(list), collections.defaultdict(float)
    for r in sorted(placed, key=lambda r: (r.shard, r.slot)):
        slots[r.shard].append(r.slot)
        position = positions[r.doc_id].pop(0)
        assert position >= reached[r.shard]
        reached[r.shard] = position
    assert all(s == list(range(len(s))) for s in slots.values())


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(100):
        strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.choice([0, 3, 8, 45, 60]))) for _ in range(rng.randint(0, 20))]
        strings += [b"x" * 50 + s for s in strings] + [s[:-1] for s in strings]
        assert [strings[i] for i in sort_suffixes(strings)] == sorted(strings)


@pytest.mark.parametrize("part_bytes", [24_000_000, 9_000])
def test_repeated_text_matches_brute_force(spark, rows, empty, monkeypatch, part_bytes):
    monkeypatch.setattr(repeated_text, "PART_BYTES", part_bytes)
    shared = prose(50, 60)
    more = [(100 + n, prose(60 + n, 30 * (n % 3)) + shared[n : 250 + 7 * n] + prose(80 + n, 20), None, None, 0, "") for n in range(15)]
    table = [*rows, *more, rows[10]]
    got = {r.doc_id: r for r in repeated_text.deduplicate(spark.createDataFrame(table, "doc_id long, text string, l string, s string, size int, doc string").repartition(4)).collect()}
    assert_first_kept(got, table)
    assert repeated_text.deduplicate(empty).count() == 0


def test_common_phrase_is_compared_in_small_groups(spark, monkeypatch):
    compare = repeated_text.repeated_strings

    def few(texts, regions):
        assert np.unique(regions["gram"], return_counts=True)[1].max(initial=0) < 32
        return compare(texts, regions)

    monkeypatch.setattr(repeated_text, "repeated_strings", few)
    monkeypatch.setattr(repeated_text, "SAMPLED", 1, raising=False)
    monkeypatch.setattr(repeated_text, "SINGLED", 50, raising=False)
    phrase = prose(50, 60)[:90]
    table = [(n, prose(100 + n, 40) + phrase + prose(500 + n % 150, 9)[: 5 + n % 40] + prose(900 + n, 40)) for n in range(300)]
    table.append(table[7])
    got = repeated_text.deduplicate(spark.createDataFrame(table, "doc_id long, text string").repartition(4)).collect()
    assert len(got) == len(table) and sum(len(r.starts) for r in got) > 100
    assert_first_kept({r.doc_id: r for r in got}, table)


def assert_first_kept(got: dict, table: list[tuple]) -> None:
    """Compare with a search of every 100-byte string among all earlier ones."""
    seen = set()
    for doc_id, text in sorted({(r[0], r[1] or "") for r in table}):
        raw = text.encode()
        marks = bytearray(len(raw))
        for start in range(len(raw) - 99):
            string = raw[start : start + 100]
            if string in seen:
                marks[start : start + 100] = b"\1" * 100
            seen.add(string)
        r = got[doc_id]
        removed = bytearray(len(raw))
        for a, b in zip(r.starts, r.ends):
            removed[a:b] = b"\1" * (b - a)
        assert removed == marks and r.n_bytes == len(raw)
        assert bytes(r.kept) == bytes(c for c, m in zip(raw, marks) if not m)
        assert all(a > b for a, b in zip(r.starts[1:], r.ends))


def test_fingerprints_and_groups_match_brute_force(spark, docs, empty, rows):
    def plain(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: plain(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (p, group[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(empty).count() == 0
    nameless = docs.withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id")))
    assert simhash.keep_first(docs).columns == docs.columns
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == set(group.values())
    assert simhash.keep_first(nameless).where("doc_id is null").count() == 6


def test_documents_that_share_only_an_id_all_stay(spark):
    texts = [(1, prose(1, 40)), (1, prose(2, 40)), (1, prose(2, 40)), (2, prose(3, 40)), (3, prose(2, 40)), (0, prose(3, 40))]
    kept = simhash.keep_first(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted({texts[0], texts[1], texts[5]})


@pytest.mark.parametrize("labels", ["lang", "cast(null as string)", None])
def test_pipeline_keeps_clean_documents(spark, tmp_path, labels):
    words = {"one": "ing", "two": "keit"}
    made = [(n, " ".join(w + end for w in prose(n, 60).split()), lang, "a") for n, (lang, end) in enumerate(list(words.items()) * 40)]
    odd = [(200, made[4][1], "one", "a"), (201, None, None, "a"), (202, "?!", None, None), (203, made[6][1], "one", "a")]
    table = spark.createDataFrame([*made, *odd], "doc_id long, text string, lang string, source string")
    table = table.limit(0) if labels is None else table.withColumn("lang", F.expr(labels))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, made[8][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns[:4] == table.columns and {"shard", "slot"} <= set(got.columns)
    ids = {r.doc_id for r in got.collect()}
    assert ids <= set(range(80)) - {8} and len(ids) >= (0 if labels is None else 77)


def test_close_fingerprints_are_all_linked():
    rng = np.random.default_rng(3)
    low = np.unique(rng.integers(0, 1 << 20, 400).astype(np.uint64))
    linked = {frozenset(p) for p in simhash.close_links(low, np.arange(len(low)))}
    part = list(range(len(low)))
    find = lambda x: x if part[x] == x else find(part[x])
    for a, b in map(tuple, linked):
        assert int(low[a] ^ low[b]).bit_count() <= 3
        part[find(a)] = find(b)
    for a in range(len(low)):
        for b in np.flatnonzero(np.bitwise_count(low ^ low[a]) <= 3):
            assert find(a) == find(int(b))


def test_long_posting_lists_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LONG", 200)
    rng = np.random.default_rng(5)
    alone = rng.integers(0, 1 << 32, 4000).astype(np.uint64) << np.uint64(32) | np.uint64(0xC0FFEE11)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(1000)], np.uint64)
    every = np.unique(np.concatenate([alone, alone[:1000] ^ flips]))
    prints = spark.createDataFrame([(int(p),) for p in every.view(np.int64)], "print long").repartition(4)
    assert simhash.posting_lists(prints).agg(F.max(F.size("prints"))).first()[0] <= 200
    part = {int(p): int(p) for p in every.view(np.int64)}
    find = lambda x: x if part[x] == x else find(part[x])
    for a, b in simhash.links(prints, 3).collect():
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
        part[find(a)] = find(b)
    for p in every:
        for other in every[np.bitwise_count(every ^ p) <= 3]:
            assert find(int(p.astype(np.int64))) == find(int(other.astype(np.int64)))
