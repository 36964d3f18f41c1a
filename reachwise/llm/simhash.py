"""SimHash near-duplicates through an inverted index over the fingerprints' bytes.

Fingerprints that differ in at most 3 of 64 bits differ in at most 3 of 8 bytes, so they
share at least 5 bytes in place. The index holds, for every fingerprint, 14 choices of four
byte positions, such that any 3 differing bytes leave one choice untouched. Within a posting
list the shared bytes are counted, pairs with fewer than 5 are left, and the rest is verified.
Long lists are first split by what close fingerprints share besides those four bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.common import map_texts, nested
from reachwise.llm.components import connected_components
from reachwise.session import materialize

SHINGLE = 3
DISTANCE = 3
BYTES = 8
#: The 14 sets of four byte positions whose numbers cancel out under exclusive or. Every three
#: positions lie in exactly one set, and the other four positions form a set too.
CHOICES = [c for c in itertools.combinations(range(BYTES), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
#: A posting list of more fingerprints is split.
LONG = 5000
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = iter(zip(*(words[k:] for k in range(size))) if len(words) >= size else [words])
    ones, count = np.zeros(64, np.int64), 0
    while part := list(itertools.islice(grams, 50_000)):
        hashes = np.fromiter(map(_hash, map(b" ".join, part)), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(part)
    return int.from_bytes(np.packbits(ones * 2 > count, bitorder="little").tobytes(), "little")


def close_links(prints: np.ndarray, ids: np.ndarray, distance: int = DISTANCE) -> Iterator[tuple[int, int]]:
    """Links that join each group of close fingerprints in a posting list, fewer than its length.

    Walks from fingerprint to fingerprint; whatever has been reached is not compared again, so
    a dense group costs little more than its length.
    """
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            differing = prints[left] ^ prints[at]
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            near = shared >= BYTES - distance
            near[near] = np.bitwise_count(differing[near]) <= distance
            for other in left[near]:
                yield int(ids[at]), int(ids[other])
            reached += left[near].tolist()
            left = left[~near]


def bits(places: Iterable[int]) -> int:
    """A signed 64-bit mask of the given bits."""
    return int(np.uint64(sum(1 << place for place in places)).astype(np.int64))


def masks() -> dict[int, list[int]]:
    """The mask of each choice of four bytes, with the 16 masks that split its long lists.

    Fingerprints that share those bytes and differ in at most 3 bits also share one of the
    other four bytes, and one quarter of the 24 bits then left. So no link is lost, and the
    18 bits that remain free bound the length of a list.
    """
    found = {}
    for choice in CHOICES:
        shared = [8 * byte + bit for byte in choice for bit in range(8)]
        finer = []
        for byte in set(range(BYTES)) - set(choice):
            more = shared + [8 * byte + bit for bit in range(8)]
            free = [place for place in range(64) if place not in more]
            finer += [bits(more + free[k : k + 6]) for k in range(0, 24, 6)]
        found[bits(shared)] = finer
    return found


def posting_lists(prints: DataFrame) -> DataFrame:
    """Lists of different fingerprints that share bits in place; every close pair is in at least one."""
    splits = {shared: F.array(*(F.lit(m).cast("long") for m in finer)) for shared, finer in masks().items()}
    finer = F.create_map(*itertools.chain(*((F.lit(shared), split) for shared, split in splits.items())))
    key = F.struct("mask", F.col("print").bitwiseAND(F.col("mask")).alias("bits")).alias("key")
    postings = prints.select("print", F.explode(F.array(*map(F.lit, splits))).alias("mask")).select(key, "print")
    long = postings.groupBy("key").count().where(F.col("count") > LONG).select("key", F.lit(True).alias("is_long"))
    chosen = F.when(F.col("is_long"), finer[F.col("key.mask")]).otherwise(F.array("key.mask"))
    split = postings.join(long, "key", "left").select("print", F.explode(chosen).alias("mask")).select(key, "print")
    return split.groupBy("key").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1).select("prints")


def links(prints: DataFrame, distance: int) -> DataFrame:
    """``node`` and ``other``: pairs that connect all fingerprints within ``distance`` bits."""

    def link(frames: Iterator) -> Iterator:
        import pandas as pd

        for frame in frames:
            lists = (np.array(found, np.int64) for found in frame["prints"])
            pairs = [pair for found in lists for pair in close_links(found.view(np.uint64), found, distance)]
            yield pd.DataFrame(pairs, columns=["node", "other"], dtype="int64")

    return posting_lists(prints).mapInPandas(link, "node long, other long")


def fingerprint_groups(docs: DataFrame, key: str, size: int, distance: int) -> DataFrame:
    """``key`` and ``print`` of every text, and ``first``, the smallest key that links lead to.

    Equal fingerprints are one entry of the index, so copies cost nothing there.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the index finds fingerprints that differ in at most 3 bits")
    signed = lambda texts: ((int(np.uint64(fingerprint(t, size)).astype(np.int64)),) for t in texts)
    prints = materialize(map_texts(docs, "print long", signed, key=key))
    distinct = prints.where(F.col(key).isNotNull()).groupBy("print").agg(F.min(key).alias("first"))
    components = connected_components(links(distinct.select("print"), distance))
    placed = distinct.join(components, distinct["print"] == components["node"], "left").select(
        "print", F.coalesce("component", "print").alias("component"), "first")
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    named = placed.drop("first").join(firsts, "component").select("print", "first")
    return prints.join(named, "print", "left").select(key, "print", "first")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every whole text.

    ``size`` is the shingle length in words, ``distance`` (3 at most) the largest number of
    differing bits of a link. ``component_id`` is the smallest doc_id that links lead to.

    Texts without words, null ones included, have fingerprint 0 and are linked like others.
    Rows with a null doc_id get a fingerprint, but no component. Repeated rows get one row each,
    and an empty table gives an empty result.
    """
    return fingerprint_groups(docs, "doc_id", size, distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("component_id"),
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once.

    Documents that share an id but not their text are different documents, so each is kept if
    it is the first of its group. Documents without an id are compared with none and all stay.
    """
    named = nested(docs.where("doc_id is not null"), _id=F.col("doc_id"), _text=F.xxhash64("text"))
    rows = named.select(F.struct("_id", "_text").alias("row"), F.col("doc.text").alias("text"))
    kept = fingerprint_groups(rows, "row", SHINGLE, DISTANCE).where("row = first").select("row.*").distinct()
    first = named.join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"])
    return first.select("doc.*").union(docs.where("doc_id is null"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
