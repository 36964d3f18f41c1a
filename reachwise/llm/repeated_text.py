"""Exact substring deduplication: remove text that has already occurred, byte by byte.

Every 100-byte string contains an anchor, the 32-byte gram with the smallest hash in it, so
equal strings have the same anchor at the same place. A document is thus cut into regions, one
per anchor, that hold all strings with that anchor. A region that equals an earlier one is
repeated as a whole. Regions that share an anchor but differ elsewhere may share a part: the
text after and before their anchors is suffix-sorted, and strings are equal where both sides
agree far enough. An anchor with very many different regions, such as a common phrase, would
gather them all in one task. Its strings are dealt out singly instead, by a hash of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.suffix_order import neighbour_prefixes, sort_suffixes

LENGTH, GRAM = 100, 32
#: Text bytes that one task looks at together.
PART_BYTES = 24_000_000
PIECE = 1 << 20
#: An anchor is common if this many different regions have it in a sample of one in so many texts.
COMMON, SAMPLED = 32, 512
#: Regions whose strings are dealt out at a time.
SINGLED = 4096
#: A region: its anchor's and its own hash, the document's key (id and a checksum), the first
#: string's start, the anchor's distance from there, the number of strings, and whether all of
#: them are known to be repeated.
FIELDS = {"gram": "u8", "region": "u8", "doc": "i8", "check": "u4", "start": "u4", "anchor": "u1", "count": "u1", "copy": "?"}
Regions = dict[str, np.ndarray]
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * _ODD[3]
    return h ^ h >> np.uint64(29)


def regions(raw: np.ndarray) -> Regions:
    """The regions of a text of at least ``LENGTH`` bytes, but for the document's key."""
    hashes = raw.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8, 16):  # of 2, 4, ... 32 bytes from each position on
        hashes = _mixed(hashes[:-step] * _ODD[0] + hashes[step:] * _ODD[1])
    longer = _mixed(hashes[:-GRAM] * _ODD[0] + hashes[GRAM:] * _ODD[2])
    low = np.uint64((1 << 24) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while width < window:  # smallest hash, leftmost if equal, of each window of positions
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    anchor = at[first]
    cover = [first, first + LENGTH - 64, (first + last) // 2 + LENGTH - 64, last + LENGTH - 64]
    shape = ((anchor - first) * 256 + last - first).astype(np.uint64)
    region = _mixed(sum((longer[c] * k for c, k in zip(cover, _ODD, strict=True)), shape))
    return {"gram": hashes[anchor], "region": region, "start": first, "anchor": anchor - first, "count": last - first + 1}


def joined(parts: list[Regions]) -> Regions:
    return {f: np.concatenate([np.zeros(0, t), *(p[f] for p in parts)]).astype(t) for f, t in FIELDS.items()}


def chosen(r: Regions, which: np.ndarray) -> Regions:
    return {f: a[which] for f, a in r.items()}


def packed(r: Regions) -> bytes:
    return b"".join(a.tobytes() for a in r.values())


def unpacked(data: bytes) -> Regions:
    count, out, at = len(data) // sum(np.dtype(t).itemsize for t in FIELDS.values()), {}, 0
    for f, t in FIELDS.items():
        out[f] = np.frombuffer(data, t, count, at)
        at += out[f].nbytes
    return out


def dealt(r: Regions, where: np.ndarray) -> pd.DataFrame:
    """One row of packed regions for each part number in ``where``."""
    order = np.argsort(where, kind="stable")
    parts, starts = np.unique(where[order], return_index=True)
    data = [packed(chosen(r, i)) for i in np.split(order, starts[1:])] if len(order) else []
    return pd.DataFrame({"part": parts.astype(np.int64), "data": data})


def home(doc: np.ndarray, check: np.ndarray, parts: int) -> np.ndarray:
    """The part that a document's text is in."""
    return (doc % parts + check % parts) % parts


def with_copies(r: Regions) -> tuple[Regions, np.ndarray]:
    """The regions in order of anchor, region and place, with repeated ones marked.

    Also tells which of them share their anchor with a different region.
    """
    r = chosen(r, np.lexsort((r["start"], r["check"], r["doc"], r["region"], r["gram"])))
    fields = ("start", "doc", "check", "gram", "region")
    again = np.logical_and.reduce([r[f][1:] == r[f][:-1] for f in fields])  # of a row that is there twice
    r = chosen(r, np.append(True, ~again)[: len(r["gram"])])
    new_gram = np.diff(r["gram"], prepend=~r["gram"][:1]) != 0
    new = new_gram | (np.diff(r["region"], prepend=~r["region"][:1]) != 0)
    group = np.cumsum(new_gram) - 1
    r["copy"] = r["copy"] | ~new
    return r, np.bincount(group, weights=new)[group] > 1 if len(group) else new


def single_strings(r: Regions, texts: dict[tuple[int, int], np.ndarray]) -> Regions:
    """Each string as a region of its own, known by 128 bits of hash of its bytes."""
    count, hashes = r["count"].astype(np.int64), bytearray()
    for doc, check, start, n in zip(*(r[f].tolist() for f in ("doc", "check", "start", "count")), strict=True):
        text = texts[doc, check][start : start + n + LENGTH - 1].tobytes()
        for at in range(n):
            hashes += xxhash.xxh3_128_digest(text[at : at + LENGTH])
    gram, region = np.frombuffer(hashes, np.uint64).reshape(-1, 2).T
    out = chosen(r, np.repeat(np.arange(len(count)), count))
    step = np.arange(len(gram)) - np.repeat(np.cumsum(count) - count, count)
    return joined([out | {"gram": gram, "region": region, "start": out["start"] + step, "anchor": out["anchor"] - step, "count": np.ones(len(gram))}])


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors that very many different regions share, judged by a sample of the texts."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (text,) in _rows(frames, ("text",)):
            raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            for at in range(0, len(raw) - LENGTH + 1, PIECE):
                r = regions(raw[at : at + PIECE + LENGTH - 1])
                yield pd.DataFrame({f: r[f].view(np.int64) for f in ("gram", "region")}).drop_duplicates()

    sample = docs.select("text").where("text is not null").sample(1 / SAMPLED, seed=1)
    found = sample.mapInPandas(find, "gram long, region long").distinct().groupBy("gram").count()
    return np.array([r.gram for r in found.where(F.col("count") >= COMMON).select("gram").collect()], np.int64).view(np.uint64)


def repeated_strings(texts: list[bytes], r: Regions) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(regions, starts) of the strings that occur earlier in another region.

    ``texts`` are the regions' texts, in order of place. Two strings with the anchor at the same
    distance are equal if their texts agree from the anchor on and, backwards, before it.
    """
    anchor, count = r["anchor"].astype(np.int64), r["count"].astype(np.int64)
    sides = []
    for strings in ([t[a:] for t, a in zip(texts, anchor, strict=True)], [t[:a][::-1] for t, a in zip(texts, anchor, strict=True)]):
        order = sort_suffixes(strings)
        sides.append((np.array(order, np.int64), neighbour_prefixes(strings, order)))
    kind = np.zeros((2, len(texts)), np.int64)
    for before in range(LENGTH - GRAM + 1):
        for side, (order, shared), needed in zip(kind, sides, (LENGTH - before, before), strict=True):
            side[order] = np.cumsum(shared < needed)
        have = np.flatnonzero((before <= anchor) & (anchor - before < count))
        first = np.unique(kind[0, have] * (len(texts) + 1) + kind[1, have], return_index=True)[1]
        later = np.delete(have, first)
        yield later, r["start"][later] + (anchor[later] - before)


def removed_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the given ones."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else np.zeros(0, np.int64)
    return starts[new], reach[np.append(new[1:], len(starts)) - 1] if len(starts) else reach


def deduplicate(docs: DataFrame) -> DataFrame:
    """Each document with the text left after removing what occurred earlier.

    Returns doc_id, ``n_bytes`` (UTF-8), ``starts`` and ``ends`` (byte offsets of the maximal
    removed runs) and ``kept`` (the remaining bytes). A byte goes if it lies in a 100-byte string
    that also starts earlier, in a document with a smaller id or before it in the same one;
    strings are judged on the input and never span documents.

    Null texts are empty. A null doc_id comes first in the order. A row that is repeated exactly
    counts as one document, and each of its rows gets the same result; different texts with one
    id are ordered by a checksum.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.crc32(text).alias("check"), text.alias("text"))
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    place = (F.pmod("doc", F.lit(parts)) + F.col("check") % parts) % parts
    common = common_anchors(docs)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Regions by anchor, with copies among the texts at hand already marked."""
        found, raws, size = [], {}, 0
        for doc, check, text in _rows(frames, ("doc", "check", "text")):
            raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            if len(common):
                raws[doc, check] = raw
            for at in range(0, len(raw) - LENGTH + 1, PIECE):
                r = regions(raw[at : at + PIECE + LENGTH - 1])
                one = np.ones(len(r["gram"]), np.int64)
                found.append(r | {"start": r["start"] + at, "doc": one * doc, "check": one * check, "copy": one == 0})
            size += len(raw)
            if size > PART_BYTES // 3:
                yield from spread(found, raws)
                found, raws, size = [], {}, 0
        yield from spread(found, raws)

    def spread(found: list[Regions], raws: dict[tuple[int, int], np.ndarray]) -> Iterator[pd.DataFrame]:
        """Copies need no more comparison, so they go by document; strings of common anchors go singly."""
        r = with_copies(joined(found))[0]
        single = np.isin(r["gram"], common) & ~r["copy"]
        yield by_need(chosen(r, ~single))
        for some in np.split(np.flatnonzero(single), range(SINGLED, np.count_nonzero(single), SINGLED)):
            if len(some):
                yield by_need(with_copies(single_strings(chosen(r, some), raws))[0])

    def by_need(r: Regions) -> pd.DataFrame:
        by_anchor = (r["gram"] % np.uint64(parts)).astype(np.int64)
        return dealt(r, np.where(r["copy"], home(r["doc"], r["check"], parts), by_anchor))

    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        """Repeated regions, and those that may be repeated in part, by document."""
        r = joined([unpacked(d) for d in frame["data"]])
        old = chosen(r, r["copy"])
        new, partly = with_copies(chosen(r, ~r["copy"]))
        r = joined([old, chosen(new, new["copy"] | partly)])
        return dealt(r, home(r["doc"], r["check"], parts))

    def cut_out(texts: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        """The texts of the regions to compare, by anchor."""
        r = joined([unpacked(d) for d in frame["data"]])
        r = chosen(r, ~r["copy"])
        raw = {(d, c): t.encode("utf-8", "replace") for d, c, t in zip(texts["doc"], texts["check"], texts["text"], strict=True)}
        where = r["gram"] % np.uint64(parts)
        rows = []
        for part in np.unique(where):
            some = chosen(r, where == part)
            spans = zip(some["doc"].tolist(), some["check"].tolist(), some["start"].tolist(), some["count"].tolist(), strict=True)
            rows.append((part, packed(some), b"".join(raw[d, c][s : s + n + LENGTH - 1] for d, c, s, n in spans)))
        return pd.DataFrame(rows, columns=["part", "data", "texts"]).astype({"part": "int64"})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """The repeated strings of regions that differ elsewhere, by document."""
        r, texts = joined([unpacked(d) for d in frame["data"]]), b"".join(frame["texts"])
        ends = np.cumsum(r["count"].astype(np.int64) + LENGTH - 1)
        order = np.lexsort((r["start"], r["check"], r["doc"]))
        begins = ends - r["count"] - LENGTH + 1
        r, found = chosen(r, order), [[], []]
        for which, starts in repeated_strings([texts[begins[i] : ends[i]] for i in order], r):
            found[0].append(which)
            found[1].append(starts)
        which = np.concatenate([np.zeros(0, np.int64), *found[0]])
        out = chosen(r, which) | {"start": np.concatenate([np.zeros(0, np.int64), *found[1]])}
        out |= {"count": np.ones(len(which)), "copy": np.ones(len(which), bool)}
        out = joined([out])
        return dealt(out, home(out["doc"], out["check"], parts))

    def remove(texts: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        r = joined([unpacked(d) for d in frame["data"]])
        r = chosen(r, r["copy"])
        r = chosen(r, np.lexsort((r["check"], r["doc"])))
        change = np.flatnonzero((np.diff(r["doc"]) != 0) | (np.diff(r["check"].astype(np.int64)) != 0)) + 1
        of = {(int(r["doc"][i[0]]), int(r["check"][i[0]])): i for i in np.split(np.arange(len(r["doc"])), change) if len(i)}
        rows = []
        for doc_id, doc, check, text in zip(*(texts[c] for c in ("doc_id", "doc", "check", "text")), strict=True):
            raw, i = text.encode("utf-8", "replace"), of.get((doc, check), slice(0, 0))
            start = r["start"][i].astype(np.int64)
            starts, ends = removed_spans(start, start + r["count"][i] + LENGTH - 1)
            kept = b"".join(raw[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(raw)], strict=True))
            rows.append((None if doc == -(1 << 63) else doc, len(raw), starts, ends, kept))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "starts", "ends", "kept"]).astype({"doc_id": "Int64"})

    by_part = lambda df: df.groupBy("part")
    texts = keyed.withColumn("part", place)
    rows = "part long, data binary"
    judged = by_part(keyed.mapInPandas(find, rows)).applyInPandas(judge, rows)
    compared = by_part(by_part(texts).cogroup(by_part(judged)).applyInPandas(cut_out, rows + ", texts binary")).applyInPandas(compare, rows)
    result = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"
    return by_part(texts).cogroup(by_part(judged.union(compared))).applyInPandas(remove, result)


def _rows(frames: Iterator[pd.DataFrame], columns: tuple[str, ...]) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(*(frame[c] for c in columns), strict=True)


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = deduplicate(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    kept = F.octet_length("kept").cast("long")
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - kept).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
