"""Benchmark decontamination by a prefix-filtered set join with exact verification.

A document is hit where it contains a window of an item's words. Each window is a set of
shingles ordered by their rarity in the corpus. As the whole window must be contained, its
rarest shingle is the only one that must be looked up.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.common import slices
from reachwise.session import materialize

WINDOW = 13
SHINGLE = 3
#: Item words held in a worker's memory at a time; a larger benchmark takes several passes.
BLOCK_WORDS = 200_000
#: ASCII letters in lower case, digits and all non-ASCII bytes stay; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

Windows = dict[tuple[bytes, ...], set[str]]


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def shingles(sequence: list[bytes] | tuple[bytes, ...], length: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(sequence[k:] for k in range(length)))


def item_blocks(benchmark: DataFrame) -> Iterator[Windows]:
    """The item windows with their items' ids, in blocks of bounded size."""
    block: Windows = defaultdict(set)
    read = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = words(text)
        for window in shingles(found, min(WINDOW, len(found))) if found else ():
            block[window].add(item or "")
        read += len(found)
        if read >= BLOCK_WORDS:
            yield dict(block)
            block, read = defaultdict(set), 0
    if block:
        yield dict(block)


def rarity(docs: DataFrame, windows: Windows) -> dict[tuple[bytes, ...], int]:
    """How often each shingle of the windows occurs in all documents."""
    known = sorted({s for w in windows for s in shingles(w, min(SHINGLE, len(w)))})
    index = {s: i for i, s in enumerate(known)}
    lengths = {len(s) for s in known}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter[int] = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                found = words(text)
                for n in lengths:
                    tally.update([index[s] for s in shingles(found, n) if s in index])
        yield pa.RecordBatch.from_arrays([pa.array(tally.keys(), pa.int64()), pa.array(tally.values(), pa.int64())], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
    return {known[i]: n for i, n in counted.collect()}


def prefix_index(windows: Windows, counts: dict[tuple[bytes, ...], int]) -> dict[tuple[bytes, ...], list]:
    """Rarest shingle -> (its offset, window, items) of the windows that are looked up by it."""
    index = defaultdict(list)
    for window, items in windows.items():
        ranked = [(counts.get(s, 0), k, s) for k, s in enumerate(shingles(window, min(SHINGLE, len(window))))]
        n, offset, rarest = min(ranked)
        if n:  # else some shingle occurs nowhere, and so doesn't the window
            index[rarest].append((offset, list(window), sorted(items)))
    return dict(index)


def hits(found: list[bytes], index: dict, lengths: Iterable[int]) -> tuple[bytearray | None, set[str]]:
    """A mark for each document word inside a contained window, and the windows' items."""
    marks, items = None, set()
    for n in lengths:
        for at, shingle in [(p, s) for p, s in enumerate(shingles(found, n)) if s in index]:
            for offset, window, owners in index[shingle]:
                start, end = at - offset, at - offset + len(window)
                if start >= 0 and end <= len(found) and found[start:end] == window:
                    marks = marks or bytearray(len(found))
                    marks[start:end] = b"\1" * len(window)
                    items.update(owners)
    return marks, items


def _marker(index: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds one block's hits to the rows (others, text, n_words, marks, items)."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = {len(s) for s in index.value}
        for part in slices(batches):
            columns = [part.column(k).to_pylist() for k in (1, 3, 4)]
            counts, marks, items = [], [], []
            for text, old_marks, old_items in zip(*columns, strict=True):
                found = words(text)
                new_marks, new_items = hits(found, index.value, lengths)
                if old_marks and new_marks:
                    new_marks = bytes(map(max, old_marks, new_marks))
                counts.append(len(found))
                marks.append(bytes(new_marks or old_marks or b""))
                items.append(sorted(new_items.union(old_items)))
            state = zip((counts, marks, items), part.schema.types[2:], strict=True)
            arrays = [part.column(0), part.column(1), *(pa.array(v, t) for v, t in state)]
            yield pa.RecordBatch.from_arrays(arrays, schema=part.schema)

    return convert


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns ``others`` (the input columns but the text, as a struct), ``text``, ``n_words``,
    ``n_hit`` (words inside a contained window), ``items`` (ids of the items, as strings in
    order) and ``contaminated`` (the hits are at least a twentieth of the words).

    A null or empty text has no words and is clean. An item of fewer than 13 words is one
    window; an item without words matches nothing. Repeated rows are judged each time.
    """
    rows = docs.select(
        F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("others"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.lit(b"").alias("marks"),
        F.array().cast("array<string>").alias("items"),
    )
    number = 0
    for windows in itertools.chain(item_blocks(benchmark), ({},)):
        if not windows and number:
            break
        if number:
            rows = materialize(rows)  # so that one block at a time is in memory
        index = prefix_index(windows, rarity(docs, windows)) if windows else {}
        rows = rows.mapInArrow(_marker(docs.sparkSession.sparkContext.broadcast(index)), rows.schema)
        number += 1
    hit = F.length(F.regexp_replace(F.hex("marks"), "00", "")) / 2
    return rows.withColumn("n_hit", hit.cast("long")).select(
        "others", "text", "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The clean documents, with their own columns."""
    columns = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]
    return contamination(docs, benchmark).where("not contaminated").select(*columns)


def check_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "others.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
