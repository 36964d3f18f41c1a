"""Byte-level BPE by dynamic programming over prefixes.

Merging pairs by rank gives every prefix of a byte string one encoding, and that encoding is
the one of a shorter prefix plus a last token. So it is enough to store each prefix's last
token. The next one is the only suffix token that stays apart from the last token before it.
Appending to a text extends its table, and an edit re-encodes no more than the pieces it touches.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.common import map_texts

#: How texts are cut into the pieces that are encoded one by one.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters after a piece that the pattern may have looked at to end it there.
LOOKAHEAD = 2
#: Pieces, and pairs of tokens, that a worker remembers.
REMEMBERED = 1 << 18
#: First bytes of a piece whose table is shared with other pieces.
SHARED = 5


def pieces(text: str, window: int = 1 << 20) -> Iterator[str]:
    """The pieces of a text; of a long one, only those of a window are held at a time."""
    at = 0
    while at + window < len(text):
        found = SPLIT.findall(text, at, at + window)
        end = at + sum(map(len, found))
        while found and end + LOOKAHEAD > at + window:
            end -= len(found.pop())
        yield from found
        at, window = end, window if found else 2 * window
    yield from SPLIT.findall(text, at)


class PrefixEncoder:
    """Encodes byte strings with the ranks of a tiktoken file's content."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, vocabulary.splitlines())}
        self.tokens = {n: t for t, n in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.halves = lru_cache(None)(self._halves)
        self.judged: dict[tuple[int, int], bool] = {}
        self.beginning = lru_cache(REMEMBERED)(lambda piece: tuple(self.extend([], piece)))
        self.piece_ids = lru_cache(REMEMBERED)(self._piece_ids)

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge completes ``token``, which has two bytes at least."""
        parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
        while len(parts) > 2:
            merged = [self.ranks.get(self.tokens[a] + self.tokens[b], inf) for a, b in zip(parts, parts[1:])]
            at = merged.index(min(merged))
            parts[at : at + 2] = [merged[at]]
        return parts[0], parts[1]

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are left as they are, with no merge across their border.

        Goes back in time: the token completed last is undone, until single bytes are left. At
        each step the tokens at the border must not have merged before they got their present
        partners; of equal ranks, the leftmost pair merges first.
        """
        tokens, left_until, right_until = self.tokens, inf, inf
        while True:
            merged = self.ranks.get(tokens[left] + tokens[right], inf)
            if merged < left_until and merged <= right_until and merged < inf:
                return False
            if len(tokens[left]) > 1 and (left > right or len(tokens[right]) == 1):
                left, left_until = self.halves(left)[1], left
            elif len(tokens[right]) > 1:
                right, right_until = self.halves(right)[0], right
            else:
                return True

    def extend(self, last: list[int], piece: bytes) -> list[int]:
        """Complete ``last``, the last tokens of the first prefixes of ``piece``, for all of them."""
        rank, judged = self.ranks.get, self.judged
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                token = rank(piece[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start - 1], token
                    fits = judged.get(pair)
                    if fits is None:
                        if len(judged) >= REMEMBERED:
                            judged.clear()
                        fits = judged[pair] = self.apart(*pair)
                    if not fits:
                        continue
                last.append(token)
                break
        return last

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        """The tokens of a piece, whose table begins with that of any piece with the same first bytes."""
        raw = piece.encode("utf-8", "replace")
        return self.ids(self.extend([*self.beginning(raw[:SHARED])], raw))

    def ids(self, last: list[int]) -> tuple[int, ...]:
        """The tokens of the longest prefix, found from its end."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return tuple(reversed(found))

    def encode(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self.piece_ids, pieces(text)))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EditableText:
    """A text with its tokens, which edits keep exact without encoding all of it again."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text, self.starts, self.last = encoder, "", [], []
        self.append(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        ends = [*self.starts[1:], len(self.text)][: len(self.starts)]
        first = bisect_left(ends, start - LOOKAHEAD + 1)
        at = self.starts[first] if first < len(ends) else len(self.text)
        old_starts, old_last = self.starts[first:], self.last[first:]
        old_text, self.text = self.text, self.text[:start] + new + self.text[end:]
        shift = len(self.text) - len(old_text)
        del self.starts[first:], self.last[first:]
        for match in SPLIT.finditer(self.text, at):
            if match.start() - shift >= end:
                same = bisect_left(old_starts, match.start() - shift)
                if same < len(old_starts) and old_starts[same] == match.start() - shift:
                    self.starts += [s + shift for s in old_starts[same:]]
                    self.last += old_last[same:]
                    break
            known, piece = [], match[0].encode("utf-8", "replace")
            if (same := bisect_left(old_starts, match.start())) < len(old_starts) and old_starts[same] == match.start():
                before = old_text[match.start() : match.end()]
                common = os.path.commonprefix([match[0], before]).encode("utf-8", "replace")
                known = old_last[same][: len(common)]
            self.starts.append(match.start())
            self.last.append(self.encoder.extend(known, piece))

    def ids(self) -> list[int]:
        return [token for last in self.last for token in self.encoder.ids(last)]


@lru_cache(2)
def encoder(vocabulary: bytes) -> PrefixEncoder:
    """The encoder of a rank file's content, built once per worker process."""
    return PrefixEncoder(vocabulary)


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id and ``ids``, the tokens of every whole text; none for a null or empty text.

    ``vocabulary`` is the content of a tiktoken rank file in which every single byte has a rank.
    Special tokens are ordinary text. Repeated rows are encoded each time.
    """
    rows = lambda texts: ((np.fromiter(encoder(vocabulary).encode(t or ""), np.int32),) for t in texts)
    return map_texts(docs, "ids array<int>", rows)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that a column of token lists stands for; null for a null list."""

    @F.pandas_udf("binary")
    def decoded(lists):
        return lists.map(encoder(vocabulary).decode, na_action="ignore")

    return decoded(ids)


def encode_documents(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digests of every document's tokens, and of the bytes they decode to.

    The rank file defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = file.read()
    encoded = encode(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
