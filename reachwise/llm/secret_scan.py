"""Secret scans: assignment, access-key and digest patterns, and a token-efficiency test.

A tokenizer packs words into few tokens and random strings into many. So a long string with
few characters per token is likely a credential, unless it is a known digest or identifier.
What looks like a name made of words is judged by the words alone.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from reachwise.llm.common import map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = r"[A-Za-z0-9+/_=-]{%d,}"
#: Words, numbers and separators only: names of files, variables and paths.
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[0-9]{1,8}+|[-_/=])++")
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def encoding(vocabulary: bytes):
    """The tokenizer of a rank file's content, built once per worker process."""
    import tiktoken

    ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of the pattern matches, in code points."""
    yield from ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    yield from ((m.start(), 1, m.end()) for m in ACCESS.finditer(text))
    yield from ((m.start(), 2, m.end()) for m in HEX.finditer(text))


def is_known(value: str) -> bool:
    """Whether a string is a digest or a UUID."""
    bare = value.strip("=-_/")
    digest = len(bare) in DIGEST_LENGTHS and not re.search("[^0-9a-fA-F]", bare)
    return digest or bool(UUID.fullmatch(bare))


def judged_parts(value: str) -> list[str]:
    """What a string is judged by: the words of an identifier, as numbers take many tokens; else all of it."""
    return re.findall("[A-Za-z]+", value) if IDENTIFIER.fullmatch(value.strip("=-_/")) else [value]


def random_spans(text: str, vocabulary: bytes, chars_per_token: float, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Strings with letters, of ``shortest`` characters or more and with few characters per token."""
    for m in re.finditer(CANDIDATE % shortest, text):
        value = m[0]
        if re.search("[A-Za-z]", value) and not is_known(value):
            parts = judged_parts(value)
            pieces = (p[i : i + 1000] for p in parts for i in range(0, len(p), 1000))
            if sum(map(len, parts)) < chars_per_token * sum(len(encoding(vocabulary).encode_ordinary(p)) for p in pieces):
                yield m.start(), 3, m.end()


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame, vocabulary: bytes, chars_per_token: float = 2.0, shortest: int = 16) -> DataFrame:
    """Secrets in every whole text: counts per kind, the pattern spans' digest and all spans.

    ``vocabulary`` is the content of a tiktoken rank file. A random string that touches a
    pattern match is not reported again, and one of fewer than ``shortest`` characters is not
    looked for: in short strings, rare words take as many tokens as random ones. A null or empty text has no spans. Repeated rows are
    scanned each time.
    """

    def rows(texts: list[str | None]) -> Iterator[tuple]:
        for text in texts:
            found = sorted(base_spans(text or ""))
            more = [s for s in random_spans(text or "", vocabulary, chars_per_token, shortest) if not any(f[0] < s[2] and s[0] < f[2] for f in found)]
            counts = [sum(f[1] == kind for f in found) for kind in range(3)]
            yield *counts, len(more), hashlib.sha256(joined(found).encode()).hexdigest(), joined(found + more)

    schema = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    return map_texts(docs, schema, rows)


def scan_documents(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Secrets in every document; the rank file defaults to the one in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = file.read()
    return scan(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
