"""Language identification with error-correcting output codes.

Each language has a codeword. One linear classifier per bit reads hashed byte n-grams; the
codeword with the smallest summed loss wins, and near ties are flagged as ambiguous.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.common import filter_texts, map_texts

BUCKET_BITS = 12
UNDETERMINED = "und"
PIECE = 1 << 20


def gram_features(texts: Iterable[str]) -> np.ndarray:
    """Square roots of hashed 2- and 3-byte counts of each lower-cased text, scaled to length 1."""
    texts = list(texts)
    out = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for row, text in zip(out, texts, strict=True):
        raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
        for start in range(0, len(raw), PIECE):  # bounds the temporary arrays of a long text
            b = raw[start : start + PIECE + 2].astype(np.uint32)
            two = b[:-1] << 8 | b[1:]
            for grams in (two + (1 << 24), two[:-1] << 8 | b[2:]):
                row += np.bincount(grams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS), minlength=len(row))
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword per class; of many random codes, the one whose closest pair is farthest."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(classes, 2)))))
    rng, best, far = np.random.default_rng(seed), None, -1
    for _ in range(300):
        code = rng.choice([-1.0, 1.0], size=(classes, bits))
        apart = (bits - code @ code.T) / 2 + np.eye(classes) * bits
        usable = classes == 1 or (np.abs(code.sum(0)) < classes).all()
        if best is None or usable and apart.min() > far:
            best, far = code, apart.min() if usable else -1
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and the weights of one classifier per code bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """(language, probability, ambiguous) of each text; ``und`` without any letter."""
        known = [t is not None and any(map(str.isalpha, t)) for t in texts]
        if not self.languages or not any(known):
            return [(UNDETERMINED, 0.0, True)] * len(texts)
        margins = gram_features(t for t, k in zip(texts, known, strict=True) if k) @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(2)
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        odds /= odds.sum(1, keepdims=True)
        best = odds.argmax(1)
        found = iter(zip(best, odds[np.arange(len(best)), best], strict=True))
        return [
            (self.languages[(hit := next(found))[0]], float(hit[1]), bool(hit[1] < 0.5)) if k else (UNDETERMINED, 0.0, True)
            for k in known
        ]


def fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression of every code bit at once, by accelerated gradient steps.

    The last column of ``x`` holds ones; its weights are the bias.
    """
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    ahead, rate = w.copy(), 2.0
    for k in range(steps):
        slope = -y / (1 + np.exp(np.clip(y * (x @ ahead), -30, 30)))
        new = ahead - rate * (x.T @ slope / len(x) + penalty * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], w[-1]


def train(labelled: DataFrame, rows: int = 4000) -> LanguageModel:
    """Learn from about ``rows`` documents of ``labelled`` (doc_id, text, lang).

    ``rows`` bounds the sample; languages share it evenly, and a language with fewer documents
    gives all. Documents are chosen by a hash of their id, their texts are read whole, and only
    n-gram features reach the driver, compressed, as most of them are zero. Null languages and
    null texts teach nothing.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1e6
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, rows / len(counts) / n)))
    chosen = labelled.where(draw < share[F.col("lang")])
    features = lambda texts: ((zlib.compress(x.tobytes(), 1),) for x in gram_features(texts))
    sample = map_texts(chosen.select("lang", "text"), "features binary", features, key="lang").collect()
    languages = sorted({r[0] for r in sample})
    if not languages:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    code = codewords(len(languages))
    x = np.ones((len(sample), (1 << BUCKET_BITS) + 1), np.float32)
    for row, (_, packed) in zip(x, sample, strict=True):
        row[:-1] = np.frombuffer(zlib.decompress(packed), np.float32)
    y = code[[languages.index(r[0]) for r in sample]].astype(np.float32)
    return LanguageModel(tuple(languages), code, *fit_bits(x, y))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous of every whole text.

    A null text, or one without a letter, is ``und`` with score 0 and counts as ambiguous; so is
    every text if the model was trained without labels. Repeated rows get one row each.
    """
    return map_texts(docs, "lang_pred string, score double, ambiguous boolean", model.predict)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told; the rest hold no text in a known language.

    A model that was trained without any label knows no language, so it rejects only texts
    without a letter. Repeated rows are judged alike; an empty table stays empty.
    """
    if not model.languages:
        return filter_texts(docs, lambda texts: (any(map(str.isalpha, t or "")) for t in texts))
    return filter_texts(docs, lambda texts: (lang != UNDETERMINED and not vague for lang, _, vague in model.predict(texts)))


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds`` (null key: 0)."""
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % folds


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
