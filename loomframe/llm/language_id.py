"""Language identification with error-correcting output codes over byte trigrams."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import crc_fold, hashed_share, python_ready
from loomframe.llm.textarrays import ALPHANUMERIC, blocks
from loomframe.sources.tables import read_table

FEATURES = 2048
UNKNOWN = "und"

_FOLDED = np.where(ALPHANUMERIC, np.arange(256), 32).astype(np.uint32)
_FOLDED[65:91] += 32
_FOLDED[48:58] = 32


def trigram_profile(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One unit vector per document: roots of its hashed byte-trigram counts, letters only and A-Z as a-z."""
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    folded = _FOLDED[data]
    if len(data) > 2:
        grams = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77) + folded[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        inside = rows[:-2] == rows[2:]
        counts = np.bincount((rows[:-2] * FEATURES + grams)[inside], minlength=n * FEATURES)
    else:
        counts = np.zeros(n * FEATURES)
    out = np.sqrt(counts.reshape(n, FEATURES)).astype(np.float32)
    return out / np.maximum(np.sqrt((out * out).sum(1, keepdims=True)), 1e-9)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each document has a letter of any script."""
    plain = np.concatenate(([0], np.cumsum((data | 32) - 97 < 26)))[offsets]
    out = np.diff(plain) > 0
    for i in np.flatnonzero(~out):
        out[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return out


def code_words(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, every two rows differing in many places.

    Up to seven languages get every way to part them in two; more get random words, of which the
    best of many draws is taken.
    """
    if languages <= 7:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits or [(1,) * languages], np.float32).T
    rng, bits = np.random.default_rng(7), 8 * int(np.ceil(np.log2(languages)))
    draws = [rng.choice(np.array([-1, 1], np.float32), (languages, bits)) for _ in range(200)]
    return min(draws, key=lambda c: (c @ c.T - bits * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the code word with the least loss, and its share among all words' likelihoods."""
        margins = profiles @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(2)
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        return losses.argmin(1), 1 / odds.sum(1)


def fit_codes(profiles: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 300, rate: float = 20.0) -> LanguageModel:
    """One logistic classifier per bit of the code, all trained together by gradient descent; each
    language weighs the same."""
    codes = code_words(len(languages))
    targets = codes[labels]
    weigh = (1 / np.bincount(labels, minlength=len(languages))[labels] / len(languages))[:, None].astype(np.float32)
    weights, bias = np.zeros((profiles.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    for _ in range(steps):
        pull = weigh * targets / (1 + np.exp(targets * (profiles @ weights + bias)))
        weights += rate * (profiles.T @ pull - 1e-5 * weights)
        bias += pull.sum(0)
    return LanguageModel(languages, codes, weights, bias)


def train_language_model(labelled: DataFrame, most_per_language: int = 1000) -> LanguageModel | None:
    """Fit on about ``most_per_language`` of the labelled rows (doc_id, text, lang) of each language.

    Rows without a language or text are left out; None if there are no others.
    """
    python_ready(labelled)
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string"), "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, most_per_language / n)]), F.col("lang"))
    sample = rows.where(hashed_share("doc_id", share))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                vectors = trigram_profile(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(2).slice(first, len(vectors)), pa.array([v.tobytes() for v in vectors], pa.binary())], names=["lang", "profile"])

    found = sample.mapInArrow(profiles, "lang string, profile binary").toArrow()
    if not len(found):
        return None
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    matrix = np.frombuffer(b"".join(found["profile"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit_codes(matrix, np.array([languages.index(x) for x in names]), languages)


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) of every document's whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is everything without a model.
    ``ambiguous`` marks texts whose best code word has no more than half of the likelihood.
    """
    shared = python_ready(documents).sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                n, model = len(offsets) - 1, shared.value
                names, scores = np.full(n, UNKNOWN, object), np.zeros(n)
                if model:
                    best, share = model.predict(trigram_profile(data, offsets))
                    known = has_letter(data, offsets)
                    names[known], scores[known] = np.array(model.languages, object)[best[known]], share[known]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(names, pa.string()), pa.array(scores), pa.array(scores <= 0.5)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def keep_identified(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents, with all their columns, whose language is known beyond doubt."""
    shared, at = python_ready(documents).sparkContext.broadcast(model), documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.zeros(0, bool)]
            for _, data, offsets in blocks(batch.column(at)):
                sure = shared.value.predict(trigram_profile(data, offsets))[1] > 0.5 if shared.value else False
                kept.append(has_letter(data, offsets) & sure)
            yield batch.filter(pa.array(np.concatenate(kept)))

    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc_fold("doc_id", 3) == 1
    found = predict_languages(documents, train_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
