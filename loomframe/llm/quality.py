"""Document quality from preference pairs: a Bradley-Terry model over features of the whole text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import crc_fold, python_ready, stored
from loomframe.llm.textarrays import NOT_SPACE, blocks, span_hashes, word_spans
from loomframe.operators.ordering import global_rank, grouped_rank
from loomframe.sources.tables import read_table

THRESHOLD = 0.3
GROUP = 512  # labelled documents that are compared with each other
RIDGE = 1e-3  # holds the strengths back where the classes part cleanly

#: Kinds of bytes whose shares are features.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"-()?", "!", "#$%&*+/<=>@[\\]^_`{|}~"]
_KIND = np.full(256, len(_KINDS))
for _i, _signs in enumerate(_KINDS):
    _KIND[[ord(c) for c in _signs]] = _i
FEATURES = len(_KINDS) + 1 + 6


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document: roots of the shares of each kind of byte, then length, word length and repetition."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    kinds = len(_KINDS) + 1
    rows = np.repeat(np.arange(n), sizes)
    shares = np.bincount(rows * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds) / np.maximum(sizes, 1)[:, None]
    starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
    words, counts = span_hashes(data, starts, ends), np.diff(bounds)
    of = np.repeat(np.arange(n), counts)
    order = np.lexsort((words, of))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order][fresh], minlength=n)
    again = np.bincount(of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])], minlength=n)
    some = np.maximum(counts, 1)
    length = np.bincount(of, ends - starts, minlength=n) / some
    single = np.bincount(of, ends - starts == 1, minlength=n) / some
    return np.column_stack([np.sqrt(shares), np.log1p(sizes) / 10, np.log1p(length), single, again / some,
                            np.log1p(distinct) / np.log1p(some), counts == 0]).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut between the classes is at ``THRESHOLD``."""
        strength = (features - self.mean) / self.scale @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(strength + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _total(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of ``table``; each task sends one array to the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(batch) for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)], pa.list_(pa.float64()))], names=["sums"])

    return np.sum([row.sums for row in table.mapInArrow(add, "sums array<double>").collect()], axis=0)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, FEATURES).astype(float)


def preference_groups(labelled: DataFrame, good: int, poor: int) -> DataFrame:
    """(good, poor): features of documents that are compared with each other, about ``GROUP`` of them in a row.

    Every document of ``labelled`` (doc_id, features, good) is in a group. Those of the smaller class are in as
    many groups as it takes for each group to have some of both.
    """
    groups = -(-(good + poor) // GROUP)
    times = min(groups, -(-8 * groups // min(good, poor)))
    ranked = grouped_rank(labelled, ["good"], [F.xxhash64("doc_id"), "doc_id"], "place")
    copies = F.when(F.col("good") == F.lit(good <= poor), times).otherwise(1)
    dealt = ranked.select("good", "features", F.explode(F.sequence(F.col("place") * copies, F.col("place") * copies + copies - 1)).alias("turn"))
    sides = [F.flatten(F.collect_list(F.when(F.col("good") == F.lit(side), F.col("features")))).alias(name) for name, side in (("good", True), ("poor", False))]
    return dealt.groupBy((F.col("turn") % groups).alias("group")).agg(*sides).select("good", "poor")


def fit_preferences(groups: DataFrame, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Strengths of the features from all pairs of a good and a poor document of a group: Newton's method on the
    logistic loss of their differences. Every step reads all groups."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(2 + FEATURES + FEATURES**2)
        for i in range(batch.num_rows):
            above, below = ((_matrix(batch.column(side).slice(i, 1)) - mean) / scale for side in (0, 1))
            lead = (above @ weights)[:, None] - below @ weights
            pull = np.exp(-np.logaddexp(0, lead))
            bend = pull * (1 - pull)
            cross = above.T @ bend @ below
            slope = pull.sum(1) @ above - pull.sum(0) @ below
            curve = (above.T * bend.sum(1)) @ above + (below.T * bend.sum(0)) @ below - cross - cross.T
            sums += np.concatenate([[lead.size, np.logaddexp(0, -lead).sum()], slope, curve.ravel()])
        return sums

    weights, step, least = np.zeros(FEATURES), np.zeros(FEATURES), np.inf
    for _ in range(100):
        pairs, loss, *rest = _total(groups, part)
        loss = loss / pairs + RIDGE / 2 * weights @ weights
        if loss > least + 1e-12:  # too far
            step = step / 2
            weights = weights - step
        else:
            least = loss
            slope = np.array(rest[:FEATURES]) / pairs - RIDGE * weights
            step = np.linalg.solve(np.reshape(rest[FEATURES:], (FEATURES, FEATURES)) / pairs + RIDGE * np.eye(FEATURES), slope)
            weights = weights + step
        if np.abs(step).max() < 1e-6:
            return weights
    raise RuntimeError("the quality model did not settle")


def document_features(documents: DataFrame) -> DataFrame:
    """(doc_id, features) of every whole text; null and empty texts have the same features."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                found = text_features(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), FEATURES).cast(pa.list_(pa.float32()))], names=["doc_id", "features"])

    python_ready(documents)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(features, f"doc_id {kind}, features array<float>")


def train_quality_model(features: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on all rows of ``labels`` (doc_id, quality) that have features.

    Null labels are left out; None if no labelled document is left. The cut is the quantile of strengths that
    leaves as many labelled documents below as there are poor ones.
    """
    python_ready(features)
    labels = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") > 0).alias("good"))
    labelled = stored(features.join(labels, "doc_id").select("doc_id", "features", "good"))
    rows, good = labelled.agg(F.count("*"), F.count_if("good")).first()
    if not rows:
        return None
    poor = rows - good
    mean = _total(labelled, lambda batch: _matrix(batch.column(1)).sum(0)) / rows
    scale = np.sqrt(_total(labelled, lambda batch: ((_matrix(batch.column(1)) - mean) ** 2).sum(0)) / rows) + 0.05
    weights = fit_preferences(stored(preference_groups(labelled, good, poor)), mean, scale) if good and poor else np.zeros(FEATURES)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((_matrix(batch.column(1)) - mean) / scale @ weights)], names=["strength"])

    ranked = global_rank(labelled.mapInArrow(strengths, "strength double"), ["strength"], "place")
    ends = [r.strength for r in ranked.where(F.col("place").isin(max(poor, 1), min(poor + 1, rows))).collect()]
    return QualityModel(mean, scale, weights, (min(ends) + max(ends)) / 2 if poor else min(ends) - 2)


def score_quality(features: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score, predicted) from (doc_id, features); without a model every score is 1."""
    shared = python_ready(features).sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES)
            scores = shared.value.score(matrix) if shared.value else np.ones(len(matrix))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(scores >= THRESHOLD).cast(pa.int32())], names=["doc_id", "score", "predicted"])

    return features.mapInArrow(score, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def keep_good(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents, with all their columns, that the model doesn't reject."""
    shared, at = python_ready(documents).sparkContext.broadcast(model), documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value:
                scores = [shared.value.score(text_features(data, offsets)) for _, data, offsets in blocks(batch.column(at))]
                batch = batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= THRESHOLD))
            yield batch

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    features = stored(document_features(read_table(spark, data_dir, "documents")))
    held_out = crc_fold("doc_id", 5) == 0
    model = train_quality_model(features, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(features, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
