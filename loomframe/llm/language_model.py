"""A log-bilinear language model over word classes, trained with noise-contrastive estimation.

Every word belongs to one of 256 classes: the end of a text, the most frequent words each alone, and
the others by their last letters. The network predicts the class from the words before; within a
class, a word's probability follows its count. Each task trains on its own documents, and the tasks'
parameters are averaged by the number of tokens they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import crc_fold, python_ready, stored
from loomframe.llm.textarrays import NOT_SPACE, HashIndex, blocks, span_hashes, word_spans
from loomframe.sources.tables import read_table

CLASSES, OWN = 256, 128  # class 0 is the end, 1 to OWN - 1 are single words, the rest are endings
PAD = CLASSES  # stands before a text's first word
SIZE = 16  # numbers in a word's vector
REACH = 18  # words before a token that its prediction sees
BATCH = 4096  # tokens in one step of training
END = 1  # the end's key among the words' hashes
SHARED_WORDS = 1 << 19  # words whose counts are broadcast; rarer ones are joined


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each word of a block, and the documents' word offsets."""
    starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    last = low[ends - 1] * 37 + np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0)
    return span_hashes(data, starts, ends), OWN + last % (CLASSES - OWN), bounds


@dataclass
class Vocabulary:
    """Counts of training tokens: in all, of the words frequent enough to share, and of each ending's
    class, from which the words with a class of their own are taken."""

    total: int
    distinct: int
    words: np.ndarray
    endings: np.ndarray
    counts: np.ndarray
    end: int
    class_total: np.ndarray
    class_distinct: np.ndarray
    own: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.own = np.zeros(len(self.words), np.int64)
        top = np.lexsort((self.words, -self.counts))[:OWN - 1]
        self.own[top] = np.arange(1, len(top) + 1)
        np.subtract.at(self.class_total, self.endings[top], self.counts[top])
        np.subtract.at(self.class_distinct, self.endings[top], 1)
        self.index: HashIndex | None = None

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; the count is -1 for words that aren't shared."""
        if self.index is None:
            self.index = HashIndex(len(self.words))
            self.index.add(self.words, np.arange(len(self.words), dtype=np.int32))
        found = self.index.find(hashes)
        known = found >= 0
        own, counts = np.zeros(len(found), np.int64), np.full(len(found), -1)
        own[known], counts[known] = self.own[found[known]], self.counts[found[known]]
        return np.where(own > 0, own, endings), counts

    def class_counts(self) -> np.ndarray:
        """Training tokens of each class."""
        out = self.class_total.astype(float)
        out[self.own[self.own > 0]] = self.counts[self.own > 0]
        out[0] = self.end
        return out


def count_tokens(documents: DataFrame, most_shared: int = SHARED_WORDS) -> tuple[Vocabulary, DataFrame]:
    """Word counts of whole texts: those of frequent words and totals at hand, and all as (word, ending, count)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(data, offsets)[:2] for _, data, offsets in blocks(batch.column(0))]
            hashes = np.concatenate([np.empty(0, np.uint64), *[h for h, _ in found]])
            endings = np.concatenate([np.empty(0, np.int64), *[e for _, e in found]])
            words, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(words.view(np.int64), END)), pa.array(np.append(endings[at], 0), pa.int32()), pa.array(np.append(counts, batch.num_rows), pa.int64())], names=["word", "ending", "count"])

    python_ready(documents)
    words = stored(documents.select(F.col("text").cast("string")).mapInArrow(count, "word long, ending int, count long").groupBy("word", "ending").agg(F.sum("count").alias("count")).where("count > 0"))
    level = F.floor(F.log2("count") * 8).cast("int")
    levels, least, room = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect(), None, most_shared
    for row in levels:
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    shared = words.where((F.col("word") != END) & (level >= least)).select("word", "ending", "count").toArrow() if least is not None else None
    totals = {r["ending"]: r for r in words.groupBy("ending").agg(F.sum("count").alias("total"), F.count("*").alias("distinct")).collect()}
    total, distinct = (np.array([totals[c][name] if c in totals else 0 for c in range(CLASSES)], np.int64) for name in ("total", "distinct"))
    vocabulary = Vocabulary(
        int(total.sum()), int(distinct.sum()), shared["word"].to_numpy().view(np.uint64) if shared else np.empty(0, np.uint64),
        shared["ending"].to_numpy() if shared else np.empty(0, np.int32),
        shared["count"].to_numpy() if shared else np.empty(0, np.int64), int(total[0]), total, distinct)
    return vocabulary, words


@dataclass
class LogBilinear:
    """Vectors of the words before (one more for PAD), weights by distance, and vectors and bias of what follows."""

    before: np.ndarray
    distance: np.ndarray
    after: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, class_counts: np.ndarray) -> LogBilinear:
        rng = np.random.default_rng(11)
        before = rng.normal(0, 0.3, (CLASSES + 1, SIZE))
        before[PAD] = 0
        share = (class_counts + 0.5) / (class_counts + 0.5).sum()
        return cls(*[x.astype(np.float32) for x in (before, np.ones((3, SIZE)), rng.normal(0, 0.1, (CLASSES, SIZE)), np.log(share))])

    def parts(self) -> list[np.ndarray]:
        return [self.before, self.distance, self.after, self.bias]

    def context(self, classes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predicted vector at each position, and its three parts: the last word, the one before it, and the mean of the rest."""
        sums = np.zeros((len(classes) + 1, SIZE))
        np.cumsum(self.before[classes], axis=0, out=sums[1:])
        rest = (sums[at - 2] - sums[at - REACH]) / (REACH - 2)
        parts = np.stack([self.before[classes[at - 1]], self.before[classes[at - 2]], rest.astype(np.float32)])
        return (parts * self.distance[:, None]).sum(0), parts

    def log10_probabilities(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 P(class | words before), normalised over all classes, at the given positions."""
        out = np.empty(len(at))
        vectors, _ = self.context(classes, at)
        for i in range(0, len(at), 4096):
            scores = vectors[i:i + 4096] @ self.after.T + self.bias
            true = scores[np.arange(len(scores)), classes[at[i:i + 4096]]]
            top = scores.max()
            scores -= top
            out[i:i + 4096] = true - top - np.log(np.exp(scores, out=scores).sum(1))
        return out / np.log(10)

    def train(self, classes: np.ndarray, at: np.ndarray, noise: np.ndarray, state: list[np.ndarray], rng: np.random.Generator, rate: float = 0.3, samples: int = 32) -> None:
        """One pass of noise-contrastive estimation: tell each true class from ``samples`` drawn by frequency."""
        level = np.log(samples * noise).astype(np.float32)
        for i in range(0, len(at), BATCH):
            here = at[i:i + BATCH]
            first, count = here[0] - REACH, len(here)
            window, place = classes[first:here[-1] + 1], here - first
            h, parts = self.context(window, place)
            true, drawn = window[place], rng.choice(CLASSES, samples, p=noise)
            pull = 1 / (1 + np.exp((h * self.after[true]).sum(1) + self.bias[true] - level[true]))
            push = -1 / (1 + np.exp(self.bias[drawn] * -1 + level[drawn] - h @ self.after[drawn].T))
            to_h = pull[:, None] * self.after[true] + push @ self.after[drawn]
            after, bias = _by_class(true, pull[:, None] * h)[:CLASSES], np.bincount(true, pull, CLASSES)
            np.add.at(after, drawn, push.T @ h)
            np.add.at(bias, drawn, push.sum(0))
            spread = np.zeros((len(window) + 1, SIZE))  # each token's pull on the words further back, as steps up and down
            spread[place - REACH] += to_h * self.distance[2] / (REACH - 2)
            spread[place - 2] -= to_h * self.distance[2] / (REACH - 2)
            reached = np.cumsum(spread, axis=0)[:-1]
            reached[place - 1] += to_h * self.distance[0]
            reached[place - 2] += to_h * self.distance[1]
            before = _by_class(window, reached)
            before[PAD] = 0
            for value, slope, squares in zip(self.parts(), (before, (parts * to_h).sum(1), after, bias), state, strict=True):
                slope = slope / count
                squares += slope * slope
                value += rate * slope / np.sqrt(squares + 1e-8)


def _by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    return np.stack([np.bincount(classes, column, CLASSES + 1) for column in np.ascontiguousarray(rows.T)], axis=1)


def class_sequence(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one row, each after REACH pads and with its end; and the positions of the words and ends."""
    sizes = np.diff(bounds)
    begins = np.arange(len(sizes)) * (REACH + 1) + bounds[:-1] + REACH
    row = np.full(len(classes) + len(sizes) * (REACH + 1), PAD)
    words = np.arange(len(classes)) + np.repeat(begins - bounds[:-1], sizes)
    row[words] = classes
    row[begins + sizes] = 0
    return row, np.flatnonzero(row != PAD)


def train_model(documents: DataFrame, vocabulary: Vocabulary, rounds: int = 1) -> LogBilinear:
    """Train on every token of ``documents``: in each round all tasks start from the same model, and
    their results are averaged by tokens."""
    spark = python_ready(documents)
    counts = vocabulary.class_counts()
    model, noise = LogBilinear.start(counts), (counts + 0.5) / (counts + 0.5).sum()
    words = spark.sparkContext.broadcast(vocabulary)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen, rng = LogBilinear(*[p.copy() for p in shared.value.parts()]), 0, np.random.default_rng(3)
            state = [np.full_like(p, 1e-4) for p in own.parts()]
            for batch in batches:
                for _, data, offsets in blocks(batch.column(0)):
                    hashes, endings, bounds = tokens(data, offsets)
                    row, at = class_sequence(words.value.look_up(hashes, endings)[0], bounds)
                    own.train(row, at, noise, state, rng)
                    seen += len(at)
            if seen:
                values = np.concatenate([p.ravel() for p in own.parts()]).astype(float) * seen
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values) + 1)), pa.array(np.append(values, seen))], names=["place", "value"])

        found = documents.select(F.col("text").cast("string")).mapInArrow(learn, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        if not len(found):
            break
        flat = np.empty(len(found))
        flat[found["place"].to_numpy()] = found["value"].to_numpy()
        cuts = np.cumsum([p.size for p in model.parts()])
        model = LogBilinear(*[part.reshape(p.shape).astype(np.float32) for part, p in zip(np.split(flat[:-1] / flat[-1], cuts[:-1]), model.parts(), strict=True)])
    return model


def score_documents(documents: DataFrame, vocabulary: Vocabulary, words: DataFrame, model: LogBilinear) -> DataFrame:
    """Log10 probabilities of all whole texts (doc_id, text) under word frequencies alone and under the model.

    A text's tokens are its words (A-Z as a-z) and one end; a null text is the end alone. ``n_known``
    counts the tokens met in training. Counts of rare words come by a join, so any vocabulary will do.
    """
    spark = python_ready(documents)
    shared, network = spark.sparkContext.broadcast(vocabulary), spark.sparkContext.broadcast(model)
    ground = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = np.log10(shared.value.class_total + 0.5 * (shared.value.class_distinct + 1))
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                n = len(offsets) - 1
                hashes, endings, bounds = tokens(data, offsets)
                classes, counts = shared.value.look_up(hashes, endings)
                row, at = class_sequence(classes, bounds)
                of, known = np.repeat(np.arange(n), np.diff(bounds)), counts >= 0
                amount = np.where(known, np.log10(np.maximum(counts, 0) + 0.5), 0)  # rare words are added later
                end = np.log10(shared.value.end + 0.5)
                base = np.bincount(of, amount, minlength=n) + end - ground * (np.diff(bounds) + 1)
                inner = np.where(classes >= OWN, amount - within[classes], 0)
                ends = np.cumsum(np.diff(bounds) + 1)
                outer = np.add.reduceat(network.value.log10_probabilities(row, at), np.concatenate(([0], ends[:-1]))) if n else np.empty(0)
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.bincount(of[~known], minlength=n)))), pa.int32()), pa.array(hashes[~known].view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(bounds) + 1), pa.array(np.bincount(of[known], minlength=n) + (shared.value.end > 0)), pa.array(base),
                    pa.array(outer + np.bincount(of, inner, minlength=n)), rare], names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(documents.select("doc_id", F.col("text").cast("string"))
                    .mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.select("word", "count"), "word", "left")
    added = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more"), F.count("count").alias("found"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc_fold("doc_id", 5) == 1
    training = documents.where(~held_out)
    vocabulary, words = count_tokens(training)
    found = score_documents(documents, vocabulary, words, train_model(training, vocabulary))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
