"""Jobs on documents against brute-force versions, with null, empty, long, repeated and clashing rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loomframe.llm import byte_bpe, decontamination, language_id, language_model, near_duplicates, quality, sharding, training_order
from loomframe.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, node string, sketch int"  # the last two only clash with names used inside


def _table(spark, rows):
    return stored(spark.createDataFrame([(i, t, lang, "x", 1) for i, t, lang in rows], SCHEMA))


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts made up from short syllables, some copied with a few words changed."""
    rng = random.Random(1)
    words = {"xx": ["ka", "Lomi", "tir", "sebo", "nu", "várel"], "yy": ["wurt", "ich", "Sch", "pfen", "öd", "zach"]}
    out = []
    for i in range(120):
        lang = rng.choice(["xx", "yy"])
        out.append((i, " ".join(rng.choice(words[lang]) + rng.choice("abcd") for _ in range(rng.randint(15, 90))), lang))
    for i in range(120, 170):
        text = out[rng.randrange(60)]
        parts = text[1].split()
        for _ in range(rng.randrange(4)):
            parts[rng.randrange(len(parts))] = "changed"
        out.append((i, " ".join(parts), text[2]))
    out += [(200, None, None), (201, "", "xx"), (202, " \n\t", "xx"), (203, "one", "xx"), (203, "one", "xx"), (204, "ONE", None),
            (None, "loose words", "xx"), (205, "12 34 !?", "yy"), (206, "kab lomia " * 30000, "xx"), (207, "q" * 100000, "xx"), (208, "漢字 テスト’s don't  I'LL\r\n", "xx")]
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    return _table(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return _table(spark, [])


def test_near_duplicates_equal_all_pairs(spark, rows, documents):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    found = near_duplicates.near_duplicates(documents, words=2).collect()
    assert len(found) == len(rows)
    assert Counter(r.n_shingles for r in found) == Counter(len(s) for s in sets)
    want = Counter(frozenset(r[0] for r, g in zip(rows, group) if g == k) for k, s in zip(group, sets) if s)
    got: dict = {}
    for r in found:
        if r.component is not None:
            got.setdefault(r.component, []).append(r.doc_id)
    assert {frozenset(v) for v in got.values()} == set(want)


def test_one_document_of_each_group_stays(spark, rows, documents):
    kept = near_duplicates.drop_near_duplicates(documents, words=2)
    assert kept.columns == documents.columns
    left = [r.doc_id for r in kept.collect()]
    found = near_duplicates.near_duplicates(documents, words=2).where("component is not null").collect()
    assert len(left) == len({r.component for r in found}) + sum(1 for _, t, _ in rows if not (t or "").split())
    assert left.count(203) == 1 and {200, 201, 202} <= set(left)


def test_passages_equal_search_by_words(spark, documents, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    items = [(1, rows[3][1]), (2, " ".join(rows[7][1].split()[2:14]) + "!"), (3, "One."), (4, None), (5, "--"), (None, rows[9][1]), (3, "one")]
    benchmark = stored(spark.createDataFrame(items, "item_id long, text string"))
    windows: dict = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = Counter()
    for doc, text, _ in rows:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])] - {None}
        want[doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)] += 1
    for most in (1_000_000, 20):  # at once, and in several passes
        found = decontamination.summarise_passages(decontamination.find_passages(documents, benchmark, most))
        assert Counter(tuple(r) for r in found.collect()) == want
        clean = decontamination.drop_contaminated(documents, benchmark, most)
        assert Counter(r.doc_id for r in clean.collect()) == Counter(k[0] for k in want.elements() if not k[5])
    none = stored(spark.createDataFrame([(1, "?!")], "item_id long, text string"))
    assert Counter((r.doc_id, r.n_words) for r in decontamination.find_passages(documents, none).collect()) == Counter(k[:2] for k in want.elements())


def test_token_ids_equal_the_public_encoder(spark, documents, rows):
    import os
    import tiktoken
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    encoder = tiktoken.Encoding("check", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = {(i, t): encoder.encode_ordinary(t or "") for i, t, _ in rows if len(t or "") < 50000 or " " in t}
    found = {}
    encoded = stored(byte_bpe.encode_texts(documents))
    for r in encoded.collect():
        found.setdefault(r.doc_id, []).append(r.ids)
        assert r.restored and r.n_tokens == len(r.ids)
    assert all(ids in found[i] for (i, _), ids in want.items())
    assert Counter((r.doc_id, r.text) for r in byte_bpe.decode_ids(encoded).collect()) == Counter((i, t or "") for i, t, _ in rows)
    digests = {(r.doc_id, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.round_trip(documents).collect()}
    assert all((i, _sha(",".join(map(str, ids))), _sha(t or "")) in digests for (i, t), ids in want.items())
    rng = random.Random(3)
    coder = byte_bpe.ByteBPE(ranks)
    for _ in range(1500):
        text = "".join(rng.choice("ab 's'trevlmd\n\t  1é!") for _ in range(rng.randint(1, 50)))
        assert next(iter(_encoded(coder, text))) == encoder.encode_ordinary(text)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _encoded(coder, text):
    import pyarrow as pa
    from loomframe.llm.textarrays import blocks
    for _, data, offsets in blocks(pa.array([text])):
        yield coder.encode(data, offsets)[0].tolist()


def test_training_order_is_a_permutation(spark, documents, tmp_path):
    import numpy as np
    for count in (1, 2, 3, 17, 1000):
        assert sorted(training_order.permute(np.arange(count), count, 5).tolist()) == list(range(count))
    sequences = stored(training_order.token_sequences(documents, length=64, end_token=50256))
    training_order.write_in_training_order(sequences, str(tmp_path / "order"), key=9, per_shard=100)
    found = training_order.read_from_slot(spark, str(tmp_path / "order"), 0, 100)
    rows = found.collect()
    assert sorted(r.slot for r in rows) == list(range(sequences.count())) and all(r.shard == r.slot // 100 and len(r.tokens) == 128 for r in rows)
    assert Counter((r.doc_id, r.part, bytes(r.tokens)) for r in rows) == Counter((r.doc_id, r.part, bytes(r.tokens)) for r in sequences.collect())
    assert training_order.read_from_slot(spark, str(tmp_path / "order"), 150, 100).count() == len(rows) - 150


def test_ids_of_a_large_vocabulary_keep_their_value(spark, tmp_path):
    ranks = {bytes([b]): 70000 if b == ord("z") else b for b in range(256)}
    path = tmp_path / "large.tiktoken"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {r}\n" for t, r in ranks.items()))
    row = training_order.token_sequences(_table(spark, [(1, "az", "xx")]), 4, 300, str(path)).first()
    assert row.token_bytes == 4 and [int.from_bytes(row.tokens[i:i + 4], "little") for i in range(0, 16, 4)] == [97, 70000, 300, 300]


def test_shards_move_rows_only_to_the_new_one(spark, documents, rows):
    found = sharding.place_documents(documents, sharding.even_tree(24)).collect()
    assert len(found) == len(rows)
    assert all(r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24 for r in found)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = spark.range(40000)
    tree = sharding.even_tree(8)
    heavier = {**tree, "region-0": {**tree["region-0"], "rack-0": {**tree["region-0"]["rack-0"], 2: 3.0}}}
    moved = keys.select(sharding.shard_of(keys.id, tree).alias("a"), sharding.shard_of(keys.id, heavier).alias("b"))
    assert {r.b for r in moved.where("a <> b").select("b").distinct().collect()} <= {0, 1, 2, 3}  # the rack that grew
    shares = {r.b: r["count"] / 40000 for r in moved.groupBy("b").count().collect()}
    assert all(abs(shares[s] - (0.3 if s == 2 else 0.1)) < 0.02 for s in range(8))


def test_scores_follow_counts_and_sum_to_one(spark, documents, rows):
    import numpy as np
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", _lower(t))) for i, t, _ in rows]
    counts = Counter(w for _, x in words for w in [*x, None])
    total, distinct = sum(counts.values()), len(counts)
    for shared in (1 << 19, 5):  # rare words join when few are shared
        vocabulary, table = language_model.count_tokens(documents, shared)
        assert (vocabulary.total, vocabulary.distinct) == (total, distinct)
        model = language_model.train_model(documents, vocabulary)
        found = language_model.score_documents(documents, vocabulary, table, model).collect()
        base = Counter((i, len(x) + 1, round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in [*x, None]), 4)) for i, x in words)
        assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in found) == base
        assert all(r.n_known == r.n_tokens for r in found)
    at = np.full(256, language_model.REACH)
    row = np.concatenate([np.full(language_model.REACH, language_model.PAD), [0]])
    chances = [model.log10_probabilities(np.append(row[:-1], c), at[:1])[0] for c in range(256)]
    assert abs(sum(10**c for c in chances) - 1) < 1e-4


def test_languages_and_quality_of_held_out_documents(spark, rows, documents):
    training = documents.where("doc_id % 2 = 0")
    found = {r.doc_id: r for r in language_id.predict_languages(documents, language_id.train_language_model(training)).collect()}
    held = [(i, lang) for i, _, lang in rows if i is not None and i < 170 and i % 2]
    assert sum(found[i].lang_pred == lang for i, lang in held) >= 0.95 * len(held)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (200, 201, 202, 205))
    poor = _table(spark, [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t, lang) for i, t, lang in rows[:120]])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 120, 2)] + [(1, None)], "doc_id long, quality int")
    features = stored(quality.document_features(poor))
    model = quality.train_quality_model(features, labels)
    scored = {r.doc_id: r for r in quality.score_quality(features, model).collect()}
    assert all(scored[i].predicted == int(i % 3 != 0) for i in range(1, 120, 2))
    assert quality.keep_good(poor, model).count() == sum(r.predicted for r in scored.values())


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    benchmark, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    vocabulary, table = language_model.count_tokens(empty)
    features = quality.document_features(empty)
    results = [
        near_duplicates.near_duplicates(empty), near_duplicates.drop_near_duplicates(empty), decontamination.find_passages(empty, benchmark),
        decontamination.drop_contaminated(empty, benchmark), byte_bpe.encode_texts(empty), byte_bpe.round_trip(empty), sharding.place_documents(empty, sharding.even_tree(24)),
        language_model.score_documents(empty, vocabulary, table, language_model.train_model(empty, vocabulary)),
        language_id.predict_languages(empty, language_id.train_language_model(empty)), language_id.keep_identified(empty, None),
        quality.score_quality(features, quality.train_quality_model(features, labels)), quality.keep_good(empty, None)]
    assert [r.count() for r in results] == [0] * len(results)
    training_order.write_in_training_order(training_order.token_sequences(empty, 64, 50256), str(tmp_path / "none"), 1, 10)


def test_quality_is_learned_from_every_label(spark):
    numbers = spark.range(30000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000 == 0).alias("good"), F.transform(
        F.sequence(F.lit(1), F.lit(quality.FEATURES)), lambda i: (F.pmod(F.xxhash64("id", i), F.lit(9973)) / 9973).cast("float")).alias("features"))
    labelled = stored(numbers)
    groups = quality.preference_groups(labelled, 30, 29970).select(F.size("good"), F.size("poor")).collect()
    assert all(good and poor for good, poor in groups) and sum(poor for _, poor in groups) == 29970 * quality.FEATURES
    model = quality.train_quality_model(labelled.drop("good"), labelled.select("doc_id", F.col("good").cast("int").alias("quality")))
    assert quality.score_quality(labelled.select("doc_id", "features"), model).where("predicted = 1").count() == 30
