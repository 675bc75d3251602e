"""Learned operators: exact parts against plain versions, learned parts on held-out or planted rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelake.llm import language_id, language_model, ngram_join, personal_data, quality_classifier, quality_rules, token_counts

ODD = [None, "", " \n\t", "x", "!!!", "word " * 4000, "12 34", "é"]


@pytest.fixture(scope="module")
def prose():
    """Made-up texts in two invented languages, one of them in another script, with the language of each."""
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "er", "on", "st"], "bb": ["eau", "oi", "que", "ment", "ai"], "cc": ["при", "вет", "ост", "ка", "ни"]}
    word = lambda lang: "".join(rng.choices(parts[lang], k=rng.randint(1, 3)))
    rows = []
    for i in range(240):
        lang = ("aa", "bb", "cc")[i % 3]
        rows.append((i, " ".join(word(lang) for _ in range(rng.randint(5, 60))), lang))
    return rows


def test_languages_of_held_out_texts_and_spans(spark, prose):
    docs = spark.createDataFrame(prose, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 4 != 0"))
    found = language_id.identify(docs.where("doc_id % 4 = 0"), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)
    one, two = prose[0][1], prose[1][1] * 2
    mixed = spark.createDataFrame([(1, f"{one}. {two}")], "id long, text string")
    row = language_id.identify(mixed, model).first()
    assert row["lang_pred"] == "bb" and [s["lang"] for s in row["spans"]] == ["aa", "bb"]
    assert row["spans"][0]["start"] == 0 and row["spans"][1]["end"] == len(one) + 2 + len(two)


def test_language_of_odd_rows(spark, prose):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, Score int")
    assert {r["lang_pred"] for r in language_id.identify(docs, language_id.train(docs)).collect()} == {"und"}
    model = language_id.train(spark.createDataFrame(prose, "doc_id long, text string, lang string"))
    rows = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert [rows[i]["lang_pred"] == "und" for i in range(len(ODD))] == [True, True, True, False, True, False, True, False]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(2)
    for _ in range(40):
        counts = rng.integers(0, 6, 4)
        first = np.concatenate([[0], np.cumsum(counts)])
        scores = -rng.random((first[-1], 3)).astype(np.float32) * 4
        best = language_id.viterbi(scores, first, 1.5)
        value = lambda path, a: sum(scores[a + i, k] for i, k in enumerate(path)) - 1.5 * sum(
            x != y for x, y in zip(path, path[1:]))
        for a, b in zip(first, first[1:]):
            paths = np.array(np.meshgrid(*[range(3)] * (b - a))).reshape(b - a, -1).T if b > a else []
            assert b == a or value(best[a:b], a) == pytest.approx(max(value(p, a) for p in paths), abs=1e-4)


def test_quality_network_learns_symbols(spark, prose):
    rng = random.Random(4)
    junk = lambda text: " ".join(w + rng.choice(["###", "$$$", "!!"]) for w in text.split())
    rows = [(i, junk(t) if i % 2 else t, i % 2 ^ 1) for i, t, _ in prose]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_classifier.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality").where("doc_id % 5 != 0"))
    found = quality_classifier.score_quality(docs.where("doc_id % 5 = 0"), network).collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in found]) >= 0.95
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score_quality(odd, network).collect())
    untrained = quality_classifier.train(odd, docs.select("doc_id", "quality").limit(0))
    assert quality_classifier.score_quality(odd, untrained).count() == len(ODD)


def statistics(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_and_rules(spark):
    texts = [*ODD, "a b c a b c", "a a a a", "x y\nx y\n\n \nx y ", "a b c d\x0ba b\x0cc d", "ü | # é\r\nü | # é\r\n", "a b c x a b c d b c d"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = quality_rules.text_statistics(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == [statistics(t) for t in texts]
    made = spark.range(600).select(
        F.col("id").alias("doc_id"), F.lit(100).cast("long").alias("n_words"), F.lit(500).cast("long").alias("word_chars"),
        (F.col("id") % 90).alias("n_symbols"), F.lit(0).cast("long").alias("n_dup_lines"), (F.col("id") % 7).alias("n_repeat_words"))
    labelled = made.withColumn("quality", (F.col("n_symbols") < 60).cast("int"))
    rules = quality_rules.learn_rules(labelled)
    assert rules.rules and labelled.where(rules.keeps() != (F.col("quality") == 1)).count() <= 12
    assert quality_rules.learn_rules(labelled.where("quality = 1")).rules == []
    assert quality_rules.learn_rules(labelled.limit(0)).rules == []


# Made-up personal data; the card numbers only have a right check digit.
CARD, CARD_2, PHONE = "4465758382889437", "4550997810720808", "+1 (826) 555-4081"


def test_personal_data_that_patterns_miss(spark):
    rows = [f"call {PHONE} or mail some.one{i}@mail.example.com from 10.2.{i}.4 with {CARD if i % 2 else CARD_2} now" for i in range(40)]
    rows += [f"both {CARD} {CARD_2} at once", f"é {PHONE} 190.137.223.204 x", "order 1234567890123456 of 300.1.1.1", *ODD]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(rows)], "doc_id long, text string, PII string")
    field = personal_data.train(docs)
    found = {r["doc_id"]: [(s["kind"], rows[r["doc_id"]][s["start"]:s["end"]], s["added"]) for s in r["pii"]]
             for r in personal_data.find_personal_data(docs, field).collect()}
    assert [k for k, _, _ in found[0]] == ["phone", "email", "ip", "card"] and not any(a for _, _, a in found[0])
    assert found[40] == [("card", CARD, True), ("card", CARD_2, True)]
    assert found[41] == [("phone", PHONE, True), ("ip", "190.137.223.204", False)]
    assert all(found[i] == [] for i in range(42, len(rows)))
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, field).collect()}
    assert hidden[40] == "both <card> <card> at once" and hidden[43] == "" and hidden[48] == ODD[5]


def test_language_model_counts_exactly_and_beats_single_words(spark, prose):
    rng = random.Random(8)
    follow = {w: rng.sample([f"w{i}" for i in range(60)], 3) for w in (f"w{i}" for i in range(60))}
    texts = [*ODD, "", "Word WORD"]
    for _ in range(300):
        words = ["w1"]
        while len(words) < 40:
            words.append(rng.choice(follow[words[-1]]))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, None if i == 3 else i % 5 != 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, learned boolean")
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, "learned").collect()}
    tokens = [[*re.findall("[^ \t-\r]+", (t or "").lower()), "\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 and i != 3 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert found[i]["base_score"] == pytest.approx(base)
    held_out = [found[i] for i in range(10, len(texts), 5)]
    assert all(r["score"] > 0.6 * r["base_score"] for r in held_out)
    assert language_model.score_texts(docs.limit(0), "learned").count() == 0
    assert {r["score"] for r in language_model.score_texts(docs.withColumn("learned", F.lit(False)), "learned").collect()} == {0.0}


def test_viterbi_with_more_languages_than_a_byte_holds():
    scores = np.full((40, 300), -9.0)
    wanted = np.arange(40) // 10 * 90 + 20
    scores[np.arange(40), wanted] = 0
    assert language_id.viterbi(scores, np.array([0, 25, 40]), 2.0).tolist() == wanted.tolist()


def test_buckets_without_held_out_tokens_use_their_neighbours_weights():
    cells = np.array([[3, 2, 9, 40], [3, language_model.LEVELS, 5, 10], [7, 1, 9, 90]])
    weights = language_model.Mixture(cells, 10_000, 500).weights
    assert np.allclose(weights.sum(axis=1), 1) and (weights[12] == weights[7]).all() and weights[12, 0] > 0.5
    assert weights[0, 0] == 0 and (weights[4] == weights[3]).all()


def test_many_texts_are_scored_with_little_memory():
    rng = np.random.default_rng(4)
    mixture = language_model.Mixture(np.array([[3, 2, 9, 40], [7, 1, 9, 90]]), 10_000, 500)
    begin = np.cumsum([0, *rng.integers(1, 600, 6000), 300_000, 1])
    word = rng.integers(0, 200, begin[-1])
    pair = word // 3
    counts = [pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(x)) for x in (word, pair)]
    other = pa.array(np.arange(len(begin) - 1))
    batch = pa.RecordBatch.from_arrays([other, *counts, *[other] * 4], names=list("abcdefg"))
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(language_model.score_counted([batch.slice(5), batch.slice(0, 0)], mixture))
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
    assert found["_key"].to_pylist() == list(range(5, len(other)))
    for i in (0, 700, 5994, 5995, 5996):
        a, b = begin[i + 5], begin[i + 6]
        alone = mixture.log10(np.array([word[b - 1], *word[a:b - 1]]), pair[a:b], word[a:b])
        assert found["score"][i].as_py() == pytest.approx(alone.sum())


def test_operators_refuse_what_they_cannot_do(spark):
    with pytest.raises(ValueError):
        token_counts.LongestMatch([b"a", b"a" * 400 + b"b"])
    with pytest.raises(ValueError):
        ngram_join.similar_groups(spark.createDataFrame([(1, "a")], "doc_id long, text string"), percent=40)
