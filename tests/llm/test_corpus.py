"""Benchmark leaks, packing, web archives and the whole pipeline on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cinelake.llm import decontamination, packing, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def edits(item, words):
    """Fewest edits between ``item`` and any part of ``words``."""
    cost = [0] * (len(words) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(words, 1):
            new.append(min(cost[j] + 1, new[-1] + 1, cost[j - 1] + (x != y)))
        cost = new
    return min(cost)


def test_alignment_equals_dynamic_programme():
    rng = random.Random(1)
    for _ in range(500):
        item, words = ([rng.randint(0, 3) for _ in range(rng.randint(1, 12))] for _ in range(2))
        found, start, end = decontamination.alignment(np.array(item, np.uint64), np.array(words, np.uint64))
        assert found == edits(item, words) and 0 <= start <= end <= len(words)


def test_leaks_with_changed_words_and_clean_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    prose = lambda n: [word() for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(20, 45)))) for i in range(30)] + [(90, None), (91, ""), (92, "too short")]
    rows = []
    for i, text in items[:30]:
        for changes in (0, 1, 3):
            own = text.upper().split() if changes == 1 else text.split()
            for at in rng.sample(range(len(own)), changes):
                own[at] = word()
            rows.append((len(rows), " ".join([*prose(rng.randint(0, 50)), *own, *prose(9)]), i))
    clean = [*(" ".join(prose(100)) for _ in range(30)), None, "", "too short", " ".join(items[0][1].split()[:10])]
    rows += [(len(rows) + k, t, 92 if t == "too short" else None) for k, t in enumerate(clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    hit = [[x["item_id"] for x in r["leaks"]] == [r["item"]] for r in found if r["item"] is not None]
    assert np.mean(hit) >= 0.95 and not any(r["leaks"] for r in found if r["item"] is None)
    first = next(r for r in found if r["doc_id"] == 0)
    assert first["text"][first["leaks"][0]["start"]:first["leaks"][0]["end"]] == items[0][1]


def test_leaks_that_lack_words_at_a_texts_start_or_end(spark):
    rng = random.Random(7)
    prose = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    items = [prose(n) for n in (10, 23, 40, 60)]
    rows = []
    for i, item in enumerate(items):
        most = len(item) // 5
        for own in (item[most:], item[:-most], *(item[:k] + item[k + 1:] for k in range(0, len(item), 5))):
            rows += [(i, " ".join(own)), (i, " ".join(prose(30) + own)), (i, " ".join(own + prose(30)))]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "item long, text string"), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    assert np.mean([[x["item_id"] for x in r["leaks"]] == [r["item"]] for r in found]) >= 0.98


@pytest.mark.parametrize("size", [23, 40, 60, 100, 200])
def test_long_items_with_a_fifth_of_their_words_changed(size):
    rng = random.Random(size)
    prose = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    items = [prose(size) for _ in range(60)]
    index = decontamination.ItemIndex(list(range(60)), [" ".join(item) for item in items])
    for change in ("drop", "insert", "replace"):
        texts = []
        for item in items:
            at = set(rng.sample(range(size), size // 5))
            own = [w for i, word in enumerate(item) for w in
                   ([word] if i not in at else [] if change == "drop" else prose(1) + [word] * (change == "insert"))]
            texts.append(" ".join(prose(rng.randint(0, 40)) + own + prose(rng.randint(0, 40))))
        found = [[k for k, *_ in leaks] for leaks in index.leaks(pa.array(texts))]
        assert np.mean([f == [i] for i, f in enumerate(found)]) >= 0.9, change


def test_repeated_items_and_scripts_without_spaces():
    """Made-up questions; the last text only shares a few characters with one."""
    items = ["中国的首都是哪一座城市,它有多少人口?", "ประเทศไทยมีกี่จังหวัด", " ".join(f"w{i}" for i in range(50))]
    texts = ["他问道:「中国的首都是哪一座城市、它有多少人口。」然后走了", "ถามว่าประเทศไทยมีกี่จังหวัดครับ", f"{items[2]} {items[2]}", "中国的首都很大"]
    found = decontamination.ItemIndex([0, 1, 2], items).leaks(pa.array(texts))
    assert [[k for k, *_ in leaks] for leaks in found] == [[0], [1], [2, 2], []]
    assert texts[0][found[0][0][1]:found[0][0][2]] == "中国的首都是哪一座城市、它有多少人口"


def test_short_items_are_found_as_whole_lines_and_texts(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "yes"), (3, "?"), (4, "who wrote hamlet")]
    texts = {"who wrote\nHAMLET": [(1, 0, 16), (4, 0, 16)], "Quiz é\r\n- Who wrote Hamlet?\nYes, he did": [(1, 10, 26), (4, 10, 26)],
             "I know who wrote Hamlet": [], "Who wrote": [], "?": [], "a\nYes!": [(2, 2, 5)], "": []}
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r["text"]: [(x["item_id"], x["start"], x["end"]) for x in r["leaks"]] for r in found.collect()} == texts


def test_leaks_of_many_items_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 60)
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(6)]
    docs = spark.createDataFrame([(i, f"before {t} after", "x") for i, t in items] + [(9, None, "x")], "doc_id long, text string, leaks string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "leaks"]
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found.collect()} == {i: [i] for i in range(6)} | {9: []}


def test_packing_restores_every_text(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [None, "", "É é", "<|endoftext|> x", "don't stop\x1f!", "a " * 9000]
    texts += [" ".join(rng.choices(["The", "cat,", "sätze", "12", "running"], k=rng.randint(1, 900))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(20)
    rows = packing.tokenize_and_pack(docs, TOKENIZER).toPandas()
    encode = Tokenizer.from_file(TOKENIZER).encode
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and own.start.tolist() == [4096 * k for k in range(len(own))]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + 4096].tobytes()) for s in own.start]
    order = rows.sort_values(["sequence_id", "offset"])
    assert (order.groupby("sequence_id").length.cumsum() - order.length == order.offset).all()
    assert order.groupby("sequence_id").length.sum().max() <= 4096
    # Twenty tasks have packed six texts each, and whole sequences are merged.
    assert order.sequence_id.nunique() <= 1.1 * rows.length.sum() / 4096 + 1
    assert packing.tokenize_and_pack(docs.limit(0), TOKENIZER).count() == 0


def test_loser_tree_merges_runs():
    rng = random.Random(4)
    for _ in range(200):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randrange(7))) for _ in range(rng.randrange(8))]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_archive_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 5)
    big = "<p>é WARC/1.1\r\n\r\n</p>" * 60
    pages = [(1, "http://www.B.example.com:80/x?q=1#top", big), (2, "https://a.example.com", big), (3, None, None),
             (4, "http://a.example.com/", ""), (5, "http://b.example.com/x?q=1", big), (6, "bad url\r\nWARC-Type: x", "small"),
             (7, "http://c.example.com", "small"), *((i, "http://hot.example.com/", f"page {i}") for i in range(10, 40))]
    path = os.path.join(scratch_dir, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.index_archive(spark, path).collect()
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)
    assert [r["page_id"] for r in rows if r["url_key"] == "com,example,b)/x?q=1"] == ["1", "5"]
    found = {int(r["page_id"]): (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows}
    for i, _, html in pages:
        body = (html or "").encode()
        revisit = ("revisit", "5") if i in (1, 2) else ("response", None)
        assert found[i] == (len(body), hashlib.sha1(body).hexdigest(), *revisit)
    empty = os.path.join(scratch_dir, "empty")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.index_archive(spark, empty).count() == 0


def test_damaged_archives_are_refused():
    import gzip

    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabc"
    with pytest.raises(ValueError, match="cut short"):
        list(warc.records(gzip.compress(record)))


def test_texts_in_several_languages_stay(spark):
    rng = random.Random(8)
    parts = {"en": ["the", "ing", "wh", "sh"], "fr": ["eau", "oi", "que", "ai"], "fi": ["kk", "yy", "ää", "nen"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, prose(lang, 80), lang) for i, lang in enumerate([*parts] * 10)]
    rows.append((90, f"{prose('fr', 30)} {prose('en', 44)} {prose('fi', 30)}", None))
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {i: lang or "en" for i, _, lang in rows}


def test_pipeline_drops_and_hides_what_it_should(spark, scratch_dir):
    rng = random.Random(6)
    word = lambda parts: "".join(rng.choices(parts, k=rng.randint(1, 3)))
    prose = lambda parts, n: " ".join(word(parts) for _ in range(n))
    english, french = ["the", "ing", "er", "on", "st", "re"], ["eau", "oi", "que", "ment", "ai", "le"]
    item = prose(english, 40)
    rows = [(i, prose(english if i % 2 else french, 80), "en" if i % 2 else "fr") for i in range(40)]
    rows += [(50, rows[1][1], "en"), (51, rows[2][1] + " encore", "fr"), (52, f"{prose(english, 20)} {item}", "en"),
             (53, f"{prose(english, 30)} some.one@mail.example.com", "en"), (54, None, "en"), (55, "...", None), (56, rows[3][1], None)]
    docs = spark.createDataFrame([(i, t, lang, "src", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, scratch_dir))
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = set(range(40)) | {50, 51, 52, 53, 56}
    assert set(kept["language"]) == everything
    assert set(kept["near_copies"]) == everything - {50, 51, 56}
    assert set(kept["benchmarks"]) == everything - {50, 51, 52, 56}
    assert kept["personal_data"][53].endswith(" <email>")
    packed = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect())
    assert set(packed) == set(kept["personal_data"])


def test_stages_with_shared_ids_odd_columns_and_no_rows(spark, scratch_dir):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(60))
    a, b, c = prose(), prose(), prose()
    rows = [(1, a), (5, a + " more"), (5, b), (5, b), (7, c), (7, c + " end"), (None, a), (8, None), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", 1, 2, "x") for i, t in rows], "doc_id long, text string, lang string, key int, row int, _text string")
    found = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir)
    assert found.columns == docs.columns
    kept = Counter((r["doc_id"], r["text"]) for r in found.collect())
    assert kept.pop((7, c), 0) + kept.pop((7, c + " end"), 0) == 1
    assert kept == Counter({(1, a): 1, (5, b): 1, (None, a): 1, (8, None): kept[8, None], (9, ""): 1}) and kept[8, None] >= 1
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    empty = docs.limit(0).withColumn("n_chars", docs["key"].cast("long"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, empty, scratch_dir)
        assert left.count() == 0 and left.columns == empty.columns
    assert corpus_pipeline.pack(spark, empty, scratch_dir).count() == 0


def test_survivors_by_source(spark, scratch_dir):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    item, a, b = prose(40), prose(60), prose(60)
    rows = [(1, a, "x"), (2, a, "y"), (3, b, "x"), (4, f"{prose(10)} {item}", "x"), (5, "...", "gone"), (6, b + " more", None),
            (7, prose(60), None), (8, None, "y")]
    docs = spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t, source in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {(r["source"], r["stage"]): (r["step"], r["entered"], r["dropped"], r["dropped_share"])
             for r in corpus_pipeline.survivors_by_source(spark, scratch_dir).collect()}
    assert found == {
        ("x", "language"): (1, 3, 0, 0.0), ("x", "near_copies"): (2, 3, 0, 0.0), ("x", "benchmarks"): (3, 3, 1, 1 / 3),
        ("y", "language"): (1, 2, 1, 0.5), ("y", "near_copies"): (2, 1, 1, 1.0), ("y", "benchmarks"): (3, 0, 0, None),
        ("gone", "language"): (1, 1, 1, 1.0), ("gone", "near_copies"): (2, 0, 0, None), ("gone", "benchmarks"): (3, 0, 0, None),
        (None, "language"): (1, 2, 0, 0.0), (None, "near_copies"): (2, 2, 1, 0.5), (None, "benchmarks"): (3, 1, 0, 0.0)}
