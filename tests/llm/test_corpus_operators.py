"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitcast.llm import (
    bpe, fingerprints, language, licenses, near_duplicates, packing, passages, sharding, toxicity, vector_search)
from habitcast.llm.jobs import word_tokenizer
from habitcast.llm.suffix_array import suffix_array

DOCS = "doc_id long, text string, lang string, source string, kept string"


def words(n, seed, syllables=("ka", "lo", "mi", "ru", "te", "so", "ba", "ne")):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, a null id, a repeated row, copies, near copies, a long text."""
    base, shared = words(120, 1), words(40, 2)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [
        (1, base, "en", "a"), (2, near, "en", "a"), (3, base, None, None), (3, base, None, None), (4, None, "en", "a"),
        (5, "", "en", "b"), (6, " \t\n", "en", "b"), (None, words(50, 3), "en", "b"), (8, "12 %% 34", "en", "b"),
        (9, words(30, 4) + " " + shared, "de", "b"), (10, shared + " é " + words(3000, 5), "de", "b"),
        (11, "ab" * 400, "de", "b"), (12, "one two", "de", None), (13, "One  TWO", "de", None)]
    return spark.createDataFrame([(*r, "clash") for r in rows], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_suffix_array_sorts_suffixes():
    draw = random.Random(1)
    for k in range(2_000):
        text = bytes(draw.choices(b"ab" if k % 2 else b"abcd", k=draw.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def passages_by_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted({(r["doc_id"], r["text"]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone.update(range(i, i + length))
            seen.add(part)
        out[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
    return out


@pytest.mark.parametrize("batch", ["3", "1000"])
def test_repeated_passages_equal_brute_force(spark, docs, none, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    found = passages.remove_repeats(docs).collect()
    assert len(found) == docs.count()
    expected = passages_by_force(docs.collect(), 100)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert all(r["n_bytes"] - sum(b - a for a, b in r["removed"]) == len(r["kept"]) for r in found)
    assert passages.remove_repeats(none).count() == 0
    whole = passages.without_repeats(docs)
    assert whole.columns == docs.columns and whole.count() == docs.count()
    assert by_id(whole)[4]["text"] is None


def test_texts_are_cut_and_read_in_one_python_step(spark):
    shared = words(40, 1)
    # both accented letters start with the same byte, so the match ends inside the second one
    table = spark.createDataFrame([(1, f"{shared}é"), (2, f"c{shared}ãd"), (3, None)], "doc_id long, text string")
    whole = passages.without_repeats(table)
    assert {r["doc_id"]: r["text"] for r in whole.collect()} == {1: f"{shared}é", 2: "cd", 3: None}
    assert whole._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_repeated_rows_keep_what_occurs_once(spark):
    rows = []
    for i in range(0, 90, 3):  # a row stored twice comes first; later texts share parts of it
        text = words(60, 1_000 + i)
        rows += [(i, text)] * 2 + [(i + 1, words(20, 2_000 + i) + text[40:220] + words(20, 3_000 + i)),
                                   (i + 2, words(20, 4_000 + i) + text[90:260] + words(20, 5_000 + i))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.remove_repeats(table).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == passages_by_force(table.collect(), 100)


def test_texts_without_an_id_keep_what_occurs_once(spark):
    own = [f"{words(20 + i % 40, 10_000 + i)} {i}" for i in range(1_200)]  # two that share a passage end differently
    shared = [words(60, 20_000 + i) for i in range(600)]
    table = spark.createDataFrame([(None, f"{a}|{shared[i // 2]}") for i, a in enumerate(own)], "doc_id long, text string")
    kept = [bytes(r["kept"]).decode() for r in passages.remove_repeats(table).collect()]
    whole = {f"{a}|{shared[i // 2]}" for i, a in enumerate(own)}
    assert sum(k in whole for k in kept) == 600
    assert sorted(k.split("|")[0] for k in kept) == sorted(own)


def test_near_duplicates_equal_brute_force(spark, docs, none):
    base = words(200, 9).split()
    draw, chain = random.Random(2), []
    for i in range(60):  # each differs a little from the one before, and the ends differ a lot
        base[draw.randrange(200)] = f"new{i}"
        chain.append((100 + i, " ".join(base), "en", "a", ""))
    rows = docs.union(spark.createDataFrame(chain, DOCS))
    sets = {}
    for r in rows.collect():
        w = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets if i is not None}
    for a in sorted(label):
        for b in sorted(label):
            both = len(sets[a] | sets[b])
            if a < b and both and 100 * len(sets[a] & sets[b]) >= 85 * both:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    found = near_duplicates.near_duplicates(rows, words=3, percent=85).collect()
    assert len(found) == rows.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), label.get(i), label.get(i) == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_blocks_of_a_cluster_join_all_its_members():
    draw = np.random.default_rng(1)
    core = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([core, draw.integers(0, 1 << 63, 10, dtype=np.uint64)])) for _ in range(40)]
    pairs = list(near_duplicates.linked_pairs(sets, np.arange(40) % 2, 85, 1e-5))
    assert len(pairs) == 39 and all((a + b) % 2 for a, b in pairs)


def test_language_on_held_out_texts(spark, docs, none):
    kinds = {"aa": ("ka", "lo", "mi", "ru"), "bb": ("sch", "ein", "ung", "kö"), "cc": ("que", "eau", "tré", "ou")}
    rows = [(i, words(40, i, kinds[k]), k, "", "") for i in range(300) for k in [list(kinds)[i % 3]]]
    table = spark.createDataFrame(rows, DOCS)
    out = language.held_out(F.col("doc_id"))
    model = language.fit_languages(table.where(~out))
    found = language.predict_languages(table.where(out), model).join(table, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count() > 0
    odd = by_id(language.predict_languages(docs, model))
    assert {odd[i]["lang_pred"] for i in (4, 5, 6, 8)} == {"und"}
    assert language.fit_languages(none).predict("abc") == ("und", 0.0)
    draw = random.Random(4)
    noise = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=200)), "Ж" * 90 + "ДЫ" * 50]
    assert min(model.assess(t)[2] for t in noise) > 0.8 and model.assess("zq")[2] == 0
    assert max(model.assess(r["text"])[2] for r in table.where(out).collect()) < 0.3
    assert language.predict_languages(none, model).count() == 0


def test_short_toxic_texts_are_found_beside_long_ones(spark):
    """Made-up insults: most toxic texts hold many of them, few hold three, and no harmless text holds any."""
    insults = [f"{a}{b}rg" for a in "bdfgklmnpz" for b in "aeiou"]
    rng = random.Random(8)

    def text(n_insults, n_words):
        words = rng.choices(insults, k=n_insults) + [f"w{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(n_words)]
        return " ".join(rng.sample(words, len(words)))

    rows = [(text(0, 60), 0) for _ in range(1_800)] + [(text(25, 60), 1) for _ in range(160)] + [(text(3, 6), 1) for _ in range(40)]
    model = toxicity.fit_severity(spark.createDataFrame(rows, "text string, toxic int"))
    assert sum(model.exceedances(text(3, 6))[0] >= 0.5 for _ in range(100)) >= 90
    assert not any(model.exceedances(text(0, 60))[0] >= 0.5 for _ in range(100))


def test_toxicity_on_held_out_texts(spark, docs, none):
    bad = ("zurg", "zurgish", "blagf", "blagfen")  # invented insults
    rows = [(f"{words(60, i)} {' '.join(random.Random(i).choices(bad, k=1 + i % 8)) if i % 4 == 0 else ''}", int(i % 4 == 0))
            for i in range(600)]
    table = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit_severity(table.limit(400))
    assert list(model.cuts) == sorted(model.cuts)
    hits = [bool(model.exceedances(t)[0] >= 0.5) == bool(y) for t, y in rows[400:]]
    assert sum(hits) >= 0.98 * len(hits)
    assert model.exceedances("zurg").sum() < model.exceedances("zurg zurgish blagf zurg blagfen zurg zurg").sum()
    odd = by_id(toxicity.score_toxicity(docs, model))
    assert not odd[4]["toxic"] and len(odd) == 13
    assert toxicity.fit_severity(table.limit(0)).exceedances("zurg").sum() < 1e-9


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(word_tokenizer())


def test_encoding_and_packing_equal_the_tokenizers_library(spark, docs, none, tokenizer, tmp_folder):
    odd = ["It's a don't-stop <|endoftext|>x <|startoftext|>", "End <|ENDOFTEXT|> A<|EndOfText|>b <B>", "ΑΣ ΑΣΑ İ ½ Ⅷ\x1cq", "a.b, c.. d., 'S", "x" * 5_000]
    table = docs.union(spark.createDataFrame([(100 + i, t, "", "", "") for i, t in enumerate(odd)], DOCS)).distinct()
    texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    for row in bpe.encode_decode(table, word_tokenizer()).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids[row["doc_id"]]
        assert row["decoded"] == tokenizer.decode(ids[row["doc_id"]], skip_special_tokens=False)
    pieces = packing.binary_pieces(table, word_tokenizer(), longest=64).orderBy("doc_id", "start").collect()
    joined = {i: [] for i in ids}
    for p in pieces:
        assert p["start"] == len(joined[p["doc_id"]]) and p["length"] in {1 << i for i in range(7)}
        joined[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert joined == {i: [*found, 1] for i, found in ids.items()}
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    lengths = [p["length"] for p in sorted(pieces, key=lambda p: p["sequence_id"])]
    assert lengths == sorted(lengths)  # pieces of one length follow each other
    packing.write_buckets(packing.binary_pieces(table, word_tokenizer(), longest=64), f"{tmp_folder}/buckets")
    stored = spark.read.parquet(f"{tmp_folder}/buckets/length=64")
    assert stored.count() == lengths.count(64) and stored.where("length(ids) <> 256").isEmpty()
    assert packing.binary_pieces(none, word_tokenizer()).count() == bpe.encode_decode(none, word_tokenizer()).count() == 0


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(900, 12)) * np.where(draw.random((900, 1)) < 0.2, 3, 0.3)
    x[700:] = x[:200]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2_000, None), (2_050, [None] * 12), (2_100, [float("nan")] * 12), (2_150, [float("inf")] * 12), (2_200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.exact_top_k(table, "vec_id % 50 = 0", k=5, block_values=100).collect()
    whole = np.floor(256 * x).astype(int)
    expected = set()
    for i in range(0, 900, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        expected |= {(i, r + 1, int(j), int(scores[j])) for r, j in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.exact_top_k(table.limit(0), "vec_id % 50 = 0").count() == 0
    twice = vector_search.exact_top_k(table.union(table.where("vec_id = 50")), "vec_id = 50").collect()
    assert {tuple(r) for r in twice} == {e for e in expected if e[0] == 50} and len(twice) == 5


@pytest.mark.parametrize("values", [12, 600, 100_000])
def test_slices_that_are_too_short_are_skipped_without_loss(monkeypatch, values):
    draw = np.random.default_rng(5)
    x = np.floor(draw.normal(size=(300, 12)) * 50 * draw.random((300, 1)) ** 4)
    ids = draw.permutation(300) // 2  # every id twice
    monkeypatch.setattr(vector_search, "SLICE_VALUES", values)
    found = vector_search._best_in_block(x[:20], x, ids, ids[:20], 5)
    scores = (x @ x[:20].T).astype(int)
    for i, own in enumerate(ids[:20]):
        best = [(scores[j, i], ids[j]) for j in np.lexsort((ids, -scores[:, i])) if ids[j] != own][:5]
        mine = found[i * 5:i * 5 + 5]
        assert list(zip(mine["score"], mine["vec_id"])) == best


def test_shards_are_even_and_hold_the_mixture(spark, docs, none):
    rows = spark.range(1_000).selectExpr("id as doc_id", "concat('t', id) as text", "if(id % 3 = 0, 'hot', concat('s', id % 5)) as source")
    found = sharding.shard_documents(rows, shards=7).collect()
    for shard in range(7):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (142, 143)
        hot = sum(r["source"] == "hot" for r in found if r["shard"] == shard)
        assert abs(hot - 334 / 7) <= 2
    odd = sharding.shard_documents(docs, shards=4).collect()
    assert sorted(len([r for r in odd if r["shard"] == s]) for s in range(4)) == [3, 3, 4, 4]
    assert sharding.shard_documents(none).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    rows = spark.range(4_000).selectExpr("id as doc_id", "concat('t', id) as text",
                                         "if(id < 2000, 'large', concat('site', if(id < 3000, id, id div 2))) as source")
    found = sharding.shard_documents(rows, shards=10).collect()
    for low, high in ((0, 2_000), (2_000, 3_000), (3_000, 4_000)):  # one source, sources of one row and of two
        shares = [sum(r["shard"] == s and low <= r["doc_id"] < high for r in found) for s in range(10)]
        assert all(abs(n - (high - low) / 10) <= 40 for n in shares)


def test_licenses_are_found_where_they_are(spark, docs, none):
    notices = licenses.notice_table(spark)
    long = licenses.NOTICES["MIT"][1]
    rows = [(1, f"{words(50, 1)} Released under the MIT License. {words(9, 2)}", "", "", ""), (2, long.upper() + words(900, 3), "", "", ""),
            (3, "under the license", "", "", ""), (4, "Licensed under CC BY-NC 4.0.\nAll rights reserved.", "", "", "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, DOCS).union(docs.where("doc_id <> 4")), notices).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {
        (1, "MIT"), (2, "MIT"), (4, "CC-BY-NC-4.0"), (4, "all-rights-reserved")}
    at = next(r for r in found if r["doc_id"] == 1)
    assert (at["first_word"], at["last_word"], at["containment"]) == (50, 54, 1.0)
    assert licenses.scan_licenses(none, notices).count() == 0


def test_licenses_of_one_family_are_told_apart(spark):
    texts = {(name, i): t for name, ts in licenses.NOTICES.items() for i, t in enumerate(ts)}
    rows = [(i, f"{words(30, i)} {t} {words(30, 900 + i)}") for i, t in enumerate(texts.values())]
    rows.append((900, texts["GPL-2.0", 1].replace("either version", "version")))
    rows.append((901, texts["GPL-2.0", 1] + " " + texts["GPL-3.0", 1]))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notice_table(spark))
    assert sorted((r["doc_id"], r["license"]) for r in found.collect()) == [
        *((i, name) for i, (name, _) in enumerate(texts)), (900, "GPL-2.0"), (901, "GPL-2.0"), (901, "GPL-3.0")]


def test_fingerprints(spark, docs, none):
    text = ("the quick fox jumps over the lazy dog and the old cat sleeps in the warm sun while "
            "a small bird sings to the tall tree near the river bank")
    table = spark.createDataFrame([(1, text), (2, text.upper() + "!"), (3, text.replace("warm", "hot")), (4, words(60, 8)), (5, None)],
                                  "doc_id long, text string").select("doc_id", fingerprints.fingerprint(F.col("text")).alias("spots"))
    spots = {r["doc_id"]: r["spots"] for r in table.collect()}
    assert spots[1] == spots[2] != spots[3] and spots[4] and spots[5] == []
    pairs = fingerprints.similar_fingerprints(table, percent=50).collect()
    common = len(set(spots[1]) & set(spots[3])) / len(set(spots[1]) | set(spots[3]))
    assert [({r["a"], r["b"]}, r["likeness"]) for r in pairs] == [({1, 3}, common)]
    assert len(by_id(docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("spots")))) == 13


def test_fingerprints_of_texts_that_quote_another_language(spark):
    cyrillic = ("ка", "ло", "ми", "ру", "те", "со", "ба", "не")
    text = f"{words(100, 1, cyrillic)} the {words(100, 2, cyrillic)}"
    edited = text.split()
    edited[20] = "changed"
    table = spark.createDataFrame([(1, text), (2, " ".join(edited))], "doc_id long, text string")
    spots = {r["doc_id"]: set(r["spots"]) for r in table.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("spots")).collect()}
    assert len(spots[1]) > 150 and 0.9 < len(spots[1] & spots[2]) / len(spots[1] | spots[2]) < 1


def test_pipeline_on_odd_rows(spark, docs, none, tmp_folder):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (9, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    left = docs
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, left, tmp_folder)
        assert left.columns == docs.columns
        assert stage(spark, none, tmp_folder).count() == 0
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 9, 10, 11, 12]
    assert pipeline.run(spark, tmp_folder).select("doc_id").distinct().count() == 6
    assert os.path.isdir(tmp_folder)


def test_a_common_line_is_shared_out_over_tasks(spark, monkeypatch):
    line = words(40, 77)[:90]
    rows = [(i, f"{words(6, 50_000 + i)}|{line}{'|same end of the line' if i % 7 == 0 else ''}|{words(6, 60_000 + i)}") for i in range(400)]
    table = spark.createDataFrame(rows + rows[:5], "doc_id long, text string").repartition(4)
    expected = passages_by_force(table.collect(), 100)
    for crowded in (50, 4_096):
        monkeypatch.setattr(passages, "CROWDED", crowded)
        found = passages.remove_repeats(table).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert any(len(expected[i]) < len(t) for i, t in rows)


@pytest.mark.parametrize("length", [48, 175])
def test_shortest_and_longest_passages(spark, length):
    shared = words(90, 1)
    table = spark.createDataFrame([(i, words(8, i + 5) + shared[i:i + 120 + 30 * i]) for i in range(6)], "doc_id long, text string")
    found = passages.remove_repeats(table, length).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == passages_by_force(table.collect(), length)
    with pytest.raises(ValueError, match="length must lie"):
        passages.remove_repeats(table, 200)
