"""Corpus operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from rivulet.llm import (
    decontamination,
    fingerprints,
    languages,
    mixing,
    neighbours,
    passages,
    preferences,
    queries,
    similarity,
    token_files,
    toxicity,
)

WORDS = "oak elm ash fir yew box bay fig gum haw ivy nut".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages and odd rows."""
    long, passage = prose(1, 300), prose(2, 45)
    return {1: long, 2: long, 3: long + " end", 4: f"{prose(3, 60)} {passage} x", 5: f"{passage} {prose(4, 50)}",
            6: None, 7: "", 8: " \n\t ", 9: "one", 10: "ONE", 11: "oak " * 200, 12: f"É ß {prose(5, 80)}",
            13: "a\nb\nc\nd", 14: "x\na\nb\nc", 15: prose(6, 5000), 16: "123 !?"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those that operators make.
    return spark.createDataFrame([(k, t, "s" if k % 3 else None, 0.5) for k, t in texts.items()],
                                 "doc_id long, text string, source string, score double").repartition(3)


def empty(docs):
    return docs.where("false")


def test_repeated_passages(docs, texts):
    split = {k: re.findall("[^\x20\x09-\x0d]+", t or "") for k, t in texts.items()}
    windows = [tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34)]
    got = {r.id: r for r in passages.remove_repeats(docs).collect()}
    for k, w in split.items():
        gone = {i + j for i in range(len(w) - 34) if windows.count(tuple(w[i:i + 35])) > 1 for j in range(35)}
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert got[k].kept == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert passages.remove_repeats(empty(docs)).count() == 0


def test_known_repeats_are_spread_over_tasks(spark):
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        docs = spark.range(40).selectExpr("id", "repeat('oak ', 60) text")
        spans = passages.repeated_spans(docs, 35).selectExpr("id", "spark_partition_id() task").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.id for r in spans} == set(range(40)) and len({r.task for r in spans}) > 4


@pytest.mark.parametrize("limits", [{}, {"CHUNK": 400, "BLOCK": 1}])
def test_near_duplicates(docs, texts, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(similarity, name, value)
    sets = {}
    for k, t in texts.items():
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r.id: (r.n_shingles, r.component) for r in similarity.similar_documents(docs).collect()}
    assert got == {k: (len(s), root[k]) for k, s in sets.items()}


def test_near_duplicates_of_nothing(docs):
    assert similarity.similar_documents(empty(docs)).count() == 0


def test_decontamination(spark, docs, texts):
    items = spark.createDataFrame([("a", " ".join((texts[5] or "").split()[:45])), ("b", "one"), ("c", None), (None, "a b")],
                                  "item_id string, text string")
    got = {r.doc.doc_id: r for r in decontamination.find_items(docs, items).collect()}
    assert got[4]["items"] == ["a"] and [tuple(s) for s in got[4].spans] == [(60, 105)]
    assert got[9]["items"] == got[10]["items"] == ["b"] and got[13]["items"] == [] and got[13].spans
    assert got[6].n_words == 0 and not got[1].spans
    left = {r.doc_id: r.text for r in decontamination.remove_items(docs, items).collect()}
    assert 9 not in left and left[4] == f"{prose(3, 60)}  x" and left[6] is None and left[12] == texts[12]
    assert decontamination.find_items(docs, items.where("false")).count() == len(texts)


def test_mixing_meets_targets(spark):
    rows = spark.range(4000).selectExpr("id doc_id", "case when id % 10 < 7 then 'big' when id % 10 < 9 then 'small' end source")
    mixed = mixing.mix(rows, rows.doc_id % 50 + 1).selectExpr("doc.source", "size", "copies", "target").toPandas()
    assert len(mixed) == 4000 and mixed["copies"].max() <= 3
    for _, own in mixed.groupby("source", dropna=False):
        assert abs((own["size"] * own["copies"]).sum() / own["target"].iloc[0] - 1) < 0.05
    assert mixing.mix(rows.where("false"), rows.doc_id).count() == 0


def test_fingerprints_and_neighbours(spark, docs):
    bitmap = fingerprints.lexicon(docs, commonest=1.0)
    got = {r.doc_id: r.f for r in docs.select("doc_id", fingerprints.fingerprint(docs.text, bitmap).alias("f")).collect()}
    assert got[1] == got[2] and got[6] == got[7] and got[1] != got[9]
    after = {r.doc_id: r.next.doc_id for r in neighbours.with_next(docs, "doc_id", ["doc_id"], 5).collect()}
    assert after == {k: k - 1 if k > 1 else 16 for k in range(1, 17)}


def test_texts_outside_the_lexicon_are_told_apart(spark, docs):
    bitmap = fingerprints.lexicon(empty(docs))
    a, b, c = (fingerprints.fingerprint(F.lit(t), bitmap) for t in ("oak elm ash", "fir yew box", "Ash, elm oak"))
    row = spark.range(1).select(fingerprints.likeness(a, b).alias("other"), fingerprints.likeness(a, c).alias("same")).first()
    assert (row.other, row.same) == (0.0, 1.0)


@pytest.mark.parametrize("by_word", [False, True])
def test_token_files_round_trip(docs, texts, by_word):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, path, 1, by_word=by_word)
    for row in token_files.read_token_files(files).orderBy("doc_id").collect():
        ids = [*encoder.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_encoding_by_parts_gives_the_same_ids():
    # Made-up strings of characters that tokenizers treat specially.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    signs = np.array(list("aZ\u00e9\u0301.,'s\u2026 \t\x1c\xa0\u85712_<|>=\u0338\u00b2;\u0130"))
    random = np.random.default_rng(1)
    texts = ["", "Don't SAY'S", "<|endoftext|> A<|ENDOFTEXT|>b", *("".join(random.choice(signs, 20)) for _ in range(3000))]
    parts, whole = (list(token_files.Encoder(model, 1, by_word).encode(texts)) for by_word in (True, False))
    assert parts == whole


def test_encoder_keeps_the_words_it_has_just_met(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read(), 1, True)
    first = list(encoder.encode(["oak elm Ash, fir"]))
    assert list(encoder.encode(["fir yew oak"])) == list(encoder.encode(["fir\tyew  oak "]))
    assert {b"fir", b"yew", b"oak"} <= set(encoder.words) and b"elm" not in encoder.words
    assert list(encoder.encode(["oak elm Ash, fir"])) == first


def test_links_do_not_depend_on_how_many_holders_are_counted_at_once(monkeypatch):
    random = np.random.default_rng(1)
    sets = [np.unique(random.integers(0, 60, 50).astype(np.uint64) + np.uint64(40 * (i % 3))) for i in range(60)]
    links = list(similarity.linked(sets, 50))
    monkeypatch.setattr(similarity, "AT_ONCE", 7)
    assert links and list(similarity.linked(sets, 50)) == links


def test_models_on_held_out_texts(spark):
    # Made-up languages and a made-up insult.
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).translate(str.maketrans("aeioufg", "öäüßéñç")), "a" if i % 2 else "b",
             prose(i + 500, 40) + (" grobian" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, text string, lang string, said string, toxic int")
    train, test = table.where("id < 300"), table.where("id >= 300")
    found = languages.identify(test, languages.learn(train)).collect()
    assert all(r.language == r.doc.lang and 0 <= r.score <= 1 for r in found)
    scored = toxicity.score(test, toxicity.learn(train, "said"), "said").collect()
    assert np.mean([(r.score >= 0.5) == r.doc.toxic for r in scored]) > 0.9


def test_insults_of_ordinary_and_of_long_words(spark):
    # Made-up insults: a pair of words that is harmless the other way round,
    # and a word that starts like a harmless one.
    rows = [(i, f"{prose(i, 20)} {said} {prose(i + 500, 20)}", toxic) for i in range(400)
            for said, toxic in [(("red hat", 0), ("hat red", 1), ("counterpart", 0), ("counterfool", 1))[i % 4]]]
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    scored = toxicity.score(table.where("id >= 300"), toxicity.learn(table.where("id < 300"))).collect()
    assert np.mean([(r.score >= 0.5) == r.doc.toxic for r in scored]) > 0.9


def test_rare_insults_count_in_large_tables(spark):
    # Made-up insult in 8 of 6,000 labelled texts.
    table = spark.range(6000).selectExpr("id", "if(id < 8, 'oak grobian', 'oak elm') text", "cast(id < 8 as int) toxic")
    scored = {r.doc.text: r.score for r in toxicity.score(table, toxicity.learn(table)).collect()}
    assert scored["oak grobian"] > 0.5 > scored["oak elm"]


def test_texts_without_letters(docs):
    model = languages.learn(docs.selectExpr("text", "'x' lang"))
    got = {r.doc.doc_id: r.language for r in languages.identify(docs, model).collect()}
    assert {k for k, v in got.items() if v == "und"} == {6, 7, 8, 16}
    assert toxicity.score(docs, toxicity.learn(docs.selectExpr("text", "cast(null as int) toxic"))).count() == len(got)


def test_preference_format(spark):
    # Made-up chat turns.
    pairs = spark.sql("""select 7 id, array(struct('user' role, 'hi' text), struct('assistant' role, 'yes' text)) chosen,
                                      array(struct('user' role, 'hi' text), struct('assistant' role, 'no' text)) rejected""")
    row = preferences.format_preferences(pairs).first()
    assert row.prompt == "<|user|>\nhi<|end|>\n" and row.shared_turns == 1
    assert [tuple(s) for s in row.chosen] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
