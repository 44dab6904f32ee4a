"""Word-table encoding, token alignment and ranked search against brute force,
on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import alignment, bpe, packs, queries, ranking

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
WORDS = "oak Elm ash fir yew box bay fig gum haw ivy nut".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


#: Made-up texts: copies, characters that tokenizers treat specially, text that
#: names special tokens, and characters newer than the JVM's tables.
TEXTS = [None, "", " ", "  \n\n x", prose(1, 40), prose(1, 40), prose(2, 6000), "it's  DON'T 's 12345 ½ Ⅷ   　x",
         "a<|endoftext|> b", "a  <|endoftext|><s>", "né é \U0001f600 漢字 ​", "x\U0001e4d0y ࡰz", "a▁b", "\x00\x01 tab\tend ",
         "oak", "OAK oak, oak!", "fig " * 300]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that operators make.
    rows = [(i, text, "s", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, pack int").repartition(3).persist()


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(BYTES)


@pytest.mark.parametrize("limits", [{}, {"COMMON": 3}, {"SAMPLE": 0}])
def test_words_encode_like_whole_texts(docs, tokenizer, limits, monkeypatch):
    monkeypatch.setattr(packs, "PACKED", 100)
    for name, value in limits.items():
        monkeypatch.setattr(bpe, name, value)
    got = {r.id: r for r in bpe.decode(bpe.encode(docs, BYTES), BYTES).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(np.frombuffer(got[i].ids, "<u4")) == ids and got[i].text == (text or "")


def test_words_are_shuffled_before_whole_packs(docs):
    # Only packs are left to shuffle; files of single words don't add to theirs.
    plan = bpe.encode(docs, BYTES)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Repartition" not in plan


def test_decoding_ids_that_are_no_text(spark, tokenizer):
    half = tokenizer.encode("漢").ids[:1]
    rows = spark.createDataFrame([(1, struct.pack("<I", *half)), (2, None), (3, struct.pack("<I", 50256))], "id long, ids binary")
    assert {r.id: r.text for r in bpe.decode(rows, BYTES).collect()} == {
        1: tokenizer.decode(half), 2: "", 3: "<|endoftext|>"}


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.read_tokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))


def brute_alignment():
    """Groups and links of each text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(os.path.join(FOLDER, "piece_bpe_32k.model"))
    first.encode_special_tokens = True
    pieces = alignment.byte_level_pieces(first).to_pylist(), alignment.sentence_pieces(second).to_pylist()
    out = []
    for text in TEXTS:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sizes = [len(pieces[0][i]) for i in a], [len(pieces[1][i]) for i in b]
        if b"".join(pieces[1][i] for i in b) != f" {text}".encode():
            out.append(([], [], [], []))
            continue
        ends = [np.cumsum(sizes[side]).tolist() for side in (0, 1)]
        groups, links, x, y = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
            links.append((a[i - 1], b[j - 1]))
            x, y = i, j
        out.append((a, b, groups, links))
    return out


def test_alignment_and_its_counts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", 7)
    texts = [text for text in TEXTS if text is None or len(text) < 2000]
    monkeypatch.setitem(globals(), "TEXTS", texts)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    want = brute_alignment()
    counts = Counter(link for *_, links in want for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in queries.align_tokenizers(spark, scratch_dir).collect():
        a, b, groups, links = want[row.doc_id]
        assert tuple(row)[1:] == (
            len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")


def test_common_ends_of_long_sequences():
    random = np.random.default_rng(3)
    a, b = (np.unique(np.append(random.integers(1, 5000, 1500), 5000)) for _ in range(2))
    x, y = alignment.common_ends(a, b)
    assert a[x].tolist() == b[y].tolist() == np.intersect1d(a, b).tolist()


def brute_ranking(texts: list, items: list, k: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [Counter(terms(text)) for text in texts]
    n_docs, n_all = sum(map(bool, counts)), sum(map(Counter.total, counts))
    holding = Counter(term for count in counts for term in count)
    out = []
    for item, text in items:
        scores = []
        for i, count in enumerate(counts):
            measure = 75 + 25 * count.total() * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                        * (10**9 * count[term] // (1000 * count[term] + 12 * measure)) for term in terms(text))
            scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score]
    return out


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 3, "AT_ONCE": 1, "INDEXED": 400, "COORDINATES": 5, "BLOCK_CHARS": 60}])
def test_ranking(spark, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    texts = [*TEXTS, *(f"{prose(i % 90, 5 + i % 40)} w{i % 17} ü{i % 5}" for i in range(300))]
    items = [("a", "oak W3 fig fig"), ("b", f"{prose(7, 12)} ü2"), ("c", None), ("d", "unseen"), ("e", "w1, w2; w3! unseen")]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = sorted(tuple(row) for row in ranking.rank(docs, asked, k=7).collect())
    assert got == brute_ranking(texts, items, 7)


def test_empty_tables(spark, docs):
    nothing = docs.where("false")
    assert bpe.decode(bpe.encode(nothing, BYTES), BYTES).count() == 0
    aligned = alignment.align(nothing, BYTES, os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert alignment.with_link_counts(aligned).count() == 0
    items = docs.selectExpr("doc_id item_id", "text")
    assert ranking.rank(nothing, items).count() == ranking.rank(docs, items.where("false")).count() == 0
