"""Align the tokens of two tokenizers over the same texts.

A token covers a range of bytes.  Where tokens of both tokenizers end at the
same byte, the text can be cut: the tokens between two cuts form a group, and
the two tokens that end at a cut are linked.  How often the corpus links a
pair of ids tells which tokens of one vocabulary stand for those of the other.

All documents of a batch are merged in lockstep: one vector holds a pointer
into either token sequence for every document, each step moves the pointers of
the token that ends first, and documents that are through leave the vector.
Long documents take part as several stretches, so none goes on alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bpe import read_tokenizer
from rivulet.llm.packs import distinct_values, listed, pack, unpack
from rivulet.llm.storage import saved, small_batches
from rivulet.llm.text import pieces
from rivulet.llm.vocabulary import byte_level_pieces, sentence_pieces

#: Bytes of text that one pair of pointers goes through.
STRETCH = 256
#: A link is the id of the first tokenizer times SHIFT, plus that of the second.
SHIFT = 1 << 32


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries of two increasing sequences of byte positions are equal."""
    length = int(a[-1]) if len(a) else 0
    cuts = np.append(np.arange(0, length, STRETCH), length)
    at_a, at_b = np.searchsorted(a, cuts, "right"), np.searchsorted(b, cuts, "right")
    state = np.stack([at_a[:-1], at_b[:-1], at_a[1:], at_b[1:]])
    state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
    links = [np.zeros((2, 0), np.int64)]
    while state.shape[1]:
        x, y = a[state[0]], b[state[1]]
        links.append(state[:2, x == y])
        state[0] += x <= y
        state[1] += y <= x
        going = (state[0] < state[2]) & (state[1] < state[3])
        if not going.all():
            state = state[:, going]
    return tuple(np.sort(np.concatenate(links, 1)))


class Aligner:
    """Both vocabularies, with the tables that lists of groups are written from."""

    def __init__(self, tokenizer_json: str, sentencepiece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark spreads the work
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self.pieces = byte_level_pieces(self.a), sentence_pieces(self.b)
        # Each id inside its group, at the group's end, and at the text's end.
        written = [f"{i}{end}" for vocabulary, ends in zip(self.pieces, [",||", (",", ";", "")])
                   for i in range(len(vocabulary)) for end in ends]
        self.written = pa.array(written, pa.string())

    def spelled(self, side: int, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
        """All ids of a batch, each text's bounds in them, where each token
        ends in the batch's bytes, and these."""
        bounds = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1])
        data = self.pieces[side].take(pa.array(flat))
        ends = np.frombuffer(data.buffers()[1], np.int32)[:len(flat) + 1].astype(np.int64)
        return flat, bounds, ends, data.buffers()[2].to_pybytes()

    def encode(self, texts: list[str]) -> tuple:
        """The texts that both tokenizers keep byte for byte, and their tokens."""
        a = [one.ids for one in self.a.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)]
        b = self.b.encode(texts, num_threads=1)
        same = np.ones(len(texts), bool)
        for side, ids in enumerate((a, b)):
            _, bounds, ends, data = self.spelled(side, ids)
            edges = ends[bounds].tolist()
            same &= np.array([data[start:end] == f" {text}".encode()
                              for text, start, end in zip(texts, edges, edges[1:])], bool)
        kept = np.flatnonzero(same)
        return kept, self.spelled(0, [a[i] for i in kept]), self.spelled(1, [b[i] for i in kept])

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """``n_a, n_b, groups, links`` of each text."""
        some = np.array([i for i, text in enumerate(texts) if text], np.int64)
        kept, (a, first_a, end_a, _), (b, first_b, end_b, _) = self.encode([texts[i] for i in some])
        link_a, link_b = common_ends(end_a[1:], end_b[1:])
        # Groups follow each other, each with its tokens of A and then of B.
        before_a, before_b = np.append(0, link_a + 1), np.append(0, link_b + 1)
        place_a = np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))
        place_b = np.arange(len(b)) + np.repeat(before_a[1:], np.diff(before_b))
        written = np.empty(len(a) + len(b), np.int64)
        closing_a, closing_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closing_a[link_a] = closing_b[link_b] = 1
        closing_b[first_b[1:] - 1] = 2
        written[place_a] = 3 * a + closing_a
        written[place_b] = 3 * (len(self.pieces[0]) + b) + closing_b
        groups = self.written.take(pa.array(written))
        edges = np.frombuffer(groups.buffers()[1], np.int32)[first_a + first_b] if len(written) else first_a

        def spread(bounds: np.ndarray) -> np.ndarray:
            """Bounds over all texts, from those over the ones that have tokens."""
            sizes = np.zeros(len(texts), np.int64)
            sizes[some[kept]] = np.diff(bounds)
            return np.cumsum(np.append(0, sizes)).astype(np.int32)

        return pa.RecordBatch.from_arrays([
            pa.array(np.diff(spread(first_a)), pa.int64()), pa.array(np.diff(spread(first_b)), pa.int64()),
            pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(spread(edges)), groups.buffers()[2]]),
            pa.ListArray.from_arrays(pa.array(spread(np.searchsorted(link_a, first_a))),
                                     pa.array(a[link_a] * SHIFT + b[link_b])),
        ], names=["n_a", "n_b", "groups", "links"])


@lru_cache(maxsize=1)
def aligner_for(tokenizer_json: str, sentencepiece_model: bytes) -> Aligner:
    """The worker's aligner, which tasks that follow each other share."""
    return Aligner(tokenizer_json, sentencepiece_model)


def align(docs: DataFrame, tokenizer: str, sentencepiece_model: str,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level ``tokenizers`` file, A, with those of
    a ``sentencepiece`` model that puts a space before texts, B.

    A gets the same space; special tokens in texts are plain text.  Returns one
    row for each row of ``docs``: ``id`` (its key), ``n_a`` and ``n_b`` tokens,
    ``groups`` such as ``a1,a2|b1;a3|b2,b3`` and ``links``, one for each group
    (see ``SHIFT``).  A null or empty text, and one that a tokenizer changes,
    has no tokens.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(sentencepiece_model, "rb") as file:
        models = spark.sparkContext.broadcast((read_tokenizer(tokenizer), file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(*models.value)
        for batch in pieces(batches):
            found = aligner.align(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["id"], *found.columns], names=["id", *found.schema.names])

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        aligned, f"id {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, groups string, links array<long>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by what the whole corpus says about them.

    A link's count is how often its pair of ids is linked anywhere.  Adds
    ``n_links``, ``count_sum`` (over the row's links) and ``n_best``: links
    whose count no other pair with the same id of B exceeds.
    """
    packs = pack(aligned, "links", "links")
    entries = distinct_values(packs)
    counts = saved(entries.groupBy("value").agg(F.sum("times").alias("count")), "link_counts")
    of_b = F.pmod("value", F.lit(SHIFT))
    # One row for each id of B at most, so never larger than its vocabulary.
    highest = F.broadcast(counts.groupBy(of_b.alias("b")).agg(F.max("count").alias("highest")))
    judged = counts.join(highest, of_b == F.col("b")).select("value", "count", (F.col("count") == F.col("highest")).alias("best"))
    kept = [c for c in aligned.columns if c != "links"]

    def summed(rows: pa.Table, found: pa.Table) -> pa.Table:
        places, bounds = listed(rows)
        found = found.sort_by("place")
        out = [rows[c] for c in kept] + [pa.array(np.diff(bounds), pa.int64())]
        for column in ("count", "best"):
            values = found[column].to_numpy().astype(np.int64)[places] if len(places) else places
            out.append(pa.array(np.diff(np.append(0, np.cumsum(values))[bounds]), pa.int64()))
        return pa.table(out, names=[*kept, "n_links", "count_sum", "n_best"])

    columns = "".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}, " for c in kept)
    found = entries.join(judged, "value").select("pack", "place", "count", "best")
    return unpack(packs, found, summed, columns + "n_links long, count_sum long, n_best long")
