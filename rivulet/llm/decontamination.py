"""Find and remove passages of benchmark items in a corpus.

All items are joined in one suffix automaton, whose states stand for the
passages that occur in them.  Reading a document word by word, the automaton
gives at each word the length of the longest passage of any item that ends
there.  Where that reaches the window length, the window's words are hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_batches
from rivulet.llm.text import ALPHANUMERIC, pieces, utf8, words

#: Items are taken in blocks of about this many characters, each with an
#: automaton of its own, so any number of items can be checked.
BLOCK_CHARS = 8_000_000


class SuffixAutomaton:
    """Suffix automaton of several word sequences.

    A state stands for passages that end at the same places of the items; it
    knows its longest one's length and links to the state of shorter ones.
    """

    def __init__(self, window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Items with a window ending here, and whole items shorter than that.
        self.full: list[set] = [set()]
        self.short: list[set] = [set()]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.full.append(set())
        self.short.append(set())
        return len(self.link) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state whose longest passage is that of p and ``word``, which
        leads to q so far."""
        if self.length[p] + 1 == self.length[q]:
            return q
        clone = self._state(self.length[p] + 1, dict(self.moves[q]), self.link[q])
        self.link[q] = clone
        while p != -1 and self.moves[p].get(word) == q:
            self.moves[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, item: str | None, sequence: list[int]) -> None:
        last = 0
        for n, word in enumerate(sequence, 1):
            if word in self.moves[last]:
                last = self._split(last, word, self.moves[last][word])
            else:
                p, new = last, self._state(n, {}, 0)
                while p != -1 and word not in self.moves[p]:
                    self.moves[p][word] = new
                    p = self.link[p]
                if p != -1:
                    self.link[new] = self._split(p, word, self.moves[p][word])
                last = new
            if n >= self.window:
                self.full[last].add(item)
        if 0 < len(sequence) < self.window:
            self.short[last].add((item, len(sequence)))

    def finish(self) -> None:
        """Give each state all windows that end where its passages end."""
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        linked = [s for s in order if self.length[self.link[s]] >= self.window]
        for s in reversed(linked):
            self.full[self.link[s]] |= self.full[s]
        for s in linked:
            self.full[s] = self.full[self.link[s]]
        for s in order:
            self.short[s] |= self.short[self.link[s]]

    def hits(self, sequence: list[int]) -> Iterator[tuple[int, int, set]]:
        """Windows in ``sequence`` as (start, end, items)."""
        state = length = 0
        for i, word in enumerate(sequence, 1):
            while state and word not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.moves[state]:
                state, length = self.moves[state][word], length + 1
            if length >= self.window:
                yield i - self.window, i, self.full[state]
            for item, n in self.short[state]:
                if n <= length:
                    yield i - n, i, {item}


@dataclass
class Items:
    """A block of benchmark items, ready to be searched for."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    shortest: int
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, ids: list[str], texts: list[str | None], window: int) -> Items:
        found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
        vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        automaton, pairs, shortest = SuffixAutomaton(window), [np.zeros(0, np.int64)], window
        for i, item in enumerate(ids):
            sequence = numbers[found.first[i]:found.first[i + 1]]
            if len(sequence):
                automaton.add(item, sequence.tolist())
                pairs.append(sequence[:-1] * len(vocabulary) + sequence[1:])
                shortest = min(shortest, len(sequence))
        automaton.finish()
        return cls(vocabulary, np.unique(np.concatenate(pairs)), shortest, automaton)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, set]]:
        """Windows in texts given by word hashes: (text, start, end, items).

        The automaton is back at its start wherever two neighbouring words
        are neighbours in no item, so it only has to read the stretches
        between such places that are long enough for a window.
        """
        if not len(self.vocabulary) or not len(hashes):
            return
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        joined = known[:-1] & known[1:]
        at = np.flatnonzero(joined)
        joined[at] = np.isin(number[at] * len(self.vocabulary) + number[at + 1], self.pairs)
        inner = first[(first > 0) & (first < len(hashes))]
        joined[inner - 1] = False
        breaks = np.flatnonzero(~joined) + 1
        starts = np.concatenate([[0], breaks])
        ends = np.concatenate([breaks, [len(hashes)]])
        long = (ends - starts >= self.shortest) & known[starts]
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            text = int(np.searchsorted(first, a, "right")) - 1
            for start, end, items in self.automaton.hits(number[a:b].tolist()):
                yield text, int(a + start - first[text]), int(a + end - first[text]), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find windows of ``window`` words of ``items`` in ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  An item of fewer words is one window; items without words
    and null texts have none.  Returns one row for each row of ``docs``:
    ``doc`` (a struct of its columns, so no name can clash), ``text``,
    ``n_words``, ``spans`` (the hit words as ranges, end excluded, in order)
    and ``items`` (distinct ids of the items with a window in the text, as
    strings in order; an item with a null id hits words but is not listed).
    """
    spark = docs.sparkSession
    schema = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"),
                         F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                         F.expr("cast(array() as array<string>)").alias("items"),
                         F.lit(0).cast("long").alias("n_words"))
    small_batches(docs.sparkSession)
    size = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = schema
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == k).select(
            F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).collect()
        model = spark.sparkContext.broadcast(
            Items.of([row.id for row in block], [row.text for row in block], window))

        def search(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                read = words(batch["text"], ALPHANUMERIC)
                spans, ids = batch["spans"].to_pylist(), batch["items"].to_pylist()
                hits: dict[int, tuple[list, set]] = {}
                for i, start, end, which in model.value.search(read.hashes, read.first):
                    own = hits.setdefault(i, ([(s["start"], s["end"]) for s in spans[i]], set(ids[i])))
                    own[0].append((start, end))
                    own[1].update(which)
                for i, (ranges, which) in hits.items():
                    spans[i] = [{"start": a, "end": b} for a, b in merged(ranges)]
                    ids[i] = sorted(which - {None})
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"], batch["text"], pa.array(spans, batch["spans"].type),
                     pa.array(ids, batch["items"].type), pa.array(np.diff(read.first), pa.int64())],
                    names=["doc", "text", "spans", "items", "n_words"])

        found = found.mapInArrow(search, schema.schema)
        if k + 1 < blocks:
            found = saved(found, "marked")
    return found


def n_hit(spans: Column) -> Column:
    """Number of words in ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5,
                 text: str = "text", **names) -> DataFrame:
    """``docs`` without the passages of ``items``.

    Each span of hit words is cut from the text.  A document of whose words
    more than the share ``most`` is hit goes as a whole.  Other rows keep
    their text as it was, and all columns keep their names and order.
    """
    found = find_items(docs, items, window, text, **names)
    kept = found.where(n_hit(F.col("spans")) <= most * F.col("n_words"))
    schema = kept.select("doc", "text").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch["text"].to_pylist()
            hit = [i for i, spans in enumerate(batch["spans"].to_pylist()) if spans]
            if hit:
                some = batch.take(pa.array(hit))
                read, (data, _) = words(some["text"], ALPHANUMERIC), utf8(some["text"])
                for k, i in enumerate(hit):
                    at, left = int(read.offsets[k]), []
                    for span in some["spans"][k].as_py():
                        left.append(data[at:read.start[read.first[k] + span["start"]]].tobytes())
                        at = int(read.end[read.first[k] + span["end"] - 1])
                    left.append(data[at:read.offsets[k + 1]].tobytes())
                    texts[i] = b"".join(left).decode()
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, batch["text"].type)],
                                             names=["doc", "text"])

    return kept.mapInArrow(cut, schema).select(
        *[(F.col("text") if name == text else F.col("doc")[name]).alias(name) for name in docs.columns])
