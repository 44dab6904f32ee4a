"""Remove passages that occur more than once in a corpus.

Every window of ``n`` words is a suffix of a document, cut to n words; equal
windows end in one node of the suffix tree of the corpus.  The tree is built
in parts that fit in memory, one for each prefix.  A plain prefix would send
each suffix as a row of its own, so the suffix is taken to begin at the
window's n-gram of ``PREFIX`` words with the smallest hash: neighbouring
windows then share their prefix and travel together.  A prefix that is
frequent in a sample is lengthened to the whole window, which splits its part
further.  Within a part, a node at depth n with several leaves is a repeat.

Windows that occur several times in the sample are certain to repeat, and are
marked where they stand; so no passage, however widespread, fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import small_batches
from rivulet.llm.text import SPACED, Known, Words, binary, mixed, pieces, runs, whole_groups, words

PREFIX = 12
#: Documents in the sample, and occurrences in it that make a window or a
#: prefix frequent.  Both lists are bounded by (words in the sample) / FREQUENT.
SAMPLE, FREQUENT = 10_000, 8
#: Bytes of a window's hash that are compared within a part.
NODE_BYTES = 6


def suffixes(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``n`` words: its text, first word, prefix and whole hash."""
    p = min(PREFIX, n)
    grams = runs(found.hashes, p)
    count = max(0, len(found.hashes) - n + 1)
    low, width = grams, 1
    while 2 * width <= n - p + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = n - p + 1 - width
    low = np.minimum(low[:count], low[rest:rest + count])
    whole = np.zeros(count, np.uint64)
    for at in sorted({*range(0, n - p, p), n - p}):
        whole = mixed(whole * np.uint64(3) + grams[at:at + count])
    texts = np.searchsorted(found.first, np.arange(count), "right") - 1
    own = np.arange(count) + n <= found.first[texts + 1]
    return texts[own], np.flatnonzero(own), low[own], whole[own]


def repeating(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    equal = ordered[1:] == ordered[:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:][equal]] = True
    out[order[:-1][equal]] = True
    return out


def _frequent(docs: DataFrame, n: int) -> tuple[Known, Known]:
    total = docs.count()
    some = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * float(total) < float(SAMPLE) * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, at, prefix, whole = suffixes(words(batch["text"], SPACED), n)
            new = np.append(True, (prefix[1:] != prefix[:-1]) | (np.diff(texts) != 0))[:len(at)]
            for kind, hashes in ((0, whole), (1, prefix[new])):
                yield pa.RecordBatch.from_pydict({"kind": np.full(len(hashes), kind, np.int32), "hash": hashes.view(np.int64)})

    found = (some.mapInArrow(count, "kind int, hash long").groupBy("kind", "hash").count()
             .where(F.col("count") >= FREQUENT).select("kind", "hash").toPandas())
    return tuple(Known(found["hash"][found["kind"] == k].to_numpy(np.int64).view(np.uint64)) for k in (0, 1))


def repeated_spans(docs: DataFrame, n: int) -> DataFrame:
    """Words of ``docs`` (``id, text``) in windows that occur more than once.

    Returns ``id`` and ``start, end`` of ranges of words, which may overlap."""
    spread = docs.sparkSession.sparkContext.broadcast
    repeats, prefixes = map(spread, _frequent(docs, n))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = words(batch["text"], SPACED)
            texts, at, prefix, whole = suffixes(found, n)
            known = repeats.value.holds(whole)
            key = np.where(prefixes.value.holds(prefix), whole, prefix)

            def rows(some: np.ndarray, key: np.ndarray, sent: bool) -> pa.RecordBatch:
                """A row for each run of neighbouring windows with one key."""
                key, place, text = key[some], at[some], texts[some]
                new = np.append(True, (key[1:] != key[:-1]) | (np.diff(place) != 1) | (np.diff(text) != 0))
                starts = np.flatnonzero(new[:len(some)])
                length = np.diff(np.append(starts, len(some)))
                nodes = whole[some].view(np.uint8).reshape(-1, 8)[:, :NODE_BYTES]
                ids, start = batch["id"].take(pa.array(text[starts])), place[starts] - found.first[text[starts]]
                key = key[starts]
                if not sent:  # these meet no others, so they are spread evenly
                    key = mixed(mixed(ids.fill_null(0).to_numpy().astype(np.uint64)) + start.astype(np.uint64))
                return pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), ids, pa.array(start.astype(np.int32)),
                     pa.array(length.astype(np.int32)),
                     binary(nodes, np.append(0, np.cumsum(length)) * sent)],
                    names=["key", "id", "start", "length", "nodes"])

            # Known repeats, and those within this piece, need no partner.
            yield rows(np.flatnonzero(known | repeating(whole)), texts.astype(np.uint64), False)
            yield rows(np.flatnonzero(~known), key, True)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, length = table["key"].to_numpy(), table["length"].to_numpy()
            sent = table["nodes"].combine_chunks()
            sure = np.diff(np.frombuffer(sent.buffers()[1], np.int32)[sent.offset:sent.offset + len(sent) + 1]) == 0
            same = key[1:] == key[:-1]
            some = np.flatnonzero((np.append(same, False) | np.append(False, same)) & ~sure)
            ids, start = table["id"].to_numpy(), table["start"].to_numpy()
            found = [(ids[sure], start[sure], start[sure] + length[sure] - 1 + n)]
            if len(some):
                nodes = np.frombuffer(b"".join(sent.take(pa.array(some)).to_pylist()), np.uint8).reshape(-1, NODE_BYTES)
                full = np.zeros((len(nodes), 8), np.uint8)
                full[:, :NODE_BYTES] = nodes
                size = length[some]
                row = np.repeat(some, size)
                leaves = full.view(np.uint64).ravel() + mixed(key[row].view(np.uint64).copy())
                at = np.flatnonzero(repeating(leaves))
                offset = at - np.repeat(np.cumsum(size) - size, size)[at]
                first = np.append(True, (np.diff(at) != 1) | (np.diff(row[at]) != 0))[:len(at)]
                last = np.append(first[1:], True)[:len(at)]
                found.append((ids[row[at[first]]], start[row[at[first]]] + offset[first],
                              start[row[at[last]]] + offset[last] + n))
            id_, begin, end = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_pydict({"id": id_, "start": begin.astype(np.int32), "end": end.astype(np.int32)})

    return (docs.mapInArrow(send, "key long, id long, start int, length int, nodes binary")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(repeated, "id long, start int, end int"))


def remove_repeats(docs: DataFrame, n: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop all words that lie in a window of ``n`` words found more than once.

    Words are parted by white space and compared unchanged.  A window repeats
    if its words also start anywhere else, in the same text or another; all
    its copies go.  Returns ``id`` (the key, an integer), ``n_words``,
    ``n_removed`` and ``kept``, the words left joined by single spaces.  A
    null text has no words.  Keys must tell rows apart: rows with equal keys
    lose the words at each other's repeats too.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spans = repeated_spans(docs, n).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
                own = (text or "").encode().split()
                total.append(len(own))
                if spans.is_valid:
                    pairs = np.stack([f.to_numpy() for f in spans.values.flatten()])
                    edge = np.zeros(len(own) + 1, np.int64)
                    inside = pairs[:, pairs[1] <= len(own)]
                    np.add.at(edge, inside[0], 1)
                    np.add.at(edge, inside[1], -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(own))
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return docs.join(spans, "id", "left").mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
