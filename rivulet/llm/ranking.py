"""The best documents for each of many queries, ranked by their shared terms.

A term counts more the rarer it is, the more often a document has it and the
shorter the document is.  Each task indexes its documents: every term has the
list of documents that hold it.  Spark deals similar documents to the same
tasks, next to each other, so each list is cut into blocks of similar ones.  A
block is summed up by the highest value of each term in any of its documents.
No document of a block scores more than the query does against that summary;
where this is less than the query's best scores so far, the block is skipped.
What is skipped can't be among the best, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_batches
from rivulet.llm.text import ALPHANUMERIC, Known, pieces, words

#: Queries are taken in blocks of about this many characters, so any number of
#: them can be asked.
BLOCK_CHARS = 2_000_000
#: Documents of a block of a term's list, and how many blocks are read before
#: the best scores are looked at again.
BLOCK, AT_ONCE = 128, 16
#: Entries of all lists in one index; a task makes as many indexes as it needs.
INDEXED = 1_000_000
#: Terms with the same remainder share a coordinate of the summaries.
COORDINATES = 4096
#: Values are below a million and are rounded up to multiples of STEP there.
STEP = -(-1_000_000 // 255)
#: Sampled documents that others are likened to, and that give each query a
#: first score to beat.  They only save work and never change the result.
CENTRES, SAMPLE = 256, 20_000


@dataclass
class Queries:
    """A block of queries.  ``terms`` are the sorted hashes of all their terms;
    entry i of ``asked`` has query i's terms, as places there, and their
    weights; ``beat`` is a score that its k-th best document reaches."""

    ids: pa.Array
    terms: np.ndarray
    asked: list[tuple[np.ndarray, np.ndarray]]
    beat: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        found = words(texts, ALPHANUMERIC)
        terms, places = np.unique(found.hashes, return_inverse=True)
        asked = [np.unique(places[a:b], return_counts=True) for a, b in zip(found.first, found.first[1:])]
        return cls(ids, terms, asked, np.ones(len(ids), np.int64))

    def weighted(self, weights: np.ndarray) -> Queries:
        return replace(self, asked=[(terms, times * weights[terms]) for terms, times in self.asked])


def term_values(times: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """Value of a term that a document has so many times, below a million."""
    return 1_000_000_000 * times // (1000 * times + 12 * measure)


class Index:
    """Blocked lists of the documents that hold each term.

    Entries are sorted by document; ``doc``, ``term`` and ``value`` say which
    document has which term at which value."""

    def __init__(self, n_docs: int, n_terms: int, doc: np.ndarray, term: np.ndarray, value: np.ndarray):
        width = min(n_terms, COORDINATES)
        points = np.zeros((n_docs, width), np.uint8)
        np.maximum.at(points, (doc, term % width), (-(-value // STEP)).astype(np.uint8))
        order = np.argsort(term, kind="stable")
        self.docs, listed = doc[order], term[order]
        first = np.searchsorted(listed, np.arange(n_terms + 1))
        blocks = -(-np.diff(first) // BLOCK)
        #: The blocks of term t are first_block[t] .. first_block[t + 1] - 1.
        self.first_block = np.append(0, np.cumsum(blocks))
        nth = np.arange(self.first_block[-1]) - np.repeat(self.first_block[:-1], blocks)
        self.starts = np.append(np.repeat(first[:-1], blocks) + nth * BLOCK, len(doc))
        self.summaries = np.zeros((len(self.starts) - 1, width), np.uint8)
        for i, (a, b) in enumerate(zip(self.starts.tolist(), self.starts[1:].tolist())):
            points[self.docs[a:b]].max(0, out=self.summaries[i])
        self.n_terms, self.keys, self.value = n_terms, doc * n_terms + term, value
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.value = self.keys[order], value[order]

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.value[at], 0) @ weights

    def best(self, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, beat: int,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents that score at least ``beat``, and their scores."""
        blocks = np.concatenate([np.arange(self.first_block[t], self.first_block[t + 1]) for t in terms])
        most = self.summaries[blocks[:, None], terms % self.summaries.shape[1]].astype(np.int64) @ (weights * STEP)
        order = np.argsort(-most)
        order = order[most[order] >= beat]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), AT_ONCE):
            some = order[at:at + AT_ONCE]
            some = blocks[some[most[some] >= beat]]
            if not len(some):
                break
            new = np.unique(np.concatenate([self.docs[self.starts[b]:self.starts[b + 1]] for b in some]))
            new = new[~np.isin(new, docs)]
            found = self.scores(new, terms, weights)
            docs, scores = np.append(docs, new), np.append(scores, found)
            if len(scores) >= k:
                beat = max(beat, int(np.partition(scores, -k)[-k]))
        kept = scores >= beat
        docs, scores = docs[kept], scores[kept]
        order = np.lexsort((ids[docs], -scores))[:k]
        return docs[order], scores[order]


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and times of each entry of a batch of term vectors."""
    terms = batch["terms"]
    doc = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
    return doc, terms.flatten().to_numpy().astype(np.int64), batch["times"].flatten().to_numpy().astype(np.int64)


def term_vectors(docs: DataFrame, queries) -> DataFrame:
    """For each document its number of terms, and how often it has each term
    of the queries."""
    known = docs.sparkSession.sparkContext.broadcast(Known(queries.terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value.hashes
        for batch in pieces(batches):
            read = words(batch["text"], ALPHANUMERIC)
            at = np.flatnonzero(known.value.holds(read.hashes))
            doc = np.searchsorted(read.first, at, "right") - 1
            keys, times = np.unique(doc * len(terms) + np.searchsorted(terms, read.hashes[at]), return_counts=True)
            bounds = np.searchsorted(keys, np.arange(len(batch) + 1) * max(1, len(terms))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(np.diff(read.first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array((keys % max(1, len(terms))).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(times.astype(np.int32)))],
                names=["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _directions(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """A unit vector for each document, from its weighted terms."""
    doc, term, times = _lists(batch)
    points = np.zeros((batch.num_rows, CENTRES), np.float32)
    np.add.at(points, (doc, term % CENTRES), weights[term] * times / (times + 1))
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)


def rank(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
         query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best of ``docs`` for each of ``queries``: ``query`` (its id),
    ``rank`` (from 1), ``id`` (the document's key, an integer) and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased; a query's repeated terms count as often.  Documents that
    share no term with a query are never listed.  Equal scores go by ascending
    key, null last.  Queries with equal ids are ranked each by itself.  Null
    texts have no terms; an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col(key).cast("long"), last).alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == number).toArrow().combine_chunks()
        part = _rank_block(docs, Queries.of(block["query"].combine_chunks(), block["text"].combine_chunks()), k,
                           asked.schema["query"].dataType.simpleString(), number << 32)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", F.nullif("id", last).alias("id"), "score"))


def _rank_block(docs: DataFrame, queries: Queries, k: int, id_type: str, number: int) -> DataFrame:
    """The best documents for a block of queries in each part of the corpus."""
    spark = docs.sparkSession
    vectors = saved(term_vectors(docs, queries), "term_vectors")
    n_docs, n_all = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]  # one row for each term of the queries at most
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries = queries.weighted(weights)
    filled = vectors.where(F.size("terms") > 0)
    sample = filled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * float(n_docs) < float(SAMPLE) * (1 << 20))
    centres = sample.orderBy(F.xxhash64("id")).limit(CENTRES).toArrow().combine_chunks().to_batches()
    shared = spark.sparkContext.broadcast(
        (weights, np.concatenate([_directions(b, weights) for b in centres]) if centres else None))

    def likened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, centres = shared.value
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(_directions(batch, weights) @ centres.T), axis=1)[:, :2]
                near = near[:, 0] * CENTRES + near[:, -1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int64())],
                                                 names=[*batch.schema.names, "near"])

    def searched(rows: DataFrame, queries: Queries) -> DataFrame:
        asked = spark.sparkContext.broadcast(queries)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += len(batch["terms"].flatten())
                if size >= INDEXED:
                    yield from answers(held)
                    held, size = [], 0
            if size:
                yield from answers(held)

        def answers(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            ids, queries = batch["id"].to_numpy(), asked.value
            doc, term, times = _lists(batch)
            measure = 75 + 25 * batch["n"].to_numpy() * n_docs // n_all
            index = Index(len(ids), len(queries.terms), doc, term, term_values(times, measure[doc]))
            which, best, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, (terms, weights) in enumerate(queries.asked):
                if len(terms):
                    rows, score = index.best(ids, terms, weights, int(queries.beat[i]), k)
                    which += [i] * len(rows)
                    best.append(ids[rows])
                    scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(which, np.int64) + number), queries.ids.take(pa.array(which, pa.int64())),
                 pa.array(np.concatenate(best)), pa.array(np.concatenate(scores))],
                names=["asked", "query", "id", "score"])

        return rows.mapInArrow(search, f"asked long, query {id_type}, id long, score long")

    order = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    first = searched(sample, queries).withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    beat = queries.beat.copy()
    for row in first.select("asked", "score").collect():  # one row for each query at most
        beat[row["asked"] - number] = row["score"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = vectors.schema.add("near", "long")
    dealt = filled.mapInArrow(likened, schema).repartitionByRange(parts, "near", "id").sortWithinPartitions("near", "id")
    return searched(dealt, replace(queries, beat=np.maximum(beat, 1)))
