"""Exact near-duplicate classes of documents by shared word n-grams.

A document is the set of its distinct n-grams, and two documents link when
the Jaccard similarity of their sets reaches a threshold.

1. Documents with equal sets are one from here on.
2. Each set names its partners by its first n-grams in one common order, as
   many as two similar sets can't do without sharing one.  N-grams that are
   frequent in a sample come last in that order, so widespread passages name
   hardly anyone.  The sample only sets the order, never the result.
3. The n-grams of a set are hashed into groups, and the group counts are a
   point.  The sum of the smaller coordinates of two points bounds how many
   n-grams the sets share.  Among documents that share a name, points are
   packed into boxes by size, and whole boxes are ruled out by the same bound
   on their largest coordinates (an R-tree of one level).
4. How many names a pair shares bounds its similarity once more: what the
   sets can share beyond their first n-grams is known.
5. Documents joined by pairs that survive form clusters.  Only here whole
   sets are sent, once for each document, and links are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.storage import saved, small_batches
from rivulet.llm.text import SPACED_LOWER, Known, binary, pieces, runs, whole_groups, words

GROUPS = 128
#: Larger sets could overflow a one-byte group count; they are never ruled out.
COUNTED = 12_000
#: Rows in a box of the index.
BOX = 16
#: Blocks of documents that share a name have all their pairs compared, and
#: the names of a pair counted, up to this size; larger ones are searched
#: through the index.
BLOCK = 64
#: Documents in the sample that finds frequent n-grams, and the number of
#: them that an n-gram must be in.  The list has at most (n-grams in the
#: sample) / FREQUENT entries.
SAMPLE, FREQUENT = 20_000, 5
#: N-grams compared in one task; larger clusters are cut into chunks, and each
#: pair of chunks is compared.
CHUNK = 2_000_000
#: Holders of a set's n-grams counted at once.  Copies hold all of them, so
#: their number can be far above that of the n-grams compared.
AT_ONCE = 500_000
#: Most rows of (document, cluster) that are broadcast.
BROADCAST_ROWS = 2_000_000


def shingles(text: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct n-grams; a text of
    fewer words is one n-gram, one without words has none."""
    found = words(text, SPACED_LOWER)
    grams = runs(found.hashes, n)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        else:
            out.append(runs(found.hashes[a:b], b - a) if b > a else grams[:0])
    return out


def alike(shared, a, b, percent: int):
    """Whether sets of sizes a and b that share so many are similar enough."""
    return shared * (100 + percent) >= percent * (a + b)


def names_of(size, percent: int):
    """How many n-grams name a set: all that similar sets could differ in, and one."""
    return size - -(-percent * size // 100) + 1


def _frequent(docs: DataFrame, n: int) -> Known:
    total = docs.count()
    some = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * float(total) < float(SAMPLE) * (1 << 20))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_pydict({"gram": np.concatenate(shingles(batch["text"], n)).view(np.int64)})

    found = some.mapInArrow(grams, "gram long").groupBy("gram").count().where(F.col("count") >= FREQUENT)
    return Known(found.select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def survivors(size: np.ndarray, points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that tie together the documents of a block whose sets may link.

    Rows are sorted by size.  Starting from a row, all rows not reached yet
    that may link to it are tied to it, and the search goes on from those."""
    n = len(size)
    left = np.ones(n, bool)
    boxes = np.arange(0, n, BOX)
    top = np.maximum.reduceat(points, boxes)
    small = size[boxes]
    large = size[np.minimum(boxes + BOX, n) - 1]
    pairs = []
    for seed in range(n):
        if not left[seed]:
            continue
        left[seed] = False
        queue = [seed]
        while queue:
            x = queue.pop()
            near = (small * percent <= size[x] * 100) & (large * 100 >= size[x] * percent)
            bound = np.minimum(top, points[x]).sum(1, dtype=np.int64)
            near &= alike(bound, size[x], small, percent) | (large > COUNTED) | (size[x] > COUNTED)
            rows = (boxes[near][:, None] + np.arange(BOX)).ravel()
            rows = rows[rows < n]
            rows = rows[left[rows]]
            if len(rows):
                bound = np.minimum(points[rows], points[x]).sum(1, dtype=np.int64)
                rows = rows[(alike(bound, size[x], size[rows], percent) | (size[rows] > COUNTED) | (size[x] > COUNTED))
                            & (size[rows] * 100 >= size[x] * percent) & (size[rows] * percent <= size[x] * 100)]
                left[rows] = False
                queue += rows.tolist()
                pairs.append((np.full(len(rows), x), rows))
    if not pairs:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(map(np.concatenate, zip(*pairs)))


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that tie together similar sets, each verified exactly.

    An index from n-grams to the sets that hold them counts what a set shares
    with all others, so sets with little in common cost little.  Sets leave
    the index once they are reached."""
    size = np.array([len(s) for s in sets])
    start = np.cumsum(size) - size
    grams = np.concatenate(sets)
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    number = np.empty(len(grams), np.int32)
    number[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(np.append(first, len(grams))))
    first = np.append(first, len(grams))
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), size)[order]
    del grams, order
    left, indexed = np.ones(len(sets), bool), len(sets)
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        left[seed] = False
        queue = [seed]
        while queue:
            x = queue.pop()
            if 2 * left.sum() < indexed:
                stay, indexed = left[holders], left.sum()
                first = np.append(0, np.cumsum(stay))[first]
                holders = holders[stay]
            own = number[start[x]:start[x] + size[x]]
            count = first[own + 1] - first[own]
            shared, step = np.zeros(len(sets), np.int64), max(1, AT_ONCE // max(1, count.max()))
            for i in range(0, len(own), step):
                many = count[i:i + step]
                at = np.arange(many.sum()) + np.repeat(first[own[i:i + step]] - np.cumsum(many) + many, many)
                shared += np.bincount(holders[at], minlength=len(sets))
            near = np.flatnonzero(left & alike(shared, size[x], size, percent))
            left[near] = False
            queue += near.tolist()
            yield from ((x, y) for y in near.tolist())


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      n: int = 5, percent: int = 75) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are parted by white space, with A-Z lower-cased.  Returns one row
    for each row of ``docs``: ``id`` (its key), ``n_shingles`` (size of its
    set) and ``component`` (the smallest key that links lead to, its own
    included).  Null texts and texts without words link with nothing.  Keys
    are integers; rows with equal keys count as one document for links.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    broadcast = docs.sparkSession.sparkContext.broadcast
    common = broadcast(_frequent(docs, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingles(batch["text"], n)
            names, points, digests = [], np.zeros((len(sets), GROUPS), np.uint8), []
            for i, own in enumerate(sets):
                last = common.value.holds(own)
                ordered = np.concatenate([own[~last], own[last]])
                names.append(ordered[:names_of(len(own), percent)])
                points[i] = np.minimum(np.bincount(own.view(np.int64) & (GROUPS - 1), minlength=GROUPS), 255)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            ends = np.cumsum([0, *map(len, names)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(names).view(np.int64))),
                 binary(points, np.arange(len(sets) + 1))], names=["id", "n", "digest", "names", "point"])

    sets = saved(docs.mapInArrow(describe, "id long, n long, digest binary, names array<long>, point binary"), "sets")
    distinct = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"),
                                                         F.first("names").alias("names"), F.first("point").alias("point"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            name = table["key"].to_numpy()
            same = name[1:] == name[:-1]
            several = np.append(same, False) | np.append(False, same)
            yield from table.filter(pa.array(several)).combine_chunks().to_batches()

    # Few names are shared.  They are stored, so the shuffle files of all names go before others are written.
    named = saved(distinct.select(F.explode("names").alias("key"), "id").repartition("key").sortWithinPartitions("key")
                  .mapInArrow(shared, "key long, id long"), "named")
    blocks = named.join(distinct.select("id", "n", "point"), "id")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            if not table.num_rows:
                continue
            name, ids, size = (table[c].to_numpy() for c in ("key", "id", "n"))
            points = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint8).reshape(-1, GROUPS)
            starts = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
            length = np.diff(np.append(starts, len(name)))
            small = np.repeat(length <= BLOCK, length)
            found = []
            for step in range(1, min(BLOCK, len(name))):
                at = np.flatnonzero((name[step:] == name[:-step]) & small[step:])
                if not len(at):
                    break
                at = at[size[at] * 100 >= size[at + step] * percent]
                bound = np.minimum(points[at], points[at + step]).sum(1, dtype=np.int64)
                at = at[alike(bound, size[at], size[at + step], percent) | (size[at + step] > COUNTED)]
                larger = size[at + step]
                both = -(-percent * (size[at] + larger) // (100 + percent))
                found.append((ids[at], ids[at + step], both - larger + names_of(larger, percent)))
            for a, m in zip(starts[length > BLOCK].tolist(), length[length > BLOCK].tolist()):
                x, y = survivors(size[a:a + m], points[a:a + m], percent)
                found.append((ids[a + x], ids[a + y], np.zeros(len(x), np.int64)))
            if found:
                a, b, need = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b), "need": need})

    # A pair comes once for each name it shares; ``need`` is 0 from the index.
    pairs = (blocks.repartition("key").sortWithinPartitions("key", "n", "id")
             .mapInArrow(candidates, "a long, b long, need long")
             .groupBy("a", "b").agg(F.count("*").alias("names"), F.min("need").alias("need"))
             .where("names >= need").select("a", "b"))
    clusters = components(pairs).join(distinct.select(F.col("id").alias("node"), "n"), "node")
    clusters = saved(clusters.withColumnRenamed("node", "id"), "clusters")
    parts = clusters.groupBy("root").agg(F.ceil(F.sum("n") / CHUNK).alias("chunks"))
    members = saved(clusters.select("id", "root").join(parts, "root"), "members")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    own, other = F.pmod(F.xxhash64("id"), F.col("chunks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    tasks = (docs.join(members, "id").withColumn("other", other)
             .select(F.xxhash64("root", F.least(own, "other"), F.greatest(own, "other")).alias("key"), "id", "text"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingles(batch["text"], n)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["id"], binary(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))],
                names=["key", "id", "grams"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            name, ids = table["key"].to_numpy(), table["id"].to_numpy()
            bounds = np.flatnonzero(np.append(True, name[1:] != name[:-1])).tolist() + [len(name)]
            grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
            found = [(ids[a + x], ids[a + y]) for a, b in zip(bounds, bounds[1:]) for x, y in linked(grams[a:b], percent)]
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    links = (tasks.mapInArrow(expand, "key long, id long, grams binary")
             .repartition("key").sortWithinPartitions("key", "id").mapInArrow(verify, "a long, b long"))
    roots = components(links)
    classes = (distinct.select("digest", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("digest", F.coalesce("root", "id").alias("root")))
    return (sets.select("id", "n", "digest").join(classes, "digest", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component")))
