"""Look up every value of long lists in a table of any size.

Joining a corpus's words or token pairs to a table one by one would shuffle a
row for each of them.  Here the lists of neighbouring rows are packed
together: a pack holds each distinct value once, and each list the places of
its values in the pack.  Only the packs' distinct values are joined to the
table, and what they find comes back to the pack.  A value that is in every
text is one row for each pack, so it fills no task.  A bounded list of common
values can be known beforehand; these aren't joined at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_batches

#: A pack ends with the batch that brings it to so many values, or bytes of
#: distinct ones.
PACKED, PACKED_BYTES = 2_000_000, 32 << 20


def squeezed(places: np.ndarray) -> bytes:
    """Compress 32-bit places, byte by byte of all of them: most are small."""
    planes = places.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueezed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack(rows: DataFrame, values: str, name: str, common: pa.Array | None = None) -> DataFrame:
    """Pack the lists in column ``values``, and store the result as ``name``.

    The other columns stay.  ``pack`` is the pack's number, ``row`` the row's
    number in it and ``size`` that of the row's list.  A pack's first row also has the ``places`` of all its
    values, its distinct ``values`` and how many ``times`` each is in the pack.
    Values in ``common`` have the first places, in its order, and are left out
    of ``values``.  A null list is an empty one.
    """
    spark = rows.sparkSession
    small_batches(spark)
    others = [c for c in rows.columns if c != values]
    known = spark.sparkContext.broadcast(common if common is not None and len(common) else None)

    def packed(held: list[pa.RecordBatch], sizes: list[np.ndarray], lists: list[pa.Array],
               number: int) -> Iterator[pa.RecordBatch]:
        coded = pa.chunked_array(lists).unify_dictionaries().combine_chunks()
        distinct, places = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        times = np.bincount(places, minlength=len(distinct)).astype(np.int64)
        found = np.full(len(distinct), -1)
        n_known = 0
        if known.value is not None:
            n_known = len(known.value)
            found = pc.index_in(distinct, value_set=known.value).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        # Frequent values get small places; the others are in order, which packs better.
        new = pc.sort_indices(pa.table({"times": times, "value": distinct}),
                              [("times", "descending"), ("value", "ascending")]).to_numpy().astype(np.int64)
        new = new[found[new] < 0]
        found[new] = n_known + np.arange(len(new))
        sizes = np.concatenate(sizes)
        first = pa.array((np.minimum(np.arange(len(sizes) + 1), 1) * len(new)).astype(np.int32))
        later = pa.array(np.arange(len(sizes)) > 0)
        yield from pa.table([
            *pa.Table.from_batches(held).columns,
            pa.array(np.full(len(sizes), number)), pa.array(np.arange(len(sizes)), pa.int32()), pa.array(sizes, pa.int32()),
            pa.array([squeezed(found[places])] + [None] * (len(sizes) - 1), pa.binary()),
            pa.ListArray.from_arrays(first, distinct.take(pa.array(new)), mask=later),
            pa.ListArray.from_arrays(first, pa.array(times[new]), mask=later),
        ], names=[*others, "pack", "row", "size", "places", "values", "times"]).combine_chunks().to_batches()

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, sizes, lists, size, volume = [], [], [], 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch.select(others))
            sizes.append(batch[values].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            lists.append(batch[values].flatten().dictionary_encode())
            size += len(lists[-1])
            volume += lists[-1].dictionary.nbytes
            if size >= PACKED or volume >= PACKED_BYTES:
                yield from packed(held, sizes, lists, number)
                number, held, sizes, lists, size, volume = number + 1, [], [], [], 0, 0
                pa.default_memory_pool().release_unused()
        if held:
            yield from packed(held, sizes, lists, number)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != values)
    kind = rows.schema[values].dataType.simpleString()
    return saved(rows.mapInArrow(
        packs, f"{kept}pack long, row int, size int, places binary, values {kind}, times array<long>"), name)


def distinct_values(packs: DataFrame) -> DataFrame:
    """One row for each distinct value of each pack: ``pack, place, value, times``."""
    return (packs.where("values IS NOT NULL")
            .select("pack", F.posexplode(F.arrays_zip("values", "times")).alias("place", "entry"))
            .select("pack", "place", F.col("entry.values").alias("value"), F.col("entry.times").alias("times")))


def unpack(packs: DataFrame, found: DataFrame, combine: Callable[[pa.Table, pa.Table], pa.Table],
           schema: str) -> DataFrame:
    """Bring what was ``found`` for distinct values back to the lists.

    ``combine`` gets a pack's rows in their order and what was ``found`` for it,
    in any order, and returns the rows of the result.
    """
    def whole(rows: pa.Table, entries: pa.Table) -> pa.Table:
        result = combine(rows.sort_by("row"), entries)
        pa.default_memory_pool().release_unused()
        return result

    return (packs.drop("values", "times").groupBy("pack")
            .cogroup(found.withColumnRenamed("pack", "of_pack").groupBy("of_pack")).applyInArrow(whole, schema))


def listed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The places of a pack's lists, one list after another, and each list's
    bounds among them, in the order of its ``rows``."""
    sizes = rows["size"].to_numpy()
    data = rows["places"].drop_null()[0].as_py()
    return unsqueezed(data), np.cumsum(np.append(0, sizes))
