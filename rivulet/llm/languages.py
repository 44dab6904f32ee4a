"""Tell the language of texts by filters of letter n-grams.

Each language has a Bloom filter of the n-grams typical of it.  The filters
are sliced by bit: slot i of all of them is one number with a bit for each
language, so looking up an n-gram returns every language that has it at once.
A text belongs to the language whose bit is set most often, after taking off
the hits that a filter of its fill gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import small_batches
from rivulet.llm.text import mixed, pieces, utf8, with_field

#: Bytes in an n-gram.
GRAM = 4
SLOT_BITS = 18
#: Labelled texts of each language that filters are learned from, and the
#: most n-grams that go into each.
TEXTS, TYPICAL = 2_000, 4_000
UNDETERMINED = "und"

# Letters lower-cased; whatever is not a letter or beyond ASCII parts words.
_folded = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts and the text of each, without those of blanks."""
    data, offsets = utf8(column)
    letters = _folded[data]
    count = max(0, len(letters) - GRAM + 1)
    out = np.zeros(count, np.uint32)
    for k in range(GRAM):
        out |= letters[k:k + count].astype(np.uint32) << np.uint32(8 * k)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    blank = (letters[1:count + 1] == 32) & (letters[2:count + 2] == 32)
    own = (np.arange(count) + GRAM <= offsets[texts + 1]) & ~blank
    return out[own], texts[own]


def slots(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both slots of each n-gram."""
    hashes = mixed(found.astype(np.uint64) + np.uint64(1))
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(32) & mask).astype(np.int64)


@dataclass
class Filters:
    """``sliced[k, i]``: slot i of the filters of languages 64k to 64k + 63."""

    names: list[str]
    sliced: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, typical: dict[str, np.ndarray]) -> Filters:
        names = sorted(typical)
        sliced = np.zeros((max(1, -(-len(names) // 64)), 1 << SLOT_BITS), np.uint64)
        chance = []
        for k, name in enumerate(names):
            for place in slots(typical[name]):
                sliced[k // 64, place] |= np.uint64(1 << k % 64)
            fill = np.count_nonzero(sliced[k // 64] >> np.uint64(k % 64) & np.uint64(1)) / (1 << SLOT_BITS)
            chance.append(fill ** 2)
        return cls(names, sliced, np.array(chance))

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that
        the language has, corrected for hits by chance."""
        found, texts = grams(column)
        a, b = slots(found)
        total = np.maximum(np.bincount(texts, minlength=len(column)), 1)
        out = np.zeros((len(column), len(self.names)))
        for k in range(len(self.names)):
            if k % 64 == 0:
                languages = self.sliced[k // 64][a] & self.sliced[k // 64][b]
            has = (languages >> np.uint64(k % 64) & np.uint64(1)).astype(bool)
            hits = np.bincount(texts[has], minlength=len(column)) / total
            out[:, k] = np.maximum(hits - self.chance[k], 0) / (1 - self.chance[k])
        return out


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang",
          texts: int = TEXTS, typical: int = TYPICAL) -> Filters:
    """Learn filters from a sample of about ``texts`` labelled texts of each
    language.  The sample follows from the texts' hashes.  Rows without a
    text or language are left out."""
    small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Filters.of({})
    share = F.create_map(*[F.lit(x) for name, size in sizes.items() for x in (name, texts / size)])
    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, texts = grams(batch["text"])
            names = np.array(batch["lang"].to_pylist(), object)
            for name in set(names):
                values, counts = np.unique(found[(names == name)[texts]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(values), "gram": values.astype(np.int64), "n": counts})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (some.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= typical)
           .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    return Filters.of({name: np.zeros(0, np.uint32) for name in sizes}
                      | {row.lang: np.array(row.grams, np.uint32) for row in top})


def identify(docs: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """Tell the language of each text.

    Returns one row for each row of ``docs``: ``doc`` (a struct of its
    columns, so no name can clash), ``language``, ``score`` (its share of
    n-grams over the sum of the two best shares, so from 0.5 for a draw to 1)
    and ``share``.  Null texts and texts without a letter are ``und`` with
    score 0; a text with letters but no known n-gram gets the first language
    with score 0.  Ties go to the language that comes first by name.
    """
    small_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(filters)
    rows = docs.select(F.struct("*").alias("doc"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = rows.select("doc", F.lit("").alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("share")).schema

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.names, UNDETERMINED], object)
        for batch in pieces(with_field(batches, "doc", text)):
            shares = np.column_stack([model.value.shares(batch["text"]), np.zeros((batch.num_rows, 2))])
            letters = batch["letters"].to_numpy(zero_copy_only=False) & (len(names) > 1)
            best = np.where(letters, shares[:, :max(1, len(names) - 1)].argmax(1), len(names) - 1)
            top = -np.partition(-shares, 1, axis=1)[:, :2]
            share = np.where(letters, top[:, 0], 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(names[best], pa.string()),
                 pa.array(share / np.maximum(top.sum(1), 1e-12)), pa.array(share)],
                names=["doc", "language", "score", "share"])

    return rows.mapInArrow(tell, schema)
