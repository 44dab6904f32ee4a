"""Encode a corpus with a byte-level BPE vocabulary by way of its distinct words.

Spark splits the texts into words with the vocabulary's own pattern.  A corpus
repeats most of its words, so each distinct one is encoded once, and its ids
are joined back to where the word stands.  Ids are decoded by looking each one
up in the table of the vocabulary's pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.packs import distinct_values, listed, pack, squeezed, unpack, unsqueezed
from rivulet.llm.storage import saved, small_batches
from rivulet.llm.text import pieces
from rivulet.llm.vocabulary import byte_level_pieces

#: How byte-level vocabularies part words: contractions, then letters, digits
#: or other signs with the space before them, then white space.
WORDS = (r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


#: Most words that are known before the corpus is read, and the longest of
#: them in bytes; texts in the sample they come from.  They spare most words a
#: join and never change the result.
COMMON, COMMON_BYTES, SAMPLE = 300_000, 64, 20_000


@lru_cache(maxsize=1)
def tokenizer_from(text: str):
    """The worker's tokenizer, which tasks that follow each other share."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark spreads the work
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text; it must be of the kind that ``WORDS`` splits."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    split = parts.get("pre_tokenizer") or {}
    if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or parts.get("normalizer")):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    return text


def split_words(text: Column, special: list[str]) -> Column:
    """The words of a text.  One that may name a special token, or has
    characters newer than the JVM's tables, is a single word: encoding it
    splits it as the tokenizer does."""
    whole = "|".join([r"\p{Cn}", *[re.escape(token) for token in special]])
    return (F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
            .when(text.rlike(whole), F.array(text))
            .otherwise(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))))


def binary_parts(column: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Bounds of the entries of a whole binary column, and its bytes."""
    _, ends, data = column.buffers()
    return np.frombuffer(ends, np.int32)[:len(column) + 1], data if data is not None else pa.py_buffer(b"")


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, without special tokens around it.

    ``tokenizer`` is the path of a ``tokenizers`` file, readable where this is
    called.  Returns one row for each row of ``docs``: ``id`` (its key, which
    may repeat or be null) and ``ids``, little-endian unsigned 32-bit integers.
    A null or empty text has none; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    source = read_tokenizer(tokenizer)
    model = spark.sparkContext.broadcast(source)
    special = [token["content"] for token in json.loads(source).get("added_tokens", [])]
    words = docs.select(F.col(key).alias("id"), split_words(F.col(text), special).alias("words"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``value`` by its ids.  Equal words follow each other."""
        tokenizer = tokenizer_from(model.value)
        for batch in pieces(batches, "value"):
            coded = batch["value"].dictionary_encode()
            found = tokenizer.encode_batch_fast(coded.dictionary.to_pylist(), add_special_tokens=False)
            ids = pa.array([np.array(one.ids, "<u4").tobytes() for one in found], pa.binary())
            yield batch.append_column("ids", ids.take(coded.indices))

    def for_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same, with all words of a pack in one small row: how many there
        are, their places, how many ids each has, and the ids."""
        for batch in encoded(batches):
            batch = batch.sort_by("pack")
            numbers, places = batch["pack"].to_numpy(), batch["place"].to_numpy()
            ends, data = binary_parts(batch["ids"])
            ids = np.frombuffer(data, "<u4")
            starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
            rows = [squeezed(np.concatenate([[b - a], places[a:b], np.diff(ends[a:b + 1]) // 4, ids[ends[a] // 4:ends[b] // 4]]))
                    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(numbers)])]
            yield pa.RecordBatch.from_pydict({"pack": numbers[starts], "found": pa.array(rows, pa.binary())})

    share = min(1.0, SAMPLE / max(1, docs.count()))
    often = (words.sample(share, seed=1).select(F.explode("words").alias("value"))
             .where(F.octet_length("value") <= COMMON_BYTES).groupBy("value").count()
             .orderBy(F.desc("count"), "value").limit(COMMON).repartition("value"))
    common = (often.mapInArrow(encoded, "value string, count long, ids binary").toArrow()
              .sort_by([("count", "descending")]).combine_chunks())
    common_ids = spark.sparkContext.broadcast(common["ids"].combine_chunks() if len(common) else pa.array([], pa.binary()))
    packs = pack(words, "words", "words", common["value"].combine_chunks() if len(common) else None)

    def assemble(rows: pa.Table, found: pa.Table) -> pa.Table:
        places, bounds = listed(rows)
        own, sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for row in found["found"].to_pylist():
            numbers = unsqueezed(row)
            n = int(numbers[0])
            own.append(numbers[1:n + 1].astype(np.int64))
            sizes.append(numbers[n + 1:2 * n + 1].astype(np.int64))
            ids.append(numbers[2 * n + 1:].tobytes())
        ends = np.append(0, 4 * np.cumsum(np.concatenate(sizes))).astype(np.int32)
        new = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(b"".join(ids))])
        new = new.take(pa.array(np.argsort(np.concatenate(own))))
        ids = pa.concat_arrays([common_ids.value, new])
        if len(places):
            ends, data = binary_parts(ids.take(pa.array(places)))
            ids = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends[bounds]), data])
        else:
            ids = pa.array([b""] * len(rows), pa.binary())
        return pa.table([rows["id"], ids], names=["id", "ids"])

    entries = distinct_values(packs)
    # Stored, so that the words' shuffle files are gone before whole packs are shuffled.
    found = saved(entries.select("pack", "place", "value").repartition("value").sortWithinPartitions("value")
                  .mapInArrow(for_packs, "pack long, found binary"), "word_ids")
    return unpack(packs, found, assemble, f"id {docs.schema[key].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``text`` that ``ids`` stand for, special tokens included.

    Bytes that are no UTF-8 become U+FFFD; null ids are an empty text, and ids
    beyond the vocabulary are an error."""
    spark = encoded.sparkSession
    small_batches(spark)
    table = spark.sparkContext.broadcast(byte_level_pieces(tokenizer_from(read_tokenizer(tokenizer))))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "ids"):
            ids = [np.frombuffer(one or b"", "<u4") for one in batch["ids"].to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)])
            ends, data = binary_parts(table.value.take(pa.array(np.concatenate(ids))))
            ends, data = ends[bounds], data.to_pybytes()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends.tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema)
    return encoded.mapInArrow(decoded, columns + "text string")
