"""Write documents as token ids to seekable compressed files, and read them.

A file is a row of independent zstandard frames, one for each document, each
with its ids as little-endian unsigned 32-bit integers.  Two frames that
zstandard skips follow: the documents' keys, then the seek table of the
zstandard seekable format with both sizes and a checksum for each frame.  Any
zstandard tool can unpack a whole file; ``TokenFile`` reads the tables at the
end and then unpacks only the documents asked for.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_batches
from rivulet.llm.text import pieces
from rivulet.session import run_dir

SKIPPED = 0x184D2A50       # first of the magic numbers of skipped frames
SEEK_TABLE = 0x184D2A5E    # the skipped frame that holds the seek table
SEEKABLE = 0x8F92EAB1      # last four bytes of a seekable file
CHECKSUMS = 0x80           # flag: the seek table has checksums
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

#: Words, and parts of words, whose ids a Python worker remembers before it
#: forgets all but those just met; about 150 bytes each.
REMEMBERED = 1_200_000
#: Bytes of text encoded at once: each of their distinct words is looked up once.
AT_ONCE = 4 << 20
#: Parts encoded in one call, and the part that stands between them.
TOGETHER, BETWEEN = 100, "0"

#: Between a letter or digit and the ASCII punctuation that follows it; not
#: after the one letter whose lower case ends with a combining dot.
PUNCTUATED = re.compile(r"(?<=[^\W_\u0130])(?=[!-/:-@\[-`{-~])")


def opened(path: str, mode: str):
    """Open a path or URI of any file system that pyarrow knows."""
    store, name = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
    return store.open_output_stream(name, compression=None) if mode == "w" else store.open_input_file(name)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to a new file; ``close`` writes the tables."""

    def __init__(self, path: str, level: int = 1):
        self.out, self.entries, self.keys = opened(path, "w"), [], []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, key: int, ids: bytes) -> None:
        packed = self.compressor.compress(ids)
        self.out.write(packed)
        self.entries.append((len(packed), len(ids), checksum(ids)))
        self.keys.append(key)

    def close(self) -> None:
        keys = np.array(self.keys, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPED, len(keys)) + keys)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


class TokenFile:
    """Random access to the documents of one file, in the order written."""

    def __init__(self, path: str):
        self.data = opened(path, "r")
        size = self.data.size()
        n, flags, magic = FOOTER.unpack(self.data.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{path} does not end with a seek table")
        table = size - FOOTER.size - n * ENTRY.itemsize
        self.entries = np.frombuffer(self.data.read_at(n * ENTRY.itemsize, table), ENTRY)
        self.keys = np.frombuffer(self.data.read_at(8 * n, table - 8 - 8 * n), "<i8")
        ends = np.cumsum(self.entries["packed"], dtype=np.int64)
        self.starts = ends - self.entries["packed"]
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.keys)

    def read(self, i: int) -> bytes:
        """The ids of document ``i``; its checksum is verified."""
        entry = self.entries[i]
        ids = self.decompressor.decompress(self.data.read_at(int(entry["packed"]), int(self.starts[i])))
        if checksum(ids) != entry["checksum"]:
            raise ValueError(f"document {self.keys[i]} is damaged")
        return ids

    def close(self) -> None:
        self.data.close()


class Encoder:
    """Encodes texts with a tokenizer and ends each with ``end_id``.

    ``by_word`` is for tokenizers that drop white space, ignore the case of
    A-Z, and part words from punctuation after them and digits from all else.
    Each word is then put together from parts that are encoded once and
    remembered, which gives the same ids many times faster.  Texts that may
    name a special token are encoded as a whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark spreads the work
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.end, self.by_word = struct.pack("<I", end_id), by_word
        self.words: dict[bytes, bytes] = {}
        self.between = self._encode([BETWEEN])[0]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e)}I", *e.ids)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_parts(self, parts: list[bytes]) -> None:
        """Encode parts, many in one call: ids of ``BETWEEN`` tell them apart."""
        alone = [part for part in parts if BETWEEN.encode() in part]
        rest = [part for part in parts if BETWEEN.encode() not in part]
        groups = [rest[i:i + TOGETHER] for i in range(0, len(rest), TOGETHER)]
        for group, ids in zip(groups, self._encode([f" {BETWEEN} ".encode().join(group).decode() for group in groups])):
            ends = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.between, "<u4")[0])
            if len(ends) != len(group) - 1:
                alone += group
                continue
            self.words.update(zip(group, map(ids.__getitem__, map(slice, [0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)]))))
        self.words.update(zip(alone, self._encode([part.decode() for part in alone])))

    def _learn_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of new words.  Parts are words too, and are remembered with them."""
        lines = PUNCTUATED.sub(" ", b"\n".join(words).lower().decode()).encode().split(b"\n")
        split = {word: line.split() for word, line in zip(words, lines) if b" " in line}
        single = {line for line in lines if b" " not in line}
        self._learn_parts(list(filterfalse(self.words.__contains__, single.union(*split.values()))))
        known = self.words.__getitem__
        self.words.update([(word, b"".join(map(known, parts))) for word, parts in split.items()])
        self.words.update([(word, known(line)) for word, line in zip(words, lines) if word != line and word not in split])
        return list(map(known, words))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = [not self.by_word or any(token in text for token in self.special) for text in texts]
        words = pc.ascii_split_whitespace(pa.array(["" if alone else text for text, alone in zip(texts, whole)], pa.string()))
        # Each distinct word is looked up once; arrays then put its ids in all its places.
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = np.array([*map(self.words.get, distinct), None], object)[:-1]
        new = np.equal(ids, None)
        if len(self.words) > REMEMBERED:
            self.words = dict(zip(distinct[~new], ids[~new]))
        if new.any():
            ids[new] = self._learn_words(distinct[new].tolist())
        ids = pa.array(ids, pa.large_binary()).take(places.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary()))
        for text, alone, own in zip(texts, whole, joined.to_pylist()):
            yield (self._encode([text])[0] if alone else own) + self.end


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str, end_id: int, by_word: bool) -> Encoder:
    """The worker's encoder, which tasks that follow each other share."""
    return Encoder(tokenizer_json, end_id, by_word)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      key: str = "doc_id", text: str = "text", by_word: bool = False) -> DataFrame:
    """Encode ``docs`` and write the ids in ascending key order.

    ``tokenizer`` is the path of a ``tokenizers`` file, readable where this is
    called; ``folder`` is on shared storage and new by default.  Each task
    writes one file of a range of keys.  Rows with equal keys follow each
    other by text, a null key comes first and is written as -1, and a null or
    empty text is a document of one id.  Returns the files that belong to the
    result, ``path, first_key, docs, tokens, start`` (ids in all files
    before); files of tasks that failed are never among them.
    """
    spark = docs.sparkSession
    small_batches(docs.sparkSession)
    folder = folder or run_dir(spark, "llm", "tokens")
    with open(tokenizer, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    _, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = writer = None
        tokens = 0
        for batch in pieces(batches, size=AT_ONCE):
            if writer is None:
                store, _ = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
                store.create_dir(root, recursive=True)
                path = f"{folder}/{uuid.uuid4().hex}.zst"
                writer, encoder = TokenFileWriter(path), encoder_for(model.value, end_id, by_word)
            for doc, ids in zip(batch["key"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                writer.add(doc, ids)
                tokens += len(ids) // 4
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_key": [writer.keys[0]],
                                              "docs": [len(writer.keys)], "tokens": [tokens]})

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("key"),
                       F.coalesce(text, F.lit("")).alias("text"))
    files = saved(rows.repartitionByRange("key").sortWithinPartitions("key", "text")
                  .mapInArrow(write, "path string, first_key long, docs long, tokens long"), "token_files")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document of the files that ``write_token_files`` returned.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of its ids as stored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                n = file.entries["size"].astype(np.int64) // 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": file.keys, "start": start + np.cumsum(n) - n, "n_tokens": n,
                    "ids_crc32": pa.array([zlib.crc32(file.read(i)) for i in range(len(file))], pa.int64())})
                file.close()

    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("path", "start").repartition(spread, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
