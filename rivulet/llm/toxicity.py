"""Score texts by two Kneser-Ney models, one of toxic and one of ordinary text.

Both give each word a probability, once by itself and once after the word
before it.  Single words count by how many different words they follow, not by
how often they occur.  Counts are discounted, so what is rare decides little:
what that frees goes from pairs to single words, and from these to a model that
both classes share, made of how many texts of the whole corpus have a word.

The difference of the classes' log-likelihoods is a sum of gains, one for each
word and one more where it forms a known pair with the word before.  An insult is a few words of a long text, so
a text is as toxic as its strongest passage: the highest mean gain over a few
neighbouring words decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_batches
from rivulet.llm.text import ALPHANUMERIC, mixed, pieces, words

#: The absolute discount, and how often labelled texts must have a word, and a
#: pair of words, to be known.
DISCOUNT, LEAST, LEAST_PAIR = 0.75, 5, 20
#: Labelled texts that the classes are learned from, at most about so many.
#: This bounds the model, which every task holds.  One in HELD of them is kept
#: out of the counts; the score's scale is fitted on these.
LEARNED, HELD = 20_000, 6
#: Words in a passage.
PASSAGE = 5


def pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word with the one before it: both hashes, and the text.  The edge
    of a text is a word with hash 0, before the first and after the last."""
    found = words(column, ALPHANUMERIC)
    count = np.diff(found.first)
    some = np.flatnonzero(count)
    word = np.insert(found.hashes, found.first[some], np.uint64(0))
    texts = np.repeat(some, count[some] + 1)
    after = np.roll(word, -1)
    after[np.append(texts[1:] != texts[:-1], True)[:len(texts)]] = 0
    return word, after, texts


def joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a pair."""
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1))


@dataclass
class Model:
    """Sorted ``hashes`` of words and pairs, and their ``gains``.  ``slope`` and
    ``offset`` turn a text's strongest passage into log-odds."""

    hashes: np.ndarray
    gains: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def gain(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.gains[at], 0.0)

    def strongest(self, column: pa.Array) -> np.ndarray:
        """For each text the highest sum of gains in ``PASSAGE`` neighbouring
        words, over that number; 0 for a text without words."""
        before, word, texts = pairs(column)
        out = np.zeros(len(column))
        if len(texts):
            total = np.append(0.0, np.cumsum(self.gain(word) + self.gain(joined(before, word))))
            first = np.searchsorted(texts, texts, "left")
            at = np.arange(len(texts))
            sums = total[at + 1] - total[np.maximum(at + 1 - PASSAGE, first)]
            starts = np.unique(first)
            out[texts[starts]] = np.maximum.reduceat(sums, starts) / PASSAGE
        return out

    def fit(self, means: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the label on a text's strongest passage."""
        if not 0 < toxic.sum() < len(toxic):
            self.slope, self.offset = 0.0, 3.0 if toxic.any() else -3.0
            return
        x = np.column_stack([means / (means.std() or 1), np.ones(len(means))])
        line = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * line)
        self.slope, self.offset = line[0] / (means.std() or 1), line[1]


def _texts_with(corpus: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """In how many texts each word of ``vocabulary`` (sorted hashes) is."""
    known = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = known.value
        total = np.zeros(len(hashes), np.int64)
        for batch in pieces(batches):
            found = words(batch["text"], ALPHANUMERIC)
            at = np.minimum(np.searchsorted(hashes, found.hashes), max(len(hashes) - 1, 0))
            own = np.flatnonzero(hashes[at] == found.hashes) if len(hashes) else at[:0]
            texts = np.searchsorted(found.first, own, "right")
            once = np.unique(texts * len(hashes) + at[own])
            total += np.bincount(once % max(len(hashes), 1), minlength=len(hashes))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": hashes[some].view(np.int64), "texts": total[some]})

    return (corpus.select("text").mapInArrow(count, "word long, texts long")
            .groupBy("word").agg(F.sum("texts").alias("texts")))


def _gains(counts: DataFrame, corpus: DataFrame) -> DataFrame:
    """The ``gain`` of words and pairs, by ``hash``, from the counts of pairs in
    labelled texts (``before, word, toxic, ordinary``) and all texts."""
    classes = ("toxic", "ordinary")
    counts = counts.withColumn("n", F.col("toxic") + F.col("ordinary"))
    less = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
    ratio = lambda of: F.log(of("toxic") / of("ordinary"))
    followed = counts.groupBy("word").agg(
        F.sum("n").alias("times"), *[F.count_if(F.col(c) > 0).alias(c) for c in (*classes, "n")])
    total = followed.agg(*[F.greatest(F.sum(c), F.lit(1)).alias(c) for c in (*classes, "n")],
                         *[F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in classes]).first()
    vocabulary = followed.where(F.col("times") >= LEAST).select("word").toArrow()["word"].to_numpy().view(np.uint64)
    shared = saved(_texts_with(corpus, np.sort(vocabulary)), "texts_with_words")
    in_texts = shared.agg(F.sum("texts")).first()[0] or 1
    followed = followed.join(shared, "word", "left")
    likely = F.coalesce("texts", F.lit(1)) / F.lit(float(in_texts))

    def alone(c: str) -> Column:
        """Probability of a word in a class, whatever it follows."""
        seen = float(total[c] or 1)
        freed = DISCOUNT * total[f"{c}_words"] / seen if total[f"{c}_words"] else 1.0
        return less(c) / seen + freed * likely

    single = saved(followed.where(F.col("times") >= LEAST).select(
        "word", ratio(alone).alias("gain"), *[alone(c).alias(f"{c}_alone") for c in classes]), "words")

    # How often a word is followed by any, and by how many different ones.
    follows = counts.groupBy("before").agg(*[F.sum(c).alias(f"{c}_seen") for c in classes],
                                           *[F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in classes])

    def after(c: str) -> Column:
        """Probability of a word after the one before it."""
        freed = DISCOUNT * F.col(f"{c}_words") * F.col(f"{c}_alone")
        return F.when(F.col(f"{c}_seen") > 0, (less(c) + freed) / F.col(f"{c}_seen")).otherwise(F.col(f"{c}_alone"))

    known = (counts.where(F.col("n") >= LEAST_PAIR).join(follows, "before").join(single, "word")
             .select("before", "word", (ratio(after) - F.col("gain")).alias("gain")))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = (batch[c].to_numpy().view(np.uint64) for c in ("before", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(joined(before, word).view(np.int64)), batch["gain"]],
                                             names=["hash", "gain"])

    return single.select(F.col("word").alias("hash"), "gain").unionAll(known.mapInArrow(name, "hash long, gain double"))


def learn(docs: DataFrame, text: str = "text", label: str = "toxic", corpus: DataFrame | None = None) -> Model:
    """Learn from the labelled texts of ``docs``, with labels of 1 and 0 for the
    two classes.  Texts with a null label belong to neither and are left out.

    Of more than ``LEARNED`` texts a sample of about that size is taken, by a
    hash of the rows.  ``corpus`` has the texts that shared counts come from,
    all of them, in a column of the same name; by default these are ``docs``.
    Without texts of both classes all texts score alike."""
    small_batches(docs.sparkSession)
    row = F.xxhash64(*[F.col(c) for c in docs.columns])
    labelled = docs.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), row.alias("row")).where("label in (0, 1)")
    size = labelled.count()
    some = labelled.where(F.pmod("row", F.lit(1 << 20)) * float(size) < float(LEARNED) * (1 << 20))
    held = F.pmod(F.shiftright("row", 20), F.lit(HELD)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            before, word, texts = pairs(batch["text"])
            toxic = batch["label"].to_numpy()[texts] == 1
            _, first, groups = np.unique(joined(before, word), return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "before": before[first].view(np.int64), "word": word[first].view(np.int64),
                **{c: np.bincount(groups, own, len(first)).astype(np.int64) for c, own in (("toxic", toxic), ("ordinary", ~toxic))}})

    counts = saved(some.where(~held).mapInArrow(count, "before long, word long, toxic long, ordinary long")
                   .groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "pair_counts")
    gains = _gains(counts, (docs if corpus is None else corpus).select(F.col(text).alias("text"))).toArrow()
    hashes = gains["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = Model(hashes[order], gains["gain"].to_numpy()[order])
    fitted = _strongest(some.where(held).select(F.struct("label").alias("doc"), "text"), model).select(
        "strongest", "doc.label").toPandas()
    model.fit(fitted["strongest"].to_numpy(float), (fitted["label"] == 1).to_numpy(float))
    return model


def _strongest(rows: DataFrame, model: Model) -> DataFrame:
    """``doc`` of each row and its text's strongest passage."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(shared.value.strongest(batch["text"]))],
                                             names=["doc", "strongest"])

    return rows.mapInArrow(read, rows.select("doc", F.lit(0.0).alias("strongest")).schema)


def score(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Likelihood that a text is toxic, from 0 to 1.

    Returns ``doc`` (a struct of the row's columns, or of those in ``keep``,
    so no name can clash) and ``score``.  Null texts and texts without words
    get the score of a text that speaks for neither class; an empty table gives
    an empty one."""
    small_batches(docs.sparkSession)
    odds = F.greatest(F.least(model.slope * F.col("strongest") + model.offset, F.lit(30.0)), F.lit(-30.0))
    return _strongest(docs.select(F.struct(*keep).alias("doc"), F.col(text).alias("text")), model).select(
        "doc", (1 / (1 + F.exp(-odds))).alias("score"))
