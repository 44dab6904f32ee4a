"""Document fingerprints from the terms of middling rarity (I-Match).

Very frequent terms say nothing about a document and very rare ones are the
first to change, so only terms within a band of inverse document frequency
count.  This lexicon is cut into many random subsets; for each, the distinct
terms of the document that fall into it are sorted and hashed.  An edit
changes the hashes of the subsets that hold an edited term and leaves the
others, so the share of equal hashes says how alike two documents are.

A long document would have terms in every subset and an edit would change
them all.  Subsets are therefore drawn at several densities, each a quarter
of the one before, and a document is described at the densest one where about
``MOST_TERMS`` of its terms remain, and at the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Subsets at each density, and hexadecimal digits of each subset's hash.
SUBSETS = 16
DIGITS = 4
MOST_TERMS = 32
DENSITIES = 8

#: Terms in at least this and at most that share of all documents count.  The
#: lower bound also bounds the lexicon: it has at most (mean number of
#: distinct terms in a document) / RAREST entries, however large the corpus.
RAREST, COMMONEST = 0.0005, 0.05

#: The lexicon is a bitmap of 2^LEXICON_BITS hash slots, of a fixed size.
LEXICON_BITS = 20

#: The digits of a subset without terms: the hash of an empty array.
EMPTY = "002A"


def terms(text: Column) -> Column:
    """Hashes of a text's distinct terms: lower-cased words without
    punctuation at their ends.  A null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST,
            commonest: float = COMMONEST) -> str:
    """The lexicon bitmap of a corpus as 64-bit words in decimal, joined by commas.

    Slots count documents, over all of them.  What reaches the driver is the
    finished bitmap, 2^LEXICON_BITS bits at any size of corpus.
    """
    slots = docs.select(F.explode(F.transform(
        terms(F.col(text)), lambda t: F.shiftrightunsigned(t, 64 - LEXICON_BITS))).alias("slot"))
    n = docs.count()
    chosen = slots.groupBy("slot").count().where(
        (F.col("count") >= max(2.0, rarest * n)) & (F.col("count") <= max(2.0, commonest * n)))
    blocks = (chosen.groupBy(F.shiftright("slot", 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))
    held = {row["at"]: row["bits"] for row in blocks.collect()}
    return ",".join(str(held.get(i, 0)) for i in range(1 << (LEXICON_BITS - 6)))


def fingerprint(text: Column, bitmap: str) -> Column:
    """Fingerprint of a text: its density, then the hashes of the subsets at
    that density and the next.  Equal texts have equal fingerprints.  All terms
    count in a text that has none in the lexicon; one without terms has only
    empty subsets."""
    bits = F.split(F.lit(bitmap), ",").cast("array<bigint>")

    def known(t: Column) -> Column:
        slot = F.shiftrightunsigned(t, 64 - LEXICON_BITS)
        return F.getbit(F.get(bits, F.shiftright(slot, 6).cast("int")),
                        slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    def sparser(some: Column, k: Column) -> Column:
        """Terms in a subset at density k: those whose lowest 2k bits are 0."""
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), k * 2) - 1
        return F.filter(some, lambda t: t.bitwiseAND(mask) == 0)

    def hashes(some: Column) -> Column:
        def one(s: Column) -> Column:
            own = F.filter(some, lambda t: F.shiftright(t, 2 * DENSITIES + 2).bitwiseAND(F.lit(SUBSETS - 1)) == s)
            return F.right(F.lpad(F.hex(F.xxhash64(own)), DIGITS, "0"), F.lit(DIGITS))
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one), "")

    # Each step is bound to a name through a one-element array, so it is
    # computed once for each text.
    def bind(value: Column, then) -> Column:
        return F.element_at(F.transform(F.array(value), then), 1)

    def density(chosen: Column) -> Column:
        need = F.ceil(F.log2(F.greatest(F.size(chosen), F.lit(1)) / MOST_TERMS) / 2)
        return F.least(F.greatest(need, F.lit(0)), F.lit(DENSITIES - 1)).cast("int")

    def describe(chosen: Column) -> Column:
        return bind(density(chosen), lambda k: bind(sparser(chosen, k), lambda some: F.concat(
            k.cast("string"), hashes(some), hashes(sparser(some, k + 1)))))

    def chosen(own: Column) -> Column:
        return bind(F.filter(own, known), lambda some: F.when(F.size(some) > 0, some).otherwise(own))

    return bind(F.array_sort(bind(terms(text), chosen)), describe)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: at the densest level both
    have, the share of equal hashes among the subsets that either fills."""
    width = SUBSETS * DIGITS

    def level(own: Column, other: Column) -> Column:
        skip = F.greatest(F.left(other, F.lit(1)).cast("int") - F.left(own, F.lit(1)).cast("int"), F.lit(0))
        return F.when(skip <= 1, F.substring(own, F.lit(2) + skip * width, F.lit(width)))

    x, y = level(a, b), level(b, a)
    pairs = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.struct(
        F.substring(x, i * DIGITS + 1, F.lit(DIGITS)).alias("x"),
        F.substring(y, i * DIGITS + 1, F.lit(DIGITS)).alias("y")))
    filled = F.size(F.filter(pairs, lambda p: (p.x != EMPTY) | (p.y != EMPTY)))
    equal = F.size(F.filter(pairs, lambda p: (p.x != EMPTY) & (p.x == p.y)))
    return F.when(a == b, 1.0).when(x.isNull() | y.isNull() | (filled == 0), 0.0).otherwise(equal / filled)
