"""The corpus jobs: each applies one operator to a whole table of a folder
and returns a digest of its result, one row for each document.

Every function takes ``(spark, folder)`` and reads ``documents`` and, where
said, other tables of that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    alignment,
    bpe,
    decontamination,
    fingerprints,
    languages,
    mixing,
    neighbours,
    passages,
    ranking,
    similarity,
    token_files,
    toxicity,
)
from rivulet.llm.storage import corpus, word_count


def held_out() -> Column:
    """Whether a document is in the fifth that models aren't learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights
    1, 2, 3 in turn and the corpus's own size."""
    docs = corpus(spark, base_dir).select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(sized, F.col("size")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy whose last third is
    replaced by the start of the next document, with the likeness of the
    document to its edited copy and to that next document."""
    docs = corpus(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bitmap = fingerprints.lexicon(docs)
    marked = docs.withColumn("fingerprint", fingerprints.fingerprint(F.col("text"), bitmap))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next.text", third))
    return (
        neighbours.with_next(marked, "doc_id", ["text", "fingerprint"])
        .select("doc_id", n.cast("long").alias("n_chars"), "fingerprint",
                F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited"))
        .withColumn("edited_sha256", F.sha2(F.col("edited"), 256))
        .withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited"), bitmap))
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
    )


def tokenize_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids in order of ``doc_id``, each ended by
    id 1, read the files back and say what they hold.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space;
    by default the word vocabulary in the folder ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = corpus(spark, base_dir).select("doc_id", "text")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer, 1, by_word=True))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in a passage of ten words of a
    ``benchmark`` item, and the items concerned."""
    found = decontamination.find_items(corpus(spark, base_dir).select("doc_id", "text"),
                                       corpus(spark, base_dir, "benchmark"))
    hit = decontamination.n_hit(F.col("spans"))
    return found.select("doc.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents that share three quarters of their five-word
    shingles, directly or through others."""
    return similarity.similar_documents(corpus(spark, base_dir)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more
    that occur more than once."""
    return passages.remove_repeats(corpus(spark, base_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = corpus(spark, base_dir).select("doc_id", "text", "lang")
    filters = languages.learn(docs.where(~held_out()))
    return languages.identify(docs.select("doc_id", "text"), filters).select(
        "doc.doc_id", F.col("language").alias("lang_pred"), "score", "share").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "share")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood that each document is toxic, learned from four fifths of the
    rows of ``labels``."""
    docs = corpus(spark, base_dir).select("doc_id", "text")
    labels = corpus(spark, base_dir, "labels").where(~held_out()).where("toxic in (0, 1)")
    # So many labels that they can be broadcast: texts stay where they are.
    share = toxicity.LEARNED / max(1, labels.count())
    some = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = toxicity.learn(docs.join(F.broadcast(some), "doc_id"), corpus=docs)
    return toxicity.score(docs, model, keep=("doc_id",)).select("doc.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encode_and_decode(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document, and the text they decode to.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file; by default
    that in the folder ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(corpus(spark, base_dir), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in
    each document, and how common its links are in the corpus.

    ``tokenizers`` is the folder of both files, by default ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(corpus(spark, base_dir), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.with_link_counts(aligned.withColumn("groups", digest)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
        "count_sum", F.col("groups").alias("groups_sha256"))


def search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each ``benchmark`` item best."""
    return ranking.rank(corpus(spark, base_dir), corpus(spark, base_dir, "benchmark")).select(
        F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
