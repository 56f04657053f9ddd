"""Corpus jobs over the tables ``documents``, ``labels`` and ``pages`` of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quai.llm.languages import held_out, profiles, with_language
from quai.llm.near_duplicates import near_duplicates
from quai.llm.packing import pack
from quai.llm.pages import main_text
from quai.llm.quality import judged
from quai.llm.repeats import without_repeats
from quai.llm.resampling import resampled
from quai.llm.shards import interleaved_shards
from quai.llm.simhash import similar_fingerprints
from quai.llm.tokens import with_token_ids
from quai.sources.tables import read_table

#: Share of the corpus that resampling draws.
DRAWN_SHARE = 0.85
SHARDS = 24


def vocabulary() -> str:
    """Path of the word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in an earlier one, and the digest of the words left."""
    cut = without_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 2048 tokens: the place of each piece of each document."""
    return pack(read_table(spark, tables, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), size=4)


def similar_fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return similar_fingerprints(read_table(spark, tables, "documents"), size=4)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good and not toxic."""
    targets = read_table(spark, tables, "labels").where("quality = 1 and toxic = 0")
    return resampled(read_table(spark, tables, "documents"), targets, DRAWN_SHARE).withColumn("kept", F.lit(True))


def wanted_documents(spark: SparkSession, tables: str, share: float = 0.5) -> DataFrame:
    """A share of the documents, drawn for their likeness to good ones, without those labelled toxic.

    Documents whose id ends in 0 to 4 teach nothing, so their labels can test the draw.
    """
    labels = read_table(spark, tables, "labels")
    docs = (read_table(spark, tables, "documents").select("doc_id", "text").where(F.col("text").isNotNull())
            .join(labels.where("toxic = 1").select("doc_id"), "doc_id", "left_anti"))
    targets = labels.where("quality = 1 and toxic = 0 and abs(doc_id) % 10 >= 5")
    return docs.join(resampled(docs, targets, share).select("doc_id"), "doc_id", "left_semi")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """24 shards with the corpus's mixture of sources and row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality statistics of every document and whether the learned rules keep it."""
    return judged(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reason")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", held_out(F.col("doc_id")))
    known = profiles(docs.where(~F.col("held_out")))
    return with_language(docs, known).select("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_token_ids(docs, vocabulary(), decoded="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
