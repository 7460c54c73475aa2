"""Corpus jobs over the warehouse tables: each takes (spark, root) and returns its whole result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import chat, fingerprints, language, licences, mixing, packing, rules, sharding, simhash, toxicity, warc
from churnwise.session import materialise, work_dir
from churnwise.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the three folds of documents that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = language.fold(F.col("doc_id")) == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                                 "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the three folds of documents that are not held out."""
    docs, labels = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")
    held_out = language.fold(F.col("doc_id")) == 2
    model = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the base rule and the learned rules keep it."""
    docs = read_table(spark, root, "documents")
    found = rules.fit(docs, read_table(spark, root, "labels"))
    return rules.judge(docs, found).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept", "reason")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked to, directly or not."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), distance=2, shingle=3)
    return found.select("doc_id", simhash.hex_fingerprint(F.col("fp")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes, beside its source's size and target."""
    docs = read_table(spark, root, "documents")
    sized = materialise(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.plan_copies(sized).select("doc_id", "size", "source_size", "target",
                                            (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"), packing.read_ranks()) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Winnowed fingerprint of every document and of an edited form of it, and how alike neighbours are."""
    return fingerprints.fingerprint_with_next(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document over 24 equal shards, and its shard if there were 25."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, [1.0] * 24).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                                                           "shard", "slot", "grown_shard")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licences.scan_licences(read_table(spark, root, "documents"))
    exact = F.filter("matches", lambda m: m["exact"])
    starts = F.transform(exact, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, index them, and read every page back through the index."""
    folder = f"{work_dir(spark)}/archive-{uuid.uuid4().hex}"
    pages = read_table(spark, root, "pages")
    index = warc.write_index(warc.write_archives(warc.with_originals(pages), folder), folder)
    return warc.read_captures(warc.find_captures(pages, index, folder), folder) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired at least cost, as chat text; one row per turn."""
    return chat.format_chats(read_table(spark, root, "conversations"))
