"""The corpus operators applied to the tables of a folder.

Every job takes the session and a folder that holds the tables as
``<name>.parquet``, and covers all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import (
    conflict_packing, decontamination, line_dedup, ngram_model, personal_data, quality, simhash, substring_dedup, token_packing, toxicity, warc,
)
from tidelake.plans.inputs import read_input
from tidelake.session import new_run_folder

# A fifth of the documents is held out of training, chosen by this hash of the id.
FOLD = "crc32(cast(doc_id as string)) % 5"


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in sequences of 2,048, with segment bounds and positions."""
    return token_packing.pack_tokens(read_input(spark, folder, "documents"), token_packing.rank_file())


def mixed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 words that never hold one source or duplicate cluster twice."""
    return conflict_packing.pack_documents(read_input(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts that the quality rules judge, and which documents pass."""
    return quality.judge(read_input(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and say what the archives hold of each."""
    archive = new_run_folder(spark, "warc")
    manifest = warc.write_archives(read_input(spark, folder, "pages"), archive)
    return warc.read_archives(manifest, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Model:
    """A model of ``docs`` and the labels of those that are not held out."""
    labels = read_input(spark, folder, "labels").where(f"{FOLD} <> 0")
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.train(docs.where(f"{FOLD} <> 0"), labels.where("toxic = 1"), share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic, learned without the held-out labels."""
    docs = read_input(spark, folder, "documents")
    return toxicity.score(docs, toxicity_model(spark, folder, docs)).selectExpr(
        "doc_id", f"{FOLD} = 0 as held_out", "score", "int(score >= 0.5) as predicted")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_input(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat or nearly repeat an earlier one."""
    return line_dedup.remove_repeated_lines(read_input(spark, folder, "documents")).select("doc_id", "text", "n_dropped_lines")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a language model of those that are not held out."""
    docs = read_input(spark, folder, "documents")
    model = ngram_model.train(docs.where(f"{FOLD} <> 1"))
    return ngram_model.score(docs, model).selectExpr(
        "doc_id", f"{FOLD} = 1 as held_out", "n_tokens", "n_known", f"{model.tokens}L as train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    found = decontamination.mark_items(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("found_items").alias("item_id", "share"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the others."""
    return substring_dedup.remove_repeats(read_input(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind the rules find in every document, and where the tagger and the rules find any."""
    docs = read_input(spark, folder, "documents")
    found = personal_data.find_personal_data(docs.select("doc_id", "text"), personal_data.train(docs))
    counts = (F.expr(f"cast(size(filter(plain_spans, x -> x.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in personal_data.KINDS)
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("plain_spans")), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
