"""Corpus jobs, each ``(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.llm.decontamination import find_benchmark_passages
from aqspark.llm.language_mixture import fit_languages, identify_languages
from aqspark.llm.ngram_join import near_duplicates
from aqspark.llm.personal_data import BASE_KINDS, find_personal_data
from aqspark.llm.phrase_mining import mine_phrases
from aqspark.llm.piece_encoding import decode_pieces, encode_pieces, read_model
from aqspark.llm.pseudo_likelihood import frequent_words, score_texts, train
from aqspark.llm.quality_rules import MEASURES, fit_line_model, judge_quality
from aqspark.llm.repeated_passages import remove_repeated_passages
from aqspark.llm.source_mix import mix_sources
from aqspark.sources.tables import read_table


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources
    1, 2, 3 and so on and is as large as the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90% equal three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, min_percent=90)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items of each document that a ten-word passage of
    the benchmark touches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    items = F.sort_array(F.array_distinct(F.filter(F.col("passages.item_id"), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts, and spans as kind:start:end."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("pii_spans")

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("pii_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of each document under a network trained on all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = frequent_words(docs)
    return score_texts(docs, train(docs, vocabulary), vocabulary, kept=["doc_id"])


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that recur.

    In ``text``, a replacement character stands where a cut went through one.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256",
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs, model).select("doc_id", *MEASURES, "base_failed", "kept", "content_share")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    models = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), models).select(
        "doc_id", "held_out", "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to.

    The model is by default the one in the folder ``TOKENIZER_DIR``.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return decode_pieces(encoded.select("doc_id", "piece_ids"), model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
