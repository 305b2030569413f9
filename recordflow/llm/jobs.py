"""The corpus operators applied to the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import chat
from recordflow.llm.centroids import cluster_vectors
from recordflow.llm.exact_dedup import text_groups
from recordflow.llm.language import fit_languages, language_of
from recordflow.llm.line_dedup import repeated_lines, without_repeated_lines
from recordflow.llm.main_text import main_text_of
from recordflow.llm.mixing import mixture
from recordflow.llm.packing import pack, token_pieces
from recordflow.llm.quality_rank import fit_measured, measures_of, quality_of
from recordflow.llm.quality_rules import judge, text_measures
from recordflow.llm.resampling import resample
from recordflow.llm.samples import labelled_rows, labelled_texts
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.text import ascii_lower, id_remainder, word_count
from recordflow.llm.toxicity import fit_toxicity, toxicity_of
from recordflow.sources.tables import read_table

SHINGLE_WORDS, BIT_DISTANCE = 3, 3
SEQUENCE_TOKENS, END_TOKEN = 4096, 2
MIX_WEIGHTS, MIX_SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2
CLUSTERS, CLUSTER_ROUNDS, VECTOR_SIZE = 40, 5, 64
DRAWN_PERCENT = 5
REPEATED_CHARS, REPEATED_DOCS = 40, 5
TOXIC_CUT, QUALITY_CUT = 0.3, 0.7


def tokenizer_path() -> str:
    """The word-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(docs, F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces placed in training sequences, with a checksum of each piece's ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS, END_TOKEN)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), SEQUENCE_TOKENS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text_of(pages, F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, then read back: checksums of all turns and of the text under the loss."""
    written = chat.format_conversations(turns)
    read = written.select(
        "conv_id", "formatted", chat.read_back(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and the one document of it that stays."""
    docs = read_table(spark, data_dir, "documents")
    return text_groups(docs, ascii_lower(F.col("text"))).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    languages = fit_languages(docs.where(~held_out))
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", ~held_out), languages)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(docs, F.col("text"), model, TOXIC_CUT).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_CUT).cast("int"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules, weighed against each other, keep it."""
    measures = text_measures(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge(measures, failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, BIT_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixture(docs, word_count(F.col("text")), F.xxhash64(F.coalesce("text", F.lit(""))), MIX_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mixed.select(F.col("_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def measured_texts(docs: DataFrame) -> DataFrame:
    """The measures of every text, which are far smaller than the text, by document."""
    return docs.select("doc_id", measures_of(docs, F.col("text")).alias("x"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from pairs of labelled documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = fit_measured(labelled_rows(measured_texts(docs), labels, "quality", ~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(docs, F.col("text"), model, QUALITY_CUT).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of forty centroids for every embedding, with the spread of each cluster."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), CLUSTERS, CLUSTER_ROUNDS, VECTOR_SIZE)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the rank of those drawn for it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), DRAWN_PERCENT)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those it loses because other documents have them too, and a checksum of what stays."""
    docs = read_table(spark, data_dir, "documents")
    kept = without_repeated_lines(docs, repeated_lines(docs, REPEATED_CHARS, REPEATED_DOCS))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
