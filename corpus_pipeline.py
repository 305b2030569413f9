"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept, applies one
corpus operator, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import jobs
from recordflow.llm.exact_dedup import drop_copies
from recordflow.llm.language import UNKNOWN, fit_languages, language_of, with_letters
from recordflow.llm.mixing import take_mixture
from recordflow.llm.packing import pack, token_pieces
from recordflow.llm.simhash import drop_near_copies
from recordflow.llm.text import word_count
from recordflow.session import shared_dir
from recordflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without a letter go.

    Where no document has a ``lang`` to learn from, it stays as it is.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(with_letters(docs, F.col("text")))
    # The columns of the documents travel as one, so they may have any names.
    named = docs.select(F.struct("*").alias("row"), language_of(docs, F.col("text"), model)["lang_pred"].alias("found"))
    return named.where(F.col("found") != UNKNOWN).select(F.col("row").withField("lang", F.col("found")).alias("row")).select("row.*")


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs, jobs.SHINGLE_WORDS, jobs.BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its target number of words."""
    return take_mixture(docs, word_count(F.col("text")), jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, with their ids and places in training sequences."""
    return pack(token_pieces(docs, jobs.tokenizer_path(), jobs.SEQUENCE_TOKENS, jobs.END_TOKEN), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; results lie in a new folder under the shared one."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
