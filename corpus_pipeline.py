"""Training corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame.
Its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.contamination import uncontaminated
from tessera.llm.language import in_known_language
from tessera.llm.packing import default_tokenizer, pack_documents
from tessera.llm.passages import without_passages
from tessera.llm.simhash import without_near_duplicates
from tessera.llm.storage import corpus_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts in no known language, such as junk and texts without letters."""
    return in_known_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=3)


def distinct_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that earlier documents have."""
    return without_passages(docs, window=50)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return uncontaminated(docs, corpus_table(spark, root, "benchmark"), window=13)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("passages", distinct_passages),
    ("decontamination", clean_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
