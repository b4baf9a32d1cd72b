"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns the
columns of `documents`; the last returns the pieces of packed sequences.
`run` writes every stage's result as Parquet in the shared folder before the
next one reads it, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.decontamination import decontaminate
from apledger.llm.jobs import expect_long_texts, read, tokenizer_path
from apledger.llm.language import UNDETERMINED, identify_languages, learn_languages
from apledger.llm.packing import pack_documents
from apledger.llm.simhash import simhash_components
from apledger.llm.suffix_merge import remove_repeated_strings
from apledger.session import shared_dir

MOST_BENCHMARK_WORDS = 0.5


def _wrapped(documents: DataFrame) -> DataFrame:
    """(doc_id, text, document): all columns in one, so that none can clash with those that operators add."""
    return documents.select("doc_id", "text", F.struct("*").alias("document"))


def _with_text(found: DataFrame, documents: DataFrame, text: Column) -> DataFrame:
    """The wrapped documents with another text; those it leaves without a word go."""
    changed = {"text": text, "n_chars": F.length(text).cast(documents.schema["n_chars"].dataType)}
    return found.where(text.rlike(r"\S")).select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def language_identification(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in a language; those without a letter go.  A missing language is filled in.

    Where no document has a language to learn from, all with a letter stay.
    Repeated rows, very long texts and any further columns stay as they are; an empty table gives an empty one.
    """
    expect_long_texts(spark)
    model = learn_languages(documents)
    found = identify_languages(_wrapped(documents), model)
    found = found.where(F.col("lang_pred") != UNDETERMINED) if model.languages else found.where(F.col("text").rlike(r"\p{L}"))
    filled = F.coalesce("document.lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return found.select(*[(filled if c == "lang" else F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def near_duplicate_removal(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Empty texts are copies of each other.  Rows with a kept id all stay, as do rows without an id.
    """
    copies = simhash_components(documents).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def repeated_string_removal(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings that also start earlier in the corpus, with the rest of any character that they split.

    Such rests, like any bytes that were undecodable before, show as U+FFFD, which goes from the texts that are cut.
    Documents of which no word is left go, as do those without a text.  Rows
    without an id stay whole, and rows with the same id are cut alike.
    """
    others = documents.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document"))
    found = remove_repeated_strings(others, carried="document").withColumnRenamed("carried", "document")
    decoded = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return _with_text(found, documents, F.when(F.col("removed") > 0, decoded).otherwise(F.col("text").cast("string")))


def benchmark_removal(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items; documents that mostly consist of them go, as do those without a word."""
    found = decontaminate(_wrapped(documents), read(spark, data_dir, "benchmark"))
    return _with_text(found.where(F.col("n_hit") <= MOST_BENCHMARK_WORDS * F.col("n_words")), documents, F.col("clean_text"))


def sequence_packing(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(documents, tokenizer_path())


STAGES = [
    ("language identification", language_identification),
    ("near-duplicate removal", near_duplicate_removal),
    ("repeated string removal", repeated_string_removal),
    ("benchmark removal", benchmark_removal),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    documents, folder = read(spark, data_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
