"""Corpus jobs over a data folder: each reads whole tables and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.chat import format_conversations, loss_text, read_turns
from apledger.llm.decontamination import decontaminate
from apledger.llm.language import identify_languages, learn_languages
from apledger.llm.minhash import shingle_components
from apledger.llm.negatives import hard_negatives
from apledger.llm.neighbours import nearest_by_product
from apledger.llm.packing import pack_documents
from apledger.llm.sharding import shard_rows
from apledger.llm.simhash import simhash_components
from apledger.llm.suffix_merge import remove_repeated_strings
from apledger.llm.suffix_trees import remove_repeated_sequences
from apledger.llm.toxicity import learn_toxicity, score_toxicity
from apledger.llm.whitening import whiten

TOKENIZER = "word_bpe_49k.json"
TEXTS_AT_ONCE = 1000
BYTES_AT_ONCE = 8 << 20


def expect_long_texts(spark: SparkSession) -> None:
    """Send fewer rows at once to Python, so that a batch of long texts stays small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    expect_long_texts(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in five is held out from learning."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", fold(F.col("doc_id"), 5) == 0)
    model = learn_languages(documents.where("NOT held_out"))
    return identify_languages(documents, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, how many words, and of which items."""
    found = decontaminate(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash_components(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs; the one with the smallest id of each group is kept."""
    found = shingle_components(read(spark, data_dir, "documents"), words=2)
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id", F.equal_null("doc_id", "component_id").alias("kept"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in three is held out from learning."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labelled = documents.where(~held_out).join(read(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id")
    scored = score_toxicity(documents, learn_toxicity(documents, labelled))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text and its loss flags."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    found = format_conversations(turns).withColumns({"said": read_turns(F.col("formatted")), "learned": loss_text(F.col("segments"))})
    spoken = F.array_join(F.transform("said", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return found.select("conv_id", F.size("said").cast("long").alias("n_turns"), digest(spoken).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place of every document; shard sizes differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best matches, by inner product of scaled whole numbers, for one embedding in fifty."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))).select(
        "vec_id", F.transform("x", lambda v: F.floor(v * 256)).alias("vector"))
    return nearest_by_product(vectors.where("vec_id % 50 = 0"), vectors, k)


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """The embeddings with `vector`, their entries times 256 rounded down; those with missing or non-finite entries go."""
    finite = F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return embeddings.withColumn("x", F.col("embedding").cast("array<double>")).where(finite).withColumn(
        "vector", F.transform("x", lambda v: F.floor(v * 256).cast("long"))).drop("x", "embedding")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its table's four leading principal components, scaled to variance one."""
    found = whiten(scaled_vectors(read(spark, data_dir, "embeddings").select("vec_id", "embedding")))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for one labelled embedding in fifty, among all of them."""
    rows = scaled_vectors(embeddings.select("vec_id", "label", "embedding"))
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that also start earlier in the corpus."""
    found = remove_repeated_strings(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"),
                        F.col("runs").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word sequences that also stand in one with a smaller id."""
    found = remove_repeated_sequences(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("size").alias("n_words"), F.col("removed").alias("n_removed"),
                        F.sha2("kept", 256).alias("kept_sha256"))
