"""Each text operator applied to its whole table of a lake folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.llm.alignment import align_tokens, rate_links
from kilnworks.llm.common import id_bucket, shared_dir
from kilnworks.llm.decontamination import leaked_items
from kilnworks.llm.language_id import learn_profiles
from kilnworks.llm.near_duplicates import near_duplicates
from kilnworks.llm.packing import pack_documents
from kilnworks.llm.quality_classifier import train_classifier
from kilnworks.llm.quality_rules import apply_quality_rules
from kilnworks.llm.repeated_strings import remove_repeats
from kilnworks.llm.sharding import shard_by_bytes
from kilnworks.llm.tokens import read_token_files, write_token_files
from kilnworks.llm.url_rules import judge_urls

END_ID = 2

#: Host, path and verdict of the crawl's url rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and the limits of their language and source."""
    return apply_quality_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "symbol_share", "capital_share", "dup_line_share", "repeat_share")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 3) == 1
    profiles = learn_profiles(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), profiles.column("text").alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def document_quality(spark: SparkSession, folder: str,
                     threshold: float = 0.3) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 5) == 0
    net = train_classifier(docs, table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), net.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, by default the word-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files in the shared folder and list what these hold."""
    target = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    parts = write_token_files(table(spark, folder, "documents"), target, vocabulary_file(), END_ID)
    return read_token_files(spark, target, parts).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary_file(), END_ID)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    leaks = leaked_items("text", table(spark, folder, "benchmark"))
    return (table(spark, folder, "documents").select("doc_id", F.explode(leaks).alias("leak"))
            .select("doc_id", "leak.item_id", "leak.distance"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the url rules allow and block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes."""
    return shard_by_bytes(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return remove_repeats(table(spark, folder, "documents"), 200).select(
        "doc_id", "n_bytes", F.expr("n_bytes - octet_length(kept)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie on one another in every document."""
    aligned = align_tokens(table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"),
                           vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
