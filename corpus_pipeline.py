"""From crawled documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
lake folder, and returns what it keeps. Every stage's result is written and read
again before the next one begins, so a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnworks.llm.common import shared_dir
from kilnworks.llm.decontamination import leaked_items
from kilnworks.llm.language_id import UNKNOWN, learn_profiles
from kilnworks.llm.near_duplicates import near_duplicates
from kilnworks.llm.packing import pack_documents
from kilnworks.llm.quality_classifier import train_classifier
from kilnworks.llm.queries import END_ID, table, vocabulary_file

#: The least quality score of a document that stays.
LEAST_QUALITY = 0.3


#: Benchmark items of fewer words occur in ordinary prose too and don't cost a document.
LEAST_ITEM_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't reject."""
    net = train_classifier(docs, table(spark, sf_dir, "labels"))
    return docs.filter(net.column("text") >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters whose trigrams resemble a language of the corpus as much as
    texts of their length usually do."""
    found = learn_profiles(docs).column("text")
    return docs.filter((found["lang_pred"] != UNKNOWN) & (found["score"] >= found["least"]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of five words or more."""
    items = table(spark, sf_dir, "benchmark").filter(
        F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_ITEM_WORDS)
    return docs.filter(F.size(leaked_items("text", items)) == 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4,096 tokens."""
    return pack_documents(docs, vocabulary_file(), END_ID)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", keep_clean_of_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a lake folder and return the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
