"""Prepares a text corpus for training, from raw documents to token ids.

``run`` applies the stages in order to the table ``documents``. Each takes what the
one before it kept, and its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import benchmark, pieces, privacy, quality, similarity
from ridgeline.llm.frames import stored
from ridgeline.sources.files import read_dataset

LEAST_QUALITY = 0.7
#: Rows that go to Python at a time. Whole texts make large rows, and every task holds
#: several batches of them.
TEXTS_PER_BATCH = "1000"


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from ``labels``.

    If no document has a label, there is nothing to learn from and all are kept. From
    here on the session sends texts to Python in small batches.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    labels = read_dataset(spark, data_dir, "labels").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text", "n_chars").join(labels.where("quality IS NOT NULL"), "doc_id")
    if labelled.isEmpty():
        return docs
    model = quality.fit_quality_model(labelled)
    return quality.score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five words, 0.8).

    Documents without an id can't be told apart and are all kept.
    """
    later = similarity.linked_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a test item of ``benchmark``."""
    found = benchmark.leaked_items(docs, read_dataset(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def sanitise_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, in the texts.

    Equal texts hold the same spans, so these are matched to rows by text: rows without
    an id and rows that share one stay as many as they are.
    """
    digest = F.sha2("text", 256)
    spans = (privacy.find_personal_data(docs.select(digest.alias("found_in"), "text"), key="found_in")
             .where(F.size("spans") > 0).dropDuplicates(["found_in"]).withColumnRenamed("spans", "found_spans"))
    text = F.when(F.col("found_spans").isNull(), F.col("text")).otherwise(
        privacy.sanitise(F.col("text"), F.col("found_spans")))
    clean = docs.join(spans, digest == F.col("found_in"), "left").withColumn("text", text)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every text that is left."""
    return pieces.encode_texts(docs, keep=["doc_id"]).select(
        "row.doc_id", "n_tokens", "ids", "round_trip", "parity")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", sanitise_texts),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = read_dataset(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
