"""Cleaning a text corpus and packing it into training sequences.

Each stage takes what the one before has kept, written as Parquet and read
again, so a lost executor costs one stage's tasks and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.bpe import read_tokenizer
from herdbook.llm.common import read_corpus
from herdbook.llm.language_id import keep_identified, language_samples
from herdbook.llm.near_duplicates import near_duplicate_groups
from herdbook.llm.packing import pack_documents
from herdbook.llm.secret_scan import redact_secrets
from herdbook.llm.toxicity import learn_toxicity, score_toxicity
from herdbook.runtime import checkpointed, new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs, language_samples(read_corpus(spark, sf_dir, "documents")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as the labels of the corpus mark them."""
    labels = read_corpus(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(read_corpus(spark, sf_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a hash of all their columns, as ids may be null or
    repeated; of equal rows one is kept.
    """
    row = F.xxhash64(*docs.columns, *[F.col(name).isNull() for name in docs.columns])
    keyed = docs.withColumn("_row", row)
    groups = checkpointed(near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
                          .groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("group"), F.count("*").alias("rows")))
    # Only groups of several rows need their ids.
    several = groups.groupBy("group").agg(F.count("*").alias("members")).where("members > 1").select("group")
    members = checkpointed(groups.join(several, "group", "left_semi").select("_row", "group"))
    first = (members.join(keyed.select("_row", "doc_id").distinct(), "_row")
             .groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row")))
    kept = keyed.join(members.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti")
    repeated = groups.where("rows > 1").select("_row")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "_row", "left_anti").union(kept.join(repeated, "_row", "left_semi").distinct())
    return kept.select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written to a new folder."""
    out = new_run_dir(spark, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
