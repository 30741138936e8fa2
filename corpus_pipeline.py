"""Turn the raw document table into a deduplicated, mixed and encoded training corpus.

Each stage reads the rows its predecessor wrote and decides on them; all but
the last return the columns of the document table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import encoding, grading, mixing, similar, suffixes
from wardwatch.llm.textbytes import table_path
from wardwatch.session import checkpoint_dir


def grade(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably of poor quality, judged by a model fitted on the labels."""
    ratings = grading.label_grades(spark.read.parquet(table_path(folder, "labels")))
    return grading.keep_graded(docs, grading.fit_grades(docs, ratings))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of every class of similar documents, once if its row is repeated."""
    first = similar.shingle_components(docs).where("doc_id = component_id").selectExpr("doc_id as first_doc")
    return docs.join(first, docs["doc_id"] == first["first_doc"], "left_semi").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand in an earlier document."""
    cut = suffixes.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encoding.encode_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), with_ids=True)


STAGES = [
    ("quality classifier", grade),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the document table, writing each result as Parquet in the shared folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
