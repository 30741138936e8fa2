"""Running token totals by source, language and tokenizer version, kept up to date by changes.

Totals are never recounted.  Each batch of changes is summed to signed
amounts, inserts positive, deletes negative, revisions the difference, and
appended under its batch id.  A batch counts once, however often it is
committed: an attempt counts only after its amounts are written in full and a
commit row follows, and of several attempts at one batch the first counts.

Defined results: a null source or language is a group of its own; missing
counts are 0; groups whose documents and tokens are back at 0 disappear.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import table_path
from wardwatch.session import checkpoint_dir

GROUP = ["source", "lang", "tokenizer"]

TOKENIZERS = {
    "words-1": r"[^\x20\x09-\x0D]+",
    "words-2": r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]",  # marks and symbols count one each
}
"""What each tokenizer version counts, as a pattern."""


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def commit_batch(changes: DataFrame, ledger: str, batch_id: str) -> bool:
    """Add a batch of changes to the ledger folder; False if the batch is there already.

    ``changes`` has ``source, lang, tokenizer, change, tokens, prior_tokens``,
    where ``change`` is insert, delete or revise; a delete takes back
    ``prior_tokens``.  A document that moves to another group is a delete and
    an insert.
    """
    spark = changes.sparkSession
    commits = _read(spark, f"{ledger}/commits")
    if commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count():
        return False
    new = F.when(F.col("change").isin("insert", "revise"), F.coalesce("tokens", F.lit(0))).otherwise(0)
    old = F.when(F.col("change").isin("delete", "revise"), F.coalesce("prior_tokens", F.lit(0))).otherwise(0)
    sign = F.expr("case change when 'insert' then 1 when 'delete' then -1 else 0 end")
    attempt = uuid.uuid4().hex
    amounts = changes.groupBy(*GROUP).agg(F.sum(sign).cast("long").alias("documents"),
                                          F.sum(new - old).cast("long").alias("tokens"))
    amounts.select(F.lit(attempt).alias("attempt"), "*").write.mode("append").parquet(f"{ledger}/amounts")
    row = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"),
                                F.lit(time.time()).alias("committed_at"))
    row.write.mode("append").parquet(f"{ledger}/commits")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of every group over all committed batches."""
    first = spark.read.parquet(f"{ledger}/commits").groupBy("batch_id").agg(
        F.min(F.struct("committed_at", "attempt")).getField("attempt").alias("attempt"))
    return (spark.read.parquet(f"{ledger}/amounts").join(first.select("attempt"), "attempt", "left_semi")
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


def document_inserts(docs: DataFrame, tokenizers: dict[str, str] = TOKENIZERS) -> DataFrame:
    """One insert per document and tokenizer version."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def counted(name: str, pattern: str) -> Column:
        return F.struct(F.lit(name).alias("tokenizer"), F.regexp_count(text, F.lit(pattern)).cast("long").alias("tokens"))

    each = F.explode(F.array(*[counted(*x) for x in tokenizers.items()])).alias("count")
    return docs.select("source", "lang", each).select(
        "source", "lang", "count.*", F.lit("insert").alias("change"), F.lit(0).cast("long").alias("prior_tokens"))


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Enter every document of the corpus into a new ledger and return its totals."""
    ledger = f"{checkpoint_dir(spark).rstrip('/')}/token-ledger-{uuid.uuid4().hex}"
    commit_batch(document_inserts(spark.read.parquet(table_path(folder, "documents"))), ledger, "first-load")
    return totals(spark, ledger)
