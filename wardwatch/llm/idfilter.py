"""A fixed-size filter of document ids that spares most texts a shuffle.

A join on doc_id moves every text, also those without a partner.  The filter
is a table of bits that holds all ids of the other side, so rows it lets
through may lack a partner but none with a partner is lost.  Its size never
grows; on very large inputs it merely lets more rows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import mix

BITS = 25


def _slot(ids: pa.Array) -> np.ndarray:
    return (mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            >> np.uint64(64 - BITS)).astype(np.int64)


class IdFilter:
    """Which of ``2 ** BITS`` hash slots the ids of a table take (4 MB)."""

    def __init__(self, ids: DataFrame):
        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = _slot(batch["doc_id"])
                yield pa.RecordBatch.from_pydict({"word": pa.array(at >> 6), "bits": pa.array(np.int64(1) << (at & 63))})

        rows = ids.select(F.col("doc_id").cast("long")).mapInArrow(slots, "word long, bits long").groupBy("word").agg(
            F.bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(1 << (BITS - 6), np.int64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        self.words = ids.sparkSession.sparkContext.broadcast(words)

    def keep(self, docs: DataFrame, among: bool = True) -> DataFrame:
        """Rows of ``docs`` that may be among the ids, or with ``among=False`` those that are certainly not."""
        words = self.words

        @F.arrow_udf("boolean")
        def kept(ids: pa.Array) -> pa.Array:
            at = _slot(ids)
            return pa.array((words.value[at >> 6] >> (at & 63) & 1 == 1) == among)

        return docs.where(kept(F.col("doc_id").cast("long")))
