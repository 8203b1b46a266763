"""Finding the rows of some documents without shuffling texts.

The wanted ids are marked in a bit map of fixed size, which every task gets.
A few other documents share a marked bit, so an exact join follows, but it
moves only the texts that were marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.words import released

# The map has 2**ID_BITS bits (8 MB), however many documents there are.
ID_BITS = 26


def id_bit() -> Column:
    """The bit of a row's ``doc_id``; null for a null id."""
    return F.when(F.col("doc_id").isNotNull(), F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << ID_BITS)) + 1)


def marked(ids: DataFrame) -> np.ndarray:
    """The bit map with a bit set for each of the ``ids (doc_id)``."""
    parts = ids.where("doc_id IS NOT NULL").groupBy(F.bitmap_bucket_number(id_bit()).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(id_bit())).alias("bits")
    )
    marks = np.zeros(1 << (ID_BITS - 3), dtype=np.uint8)
    for r in parts.toLocalIterator():
        own = np.frombuffer(r["bits"], np.uint8)
        marks[(r["part"] - 1) * len(own) :][: len(own)] = own
    return marks


def is_marked(marks: np.ndarray, bits: pa.Array) -> pa.Array:
    """Which of the ``bits`` (see :func:`id_bit`) are set; a null is not."""
    at = pc.fill_null(bits, 1).to_numpy(zero_copy_only=False) - 1
    found = ((marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)
    return pc.and_(pa.array(found), bits.is_valid())


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids (doc_id)``, and of a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(marked(ids))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "text"]).filter(is_marked(shared.value, batch.column("bit")))

    schema = docs.select("doc_id", "text").schema
    return docs.select("doc_id", "text", id_bit().alias("bit")).mapInArrow(lambda b: released(keep(b)), schema)
