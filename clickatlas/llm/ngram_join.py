"""Joining documents on the Jaccard similarity of their word n-grams, without missing a pair.

Sets are ordered from their rarest element on. Two sets that are similar enough must
share an element within the first part of this order, however long they are, so
these elements are the keys under which sets meet. Passages that many documents
share come last in the order and bring few documents together. Sets that meet are
compared in size-banded tiles, first by hashed bitmaps and then in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.llm.similar_texts import group_documents, shingles, signatures, text_words

# Cells of the table that counts elements by hash, and the blocks in which it is added up.
CELLS, BLOCKS = 1 << 20, 64
# Elements that a task counts at once.
COUNTED_ELEMENTS = 1 << 20


def element_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How often the elements of each cell occur over all documents. ``texts`` has one column, the text.

    The size of the table is fixed. Each of its blocks is added up in one task.
    """
    width = CELLS // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found, waiting = np.zeros(CELLS, dtype=np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                found.append((shingles(text_words(text.as_py()), words) % np.uint64(CELLS)).astype(np.int32))
                waiting += len(found[-1])
                if waiting > COUNTED_ELEMENTS:
                    total += np.bincount(np.concatenate(found), minlength=CELLS)
                    found, waiting = [], 0
        if waiting:
            total += np.bincount(np.concatenate(found), minlength=CELLS)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in total.reshape(BLOCKS, width)])],
                ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts.as_py(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "counts"])

    kind = "block int, counts binary"
    table = np.zeros((BLOCKS, width), dtype=np.int64)
    for block, counts in texts.mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():
        table[block] = np.frombuffer(counts, dtype=np.int64)
    return table.reshape(-1)


def rarest_elements(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The elements of which any set that is similar enough holds at least one."""
    needed = len(hashes) - -(-percent * len(hashes) // 100) + 1
    order = np.lexsort((hashes, counts[(hashes % np.uint64(CELLS)).astype(np.int64)]))
    return hashes[order[:needed]]


def join_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                 percent: int = 80) -> DataFrame:
    """Per document: its id, n_shingles and component_id, the smallest id that links lead to.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` / 100; a document with fewer words has its whole
    sequence as its one element. Documents without words, or with a null text, are
    linked with nothing. Rows without an id take the component of equal texts, and
    rows that share an id count as one document. An empty table gives an empty result.
    """
    counts = element_counts(documents.select(text_column), words)
    # As ranks of the counts, the table takes half the room.
    ranks = np.unique(counts, return_inverse=True)[1].astype(np.int32)
    signature = signatures(F.col(text_column), words, percent, lambda hashes: rarest_elements(hashes, ranks, percent))
    return group_documents(documents, id_column, text_column, signature, words, percent).withColumnRenamed("id", id_column)
