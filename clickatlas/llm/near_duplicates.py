"""Near-duplicate documents: circulant MinHash, banding, and exact comparison of full shingle sets.

A signature takes two permutations of a fixed universe of cells. The first
spreads a document's shingles over the cells. The second gives each cell a value,
and its circular shifts by one cell at a time serve as all further permutations,
so one table yields every coordinate as the smallest value under its shift.

Texts that agree on a band of the signature are compared on their full sets.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickatlas.llm.similar_texts import MIX, group_documents, signatures

# Cells that shingles fall into; coordinates of a signature.
UNIVERSE, COORDINATES = 1 << 22, 224
# Chance of missing a pair that is exactly as similar as asked.
MISS = 2e-5


@functools.lru_cache(maxsize=1)
def _permutations() -> tuple[int, int, np.ndarray]:
    """The first permutation as a multiplier and a shift, the second as a table that repeats its beginning."""
    table = np.random.default_rng(20).permutation(UNIVERSE).astype(np.int32)
    return 2_654_435_761, 1_013_904_223, np.append(table, table[:COORDINATES - 1])


def signature(hashes: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty set."""
    multiplier, shift, table = _permutations()
    cells = ((hashes % np.uint64(UNIVERSE)).astype(np.int64) * multiplier + shift) % UNIVERSE
    shifted = np.lib.stride_tricks.sliding_window_view(table, COORDINATES)
    lowest = np.full(COORDINATES, UNIVERSE, dtype=np.int32)
    for begin in range(0, len(cells), 1024):
        np.minimum(lowest, shifted[cells[begin:begin + 1024]].min(axis=0), out=lowest)
    return lowest


def band_rows(percent: int) -> int:
    """The most coordinates in a band that still keep the chance of a miss below :data:`MISS`."""
    return max(r for r in range(1, 33) if r == 1 or (1 - (percent / 100) ** r) ** (COORDINATES // r) <= MISS)


def sign(text: Column, words: int, percent: int) -> Column:
    """Per text: its number of shingles, a digest of its words, its band of sizes, its bitmap, and a key for each band
    of its signature (none if it has no words)."""
    rows = band_rows(percent)

    def keys(hashes: np.ndarray) -> np.ndarray:
        parts = signature(hashes)[:COORDINATES // rows * rows].reshape(-1, rows).astype(np.uint64)
        mixed = np.arange(len(parts), dtype=np.uint64)
        for i in range(rows):
            mixed = (mixed ^ parts[:, i]) * MIX[i % 4]
            mixed ^= mixed >> np.uint64(31)
        return mixed

    return signatures(text, words, percent, keys)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per document: its id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. component_id is the smallest id in
    reach; the document with that id is kept. Documents without words are linked
    with nothing. Rows without an id take the component of equal texts and are kept
    only if that has no id either. Rows that share an id count as one document.
    """
    grouped = group_documents(documents, id_column, text_column, sign(F.col(text_column), words, percent), words, percent)
    component = F.col("component_id")
    return grouped.withColumn("kept", F.coalesce(F.col("id") == component, component.isNull())).withColumnRenamed("id", id_column)
