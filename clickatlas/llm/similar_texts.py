"""Groups of similar texts: exact comparison of full shingle sets within size-banded tiles.

Callers name for each text some keys of which similar texts share at least one.
Texts that share a key and are of similar size lie in one tile. A hashed bitmap of
each set bounds from above how much two sets can overlap, so only pairs that pass
this bound are compared in full.

Every text of a tile first meets the tile's leader. A large group of copies is united
by that alone. Only pairs whose texts are still apart are then looked at, in blocks,
so the work does not grow with the square of a group of copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickatlas.llm.components import connected_components
from clickatlas.llm.tables import stored
from clickatlas.operators.joins import fits_broadcast

# Texts that one task compares with the same leader, and texts on each side of a block.
LEADER_TEXTS, BLOCK_TEXTS = 1_000, 256
# What names a block of a tile.
BLOCK = ["tile", "row", "column"]
# Most rows of wanted texts that are sent to every executor; beyond it the texts are shuffled.
WANTED_ROWS = 500_000
# Words whose hashes a task keeps; beyond it the store starts anew.
KEPT_WORDS = 100_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = WordHashes()


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of ``size`` words in a row; of all words if there are fewer."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(_word_hashes) > KEPT_WORDS:
        _word_hashes.clear()
    hashes = np.array(list(map(_word_hashes.__getitem__, words)), dtype=np.uint64)
    size = min(size, len(words))
    mixed = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(hashes) - size + 1 + i]) * MIX[i % 4]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def size_band(size: int, percent: int) -> int:
    """Sets that can be similar enough lie in the same band of sizes or in neighbouring ones."""
    return int(math.log(size) / (math.log(100 / percent) + 1e-9)) if percent < 100 else size


def bitmap(hashes: np.ndarray, percent: int) -> bytes:
    """A hashed bitmap of a set, with at least two bits for each element and as wide as all others of its band."""
    top = (100 / percent) ** (size_band(len(hashes), percent) + 1) if percent < 100 else len(hashes)
    width = 1 << max(6, math.ceil(math.log2(2 * top)))
    bits = np.zeros(width, dtype=np.uint8)
    bits[(hashes % np.uint64(width)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def signatures(text: Column, words: int, percent: int, keys: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Per text a struct of n_shingles, content, band, bits and keys, where ``keys`` names the unsigned keys of a set."""

    @F.arrow_udf("struct<n_shingles: bigint, content: binary, band: int, bits: binary, keys: array<bigint>>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = {"n_shingles": pa.int64(), "content": pa.binary(), "band": pa.int32(), "bits": pa.binary(),
                 "keys": pa.list_(pa.int64())}
        for batch in batches:
            rows: list[tuple] = []
            for value in batch:
                found = text_words(value.as_py())
                hashes = shingles(found, words)
                if len(hashes):
                    rows.append((len(hashes), xxhash.xxh3_128_digest(b" ".join(found)), size_band(len(hashes), percent),
                                 bitmap(hashes, percent), keys(hashes).view(np.int64)))
                else:
                    rows.append((0, None, None, None, []))
            yield pa.StructArray.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    return apply(text)


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """A bitmap, or rows of bitmaps, at a smaller width: the halves laid over each other."""
    while bits.shape[-1] > width:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] | bits[..., half:]
    return bits


def may_link(size: int, bits: np.ndarray, sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of the other sets could be similar enough: no set shares more than its bits allow."""
    common = np.bitwise_count(bits & others).sum(axis=-1, dtype=np.int64)
    own = size - int(np.bitwise_count(bits).sum()) + common
    theirs = sizes - np.bitwise_count(others).sum(axis=-1, dtype=np.int64) + common
    return (100 + percent) * np.minimum(own, theirs) >= percent * (size + sizes)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` / 100."""
    small, large = sorted((a, b), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[at] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _bound(percent: int) -> Callable[..., Column]:
    """Whether the bitmaps of two sets leave room for enough overlap, row by row."""

    @F.arrow_udf("boolean")
    def apply(sizes_a: pa.Array, bits_a: pa.Array, sizes_b: pa.Array, bits_b: pa.Array) -> pa.Array:
        found = []
        for size, a, other, b in zip(sizes_a.to_pylist(), bits_a.to_pylist(), sizes_b.to_pylist(), bits_b.to_pylist()):
            width = min(len(a), len(b))
            a, b = (folded(np.frombuffer(x, dtype=np.uint8), width) for x in (a, b))
            found.append(bool(may_link(size, a, np.array([other]), b[None], percent)[0]))
        return pa.array(found, pa.bool_())

    return apply


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. All that meet one text a are read beside it, in parts."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / LEADER_TEXTS).cast("int").alias("parts"))
    others = pairs.join(parts, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), F.col("b").alias("id"))
    leaders = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("id"))
    wanted = stored(leaders.union(others), "wanted-texts")
    if fits_broadcast(wanted, WANTED_ROWS):
        wanted = F.broadcast(wanted)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        links: list[tuple[int, int]] = []
        for (a, _), group in groupby(rows, key=lambda row: row[:2]):
            leads: dict[str, np.ndarray] = {}
            for _, _, id_, text in group:
                if id_ == a:
                    leads[text] = shingles(text_words(text), words)
                    continue
                found = shingles(text_words(text), words)
                if any(similar(lead, found, percent) for lead in leads.values()):
                    links.append((a, id_))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (texts.join(wanted, "id").repartition("a", "part").sortWithinPartitions("a", "part", F.col("id") != F.col("a"))
            .select("a", "part", "id", "text").mapInArrow(compare, "a bigint, b bigint"))


def _copies(size: Column, strays: Column) -> Column:
    """How often the blocks of a tile hold its texts, all told."""
    return strays * F.ceil(size / BLOCK_TEXTS) + size * F.ceil(strays / BLOCK_TEXTS)


def _joined_tiles(members: DataFrame) -> DataFrame:
    """Tiles for the same sizes whose largest component is the same, laid together where that takes fewer copies of texts.

    A large group of near copies fills many tiles with nearly the same texts. One other
    text in each of them would bring the whole group along as many times.
    """
    size, strays = F.count(F.lit(1)), F.count_if(F.col("component") != F.col("bulk"))
    apart = (members.groupBy("bulk", "upper", "tile").agg(_copies(size, strays).alias("copies"))
             .groupBy("bulk", "upper").agg(F.sum("copies").alias("apart"), F.count(F.lit(1)).alias("tiles")).where("tiles > 1"))
    together = (members.select("bulk", "upper", "id", "component").distinct()
                .groupBy("bulk", "upper").agg(_copies(size, strays).alias("together")))
    joined = (apart.join(together, ["bulk", "upper"]).where("together < apart")
              .select("bulk", "upper", F.xxhash64("bulk", "upper").alias("joined")))
    return (members.join(joined, ["bulk", "upper"], "left")
            .select(F.coalesce("joined", "tile").alias("tile"), "bulk", "id", "component").distinct())


def _blocks_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """The texts of every tile that holds several components, dealt to blocks.

    ``members`` has tile, upper and id. In each block some texts outside the tile's
    largest component, marked as stray, meet some of all its texts.
    """
    members = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = (members.groupBy("tile", "component").count().groupBy("tile")
               .agg(F.max(F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
               .where("components > 1").select("tile", F.col("largest.component").alias("bulk")))
    members = stored(_joined_tiles(stored(members.join(several, "tile"), "tiles-apart")), "joined-tiles")
    tiles = members.groupBy("tile").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("rows"),
        F.ceil(F.count_if(F.col("component") != F.col("bulk")) / BLOCK_TEXTS).cast("int").alias("columns"))
    members = members.join(tiles, "tile")

    def one(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    strays = members.where("component <> bulk").withColumn("column", one("columns")).withColumn("row", every("rows"))
    others = members.withColumn("row", one("rows")).withColumn("column", every("columns"))
    return (strays.select(*BLOCK, F.lit(True).alias("stray"), "id", "component")
            .union(others.select(*BLOCK, F.lit(False), "id", "component")))


class _Block:
    """Texts of one block: their ids, components, sizes and bitmaps of equal width."""

    def __init__(self, rows: list[tuple]):
        stray, ids, components, sizes, bits = zip(*rows)
        width = min(map(len, bits))
        self.ids, self.components, self.sizes = (np.array(x, dtype=np.int64) for x in (ids, components, sizes))
        self.bits = np.array([folded(np.frombuffer(b, dtype=np.uint8), width) for b in bits])
        self.strays, self.others = np.flatnonzero(stray), np.flatnonzero(~np.array(stray))

    def near(self, at: int, percent: int) -> np.ndarray:
        """The other texts that could be similar to a stray one and lie in another component."""
        found = may_link(int(self.sizes[at]), self.bits[at], self.sizes[self.others], self.bits[self.others], percent)
        return self.others[found & (self.components[self.others] != self.components[at])]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """The rows of each block, without its key."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, key=lambda row: row[:len(BLOCK)]):
        yield key, [row[len(BLOCK):] for row in group]


def _links_apart(blocks: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar texts of different components, as few as connect them within a block."""
    kind = "tile bigint, row int, column int, stray boolean, id bigint, component bigint"

    def involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the texts that their bitmaps do not keep apart from all others."""
        schema = pa.schema([("tile", pa.int64()), ("row", pa.int32()), ("column", pa.int32()), ("stray", pa.bool_()),
                            ("id", pa.int64()), ("component", pa.int64())])
        for key, rows in _grouped(batches):
            block = _Block(rows)
            met = {at: block.near(at, percent) for at in block.strays.tolist()}
            met = {at: near for at, near in met.items() if len(near)}
            if met:
                kept = [*met, *np.unique(np.concatenate(list(met.values()))).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value] * len(kept), schema.field(i).type) for i, value in enumerate(key)]
                    + [pa.array([rows[at][i] for at in kept], schema.field(i + 3).type) for i in range(3)], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches):
            sets = [shingles(text_words(row[3]), words) for row in rows]
            block = _Block([(*row[:3], len(s), bitmap(s, percent)) for row, s in zip(rows, sets)])
            links = []
            for at in block.strays.tolist():
                for other in block.near(at, percent).tolist():
                    if block.components[at] != block.components[other] and similar(sets[at], sets[other], percent):
                        links.append((int(block.ids[at]), int(block.ids[other])))
                        block.components[block.components == block.components[other]] = block.components[at]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    def dealt(df: DataFrame) -> DataFrame:
        return df.repartition(*BLOCK).sortWithinPartitions(*BLOCK)

    met = stored(dealt(blocks.join(sketches, "id")).select(*BLOCK, "stray", "id", "component", "size", "bits")
                 .mapInArrow(involved, kind), "texts-apart")
    wanted = F.broadcast(met) if fits_broadcast(met, WANTED_ROWS) else met
    return dealt(texts.join(wanted, "id")).select(*BLOCK, "stray", "id", "component", "text").mapInArrow(
        compare, "a bigint, b bigint")


def linked_components(signed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The component of each text that is similar to another, as columns id and component.

    ``signed`` has id, size, band, bits and the array keys of distinct texts;
    ``texts`` has id and text.
    """
    keyed = signed.select("id", "band", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    tiled = keyed.join(shared, "key").select("id", F.explode(F.array("band", F.col("band") + 1)).alias("upper"), "key").select(
        "id", "upper", F.xxhash64("key", "upper").alias("tile"))
    # Similar texts share many keys. Tiles with the same texts say the same, so one of them is enough.
    texts_in = F.struct(F.min("id").alias("leader"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"),
                        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    tiles = (tiled.groupBy("tile").agg(texts_in.alias("set")).where("set.leader < set.last")
             .groupBy("set").agg(F.min("tile").alias("tile")).select("tile", "set.leader"))
    members = stored(tiled.join(tiles, "tile"), "tiles")
    sketches = signed.select("id", "size", "bits")
    led = members.where("id > leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    first, second = (sketches.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}"), F.col("bits").alias(f"bits_{end}"))
                     for end in ("a", "b"))
    near = led.join(first, "a").join(second, "b").where(_bound(percent)("size_a", "bits_a", "size_b", "bits_b"))
    # One leader is enough to unite a text with its copies.
    led = near.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(_verified(led, texts, words, percent), "leader-links")
    components = connected_components(links)
    more = stored(_links_apart(_blocks_apart(members.select("tile", "upper", "id"), components), sketches, texts, words, percent),
                  "links-apart")
    return components if more.isEmpty() else connected_components(links.union(more))


def group_documents(documents: DataFrame, id_column: str, text_column: str, signature: Column, words: int,
                    percent: int) -> DataFrame:
    """Per document: id, n_shingles and component_id, the smallest id in reach.

    ``signature`` is the column of :func:`signatures`. Texts with equal words are
    one from the start. Documents without words are linked with nothing. Rows without
    an id take the component of equal texts. Rows that share an id count as one document.
    """
    signed = stored(documents.select(F.col(id_column).alias("id"), signature.alias("s")).select("id", "s.*"), "signatures")
    worded = signed.where("content is not null")
    classes = worded.groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("first is not null")
    repeated = classes.where("copies > 1").select("content", "first")
    singles = (worded.where("id is not null").join(repeated, "content", "left").where("first is null or id = first")
               .select("id", F.col("n_shingles").alias("size"), "band", "bits", "keys"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    linked = linked_components(singles, texts, words, percent)
    # Only classes with copies or links differ from "each document is its own component".
    joined = (classes.join(linked.withColumnRenamed("id", "first"), "first", "left")
              .where("copies > 1 or component < first")
              .select("content", F.coalesce("component", "first").alias("component")))
    return signed.select("id", "n_shingles", "content").join(joined, "content", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
