"""Document fingerprints by one-permutation MinHash, and each document beside the next one.

Each shingle is hashed once. The top bits of the hash name a bin, and each bin
keeps its smallest hash. An empty bin borrows from the first filled one that its
own series of hashes points at, so equal sets borrow alike. A fingerprint
stores the four lowest bits of every bin as one hexadecimal digit; since unrelated
digits agree once in sixteen, the likeness of two fingerprints is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words in a shingle (two pairs and one more); base-2 logarithm of the number of bins; stored bits of each bin.
SHINGLE_WORDS, BIN_BITS, STORED_BITS = 5, 7, 4
BINS = 1 << BIN_BITS
# Hashed places that an empty bin looks at before it ranks all filled bins.
ATTEMPTS = 8
# Documents that are put in order together, and the most such ranges.
RANGE_DOCUMENTS, MAX_RANGES = 2_000, 4_096


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the bins' stored bits of a text column as ``name``, an array of digits; empty if the text has no words."""
    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - BIN_BITS)

    words, pairs, ordered, firsts, bins = (f"_{name}_{part}" for part in ("words", "pairs", "ordered", "firsts", "bins"))
    df = df.withColumn(words, F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), ""))
    n = F.size(words)

    def join(left: Column | str, right: str, shift: int) -> Column:
        """Hash each element of one array with the element of another that stands ``shift`` places on."""
        return F.zip_with(left, F.slice(right, F.lit(shift + 1), F.greatest(n, F.lit(0))), lambda x, y: F.xxhash64(x, y))

    # Five words are two pairs and a word. Windows that run over the end are cut off.
    df = df.withColumn(pairs, join(words, words, 1))
    few = F.when(n == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(words)))
    shingles = F.when(n < SHINGLE_WORDS, few).otherwise(
        F.slice(join(join(pairs, pairs, 2), words, 4), F.lit(1), n - SHINGLE_WORDS + 1))
    # In sorted order the hashes of a bin stand together, its smallest first.
    df = df.withColumn(ordered, F.sort_array(shingles))
    df = df.withColumn(firsts, F.concat(F.slice(ordered, 1, 1), F.filter(
        ordered, lambda x, i: bin_of(x.bitwiseXOR(F.get(F.col(ordered), i - 1))) != 0)))
    low = (1 << STORED_BITS) - 1
    smallest = F.map_from_entries(F.transform(firsts, lambda x: F.struct(bin_of(x).cast("int"), x)))
    df = df.withColumn(name, smallest)
    # A column that is used once moves into the lambda and is built anew for each element; used twice, it stays outside.
    df = df.withColumn(bins, F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.when(
        F.map_contains_key(F.col(name), b), F.try_element_at(F.col(name), b))))

    def borrowed(b: Column) -> Column:
        """Stored bits for an empty bin: those of a filled bin's hash, hashed anew with this bin."""
        tried = (F.get(F.col(bins), F.pmod(F.xxhash64(b, F.lit(i)), F.lit(BINS)).cast("int")) for i in range(ATTEMPTS))
        # With few filled bins every attempt may fail; then the filled bins are ordered by a hash with this bin.
        offers = F.transform(firsts, lambda x: F.xxhash64(b, bin_of(x)).bitwiseAND(F.lit(~low)).bitwiseOR(
            F.xxhash64(b, x).bitwiseAND(F.lit(low))))
        found = F.coalesce(*tried)
        return F.when(found.isNotNull(), F.xxhash64(b, found)).otherwise(F.array_min(offers)).bitwiseAND(F.lit(low))

    filled = F.transform(bins, lambda x, b: F.coalesce(x.bitwiseAND(F.lit(low)), borrowed(b)).cast("int"))
    df = df.withColumn(name, F.when(F.size(words) == 0, F.array().cast("array<int>")).otherwise(filled))
    return df.drop(words, pairs, ordered, firsts, bins)


def as_text(digits: Column) -> Column:
    """A fingerprint as hexadecimal digits; the empty string for a text without words."""
    return F.array_join(F.transform(digits, lambda d: F.lower(F.hex(d))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1. Two texts without words are alike."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / (1 << STORED_BITS)
    corrected = F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(corrected)


def _range_starts(keys: DataFrame) -> list[int]:
    """First keys of consecutive ranges with about equally many rows; at most :data:`MAX_RANGES` numbers."""
    n = min(MAX_RANGES, keys.count() // RANGE_DOCUMENTS + 1)
    cuts = keys.agg(F.percentile_approx("key", [i / n for i in range(n)], 10 * n)).first()[0] or []
    cut = keys.withColumn("at", _range_of(F.col("key"), sorted({*cuts})))
    return sorted(r[0] for r in cut.groupBy("at").agg(F.min("key")).select("min(key)").collect())


def _range_of(key: Column, starts: list[int]) -> Column:
    """The number of the last start that is not above the key, by binary search; -1 before the first."""
    known = F.lit(starts) if starts else F.array().cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))] or [1]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(known, at + step - 1) <= key, at + step).otherwise(at)) - 1


def compare_with_next(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, and their likeness to each other and to the next document.

    The edited copy has its last quarter replaced by the beginning of the next
    document in order of id; after the last comes the first. Rows without an id
    come first, and rows with one id are ordered by text. A null text is empty.

    Documents are ordered in ranges of ids. Each range also gets the first document
    of the range after it, so every document meets its successor without a global sort.
    """
    df = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    df = df.withColumn("key", F.coalesce("id", F.lit(-(1 << 63))))
    starts = _range_starts(df.select("key"))
    placed = df.withColumn("range", _range_of(F.col("key"), starts))
    successors = (placed.where(F.col("key").isin(starts))
                  .withColumn("range", F.pmod(F.col("range") - 1, F.lit(max(1, len(starts))))))
    rows = placed.withColumn("borrowed", F.lit(False)).union(successors.withColumn("borrowed", F.lit(True)))
    order = Window.partitionBy("range").orderBy("borrowed", "key", "text")
    rows = rows.withColumn("next", F.lead("text").over(order)).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
                                              F.substring(F.coalesce("next", F.lit("")), F.lit(1), quarter)))
    rows = with_fingerprint(with_fingerprint(rows, "text", "own"), "edited", "changed")
    rows = rows.withColumn("following", F.lead("own").over(order)).where("not borrowed")
    return rows.select(
        F.col("id").alias(id_column), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
