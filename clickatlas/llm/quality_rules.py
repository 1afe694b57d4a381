"""Quality rules: plain counts, and how far a text's make-up lies from its language.

Two histograms describe a text: the shares of its character classes, and the
shares of common words. Their references are the mean histograms of each language
over all documents of at least 50 words. The Jensen-Shannon distance to the
reference decides, for texts long enough to tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickatlas.llm.tables import named, numbered

# Frequent function words of each reference language.
COMMON_WORDS = {
    "de": ["der", "die", "das", "und", "in", "zu", "den", "von", "mit", "ist", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "as"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
# Character classes: upper case letters, digits, marks of punctuation, signs, white space; the rest, mostly letters, comes last.
UPPER, DIGIT, MARK, SIGN = r"\p{Lu}", r"\p{Nd}", r".,;:!?'\"()\-", r"#*$%&|<>"
N_CLASSES = 6
# Largest distances that pass, and the words a text needs before each is looked at.
MAX_CLASS_DISTANCE, MIN_CLASS_WORDS = 0.2, 50
MAX_WORD_DISTANCE, MIN_WORD_WORDS = 0.25, 100

# Columns that the verdict adds to the documents.
ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance",
         "kept"]

_SPACES = " \t\n\v\f\r"
_POSITION_BITS = 24


def word_list(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _occurrences(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("long")


def with_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed; a null text has no words.

    The words themselves stay in ``_words``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    df = documents.withColumn("_words", word_list(text))
    # Three words are a pair and a word. Windows that run over the end are cut off.
    words = F.col("_words")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(words, F.lit(3), F.size(words)), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_windows", F.slice(triples, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    # Sorting hashes that carry their position in the low bits brings equal windows together.
    low = (1 << _POSITION_BITS) - 1
    # Positions in longer texts need more bits, so there each hash is sorted beside its position.
    df = df.withColumn("_beside", F.when(F.size("_windows") > low + 1, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    df = df.withColumn("_sorted", F.sort_array(F.transform(
        "_windows", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))))
    windows, ordered = F.col("_windows"), F.col("_sorted")

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit(low)).cast("int")

    def equals_next(x: Column, i: Column) -> Column:
        # Equal high bits first, then the whole hashes. get() gives null after the last element.
        following = F.get(ordered, i + 1)
        return x.bitwiseXOR(following).between(0, low) & (
            F.get(windows, position(x)) == F.get(windows, position(following)))

    firsts = F.filter(F.transform(ordered, lambda x, i: F.when(equals_next(x, i), i)), lambda i: i.isNotNull())
    beside = F.col("_beside")
    found = F.when(beside.isNull(), F.transform(
        firsts, lambda i: F.array(position(F.get(ordered, i)), position(F.get(ordered, i + 1))))).otherwise(F.transform(
            beside, lambda x, i: F.when(F.get(beside, i + 1)["hash"] == x["hash"], F.array(x["at"], F.get(beside, i + 1)["at"]))
            .otherwise(F.array().cast("array<int>"))))
    repeated = F.sort_array(F.flatten(found))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda s, p: F.struct((s["total"] + p + 3 - F.greatest(s["end"], p)).alias("total"), (p + 3).alias("end")),
        lambda s: s["total"].cast("long"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    df = df.withColumn("_lines", lines)
    df = df.select(
        *documents.columns, "_words", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _occurrences(text, SIGN).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))
    return df.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def with_histograms(counted: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the shares of character classes and of common words as arrays ``_classes`` and ``_common``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    n = F.greatest(F.length(text), F.lit(1))
    classes = [*(_occurrences(text, c) / n for c in (UPPER, DIGIT, MARK)), F.col("n_symbols") / n,
               (F.length(text) - F.col("word_chars")) / n]
    df = counted.withColumn("_found", F.filter("_words", lambda w: w.isin(known)))
    # One lambda over the word list: written out per word, the generated code grows too large to be compiled.
    words = F.transform(F.array(*map(F.lit, known)), lambda w: (
        F.size("_found") - F.size(F.array_remove(F.col("_found"), w))) / F.greatest("n_words", F.lit(1)))
    df = df.withColumn("_classes", F.array(*classes)).withColumn("_common", words).drop("_found")
    rest = {c: F.greatest(F.lit(0.0), 1 - F.aggregate(c, F.lit(0.0), lambda s, x: s + x)) for c in ("_classes", "_common")}
    return df.withColumns({c: F.concat(F.col(c), F.array(r)) for c, r in rest.items()})


def language_references(documents: DataFrame, text_column: str = "text",
                        language_column: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """Mean histograms of each language in :data:`COMMON_WORDS`, over all documents of at least 50 words."""
    described = with_histograms(with_counts(
        documents.where(F.col(language_column).isin(list(COMMON_WORDS))).select(text_column, language_column),
        text_column), text_column)
    sizes = {"_classes": N_CLASSES, "_common": len({w for ws in COMMON_WORDS.values() for w in ws}) + 1}
    means = [F.array(*(F.avg(F.when(F.col("n_words") >= 50, F.col(c)[i])) for i in range(size))).alias(c) for c, size in sizes.items()]
    return {r[0]: (r[1], r[2]) for r in described.groupBy(language_column).agg(*means).collect() if r[1][0] is not None}


def distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(shares, reference, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def _judged(documents: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """The documents with numbered columns, and :data:`ADDED`."""
    text_column, language_column = (f"_{documents.columns.index(c)}" for c in (text_column, language_column))
    documents = numbered(documents)
    references = language_references(documents, text_column, language_column)
    df = with_histograms(with_counts(documents, text_column), text_column)

    def to_reference(shares: str, which: int) -> Column:
        if not references:
            return F.lit(0.0)
        by_language = {k: distance(F.col(shares), F.array(*map(F.lit, r[which]))) for k, r in references.items()}
        own = F.coalesce(*(F.when(F.col(language_column) == k, d) for k, d in by_language.items()))
        nearest = F.array_min(F.array(*by_language.values()))
        return F.coalesce(own, nearest)

    df = df.withColumn("class_distance", to_reference("_classes", 0)).withColumn("word_distance", to_reference("_common", 1))
    strange = (((F.col("n_words") >= MIN_CLASS_WORDS) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
               | ((F.col("n_words") >= MIN_WORD_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)))
    return df.withColumn("kept", ~F.col("base_failed") & ~strange)


def with_verdict(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Add the counts, class_distance, word_distance and kept to the documents, in place of any columns with these names.

    A text is compared with the reference of its language, or with the nearest
    one if its language is null or has none. Without references the plain rules
    alone decide.
    """
    return named(_judged(documents, text_column, language_column), documents.columns, ADDED)


def passing(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    # A filter moves below the expressions that it uses and repeats them over and over. It stays above
    # a column that differs at each evaluation, as the row number does.
    judged = _judged(documents, text_column, language_column).withColumn("_row", F.monotonically_increasing_id())
    return named(judged.where("kept and _row >= 0"), documents.columns)
