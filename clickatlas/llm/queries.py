"""Training-data queries over the stored tables ``documents`` and ``pages``.

Vocabulary files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.llm import (fingerprints, line_dedup, merkle_manifest, near_duplicates, ngram_join, page_text,
                            pair_index_bpe, phrases, quality_rules, sequence_packing, token_counts, url_filters,
                            warc_archives)
from clickatlas.llm.tables import stored
from clickatlas.session import work_dir
from clickatlas.sources.tables import read_table

# Rules by host and path: the sections of a crawl to take or leave.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Longest document, in tokens, that fits the context of a small model.
TOKEN_LIMIT = 1024


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts, forms, comments and footers."""
    pages = read_table(spark, root, "pages")
    return (pages.select("page_id", "url", page_text.extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    documents = read_table(spark, root, "documents").withColumn("original", F.col("text"))
    cleaned = line_dedup.remove_boilerplate(documents)
    return cleaned.select("doc_id", "source", "text", F.length("text").cast("long").alias("n_chars"),
                          (F.length("original") - F.length("text")).cast("long").alias("removed_chars"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_next(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it reads back from compressed web archives, equal payloads stored once."""
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.coalesce("html", F.lit("")).alias("payload"))
    folder = work_dir(spark, "archives")
    warc_archives.write_archives(warc_archives.with_revisits(pages), folder)
    return warc_archives.read_archives(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    encoded = read_table(spark, root, "documents").select(
        "doc_id", pair_index_bpe.encode_texts(F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.withColumn("decoded", pair_index_bpe.decode_ids(F.col("ids"), vocabulary))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context."""
    documents = read_table(spark, root, "documents")
    tokens = token_counts.count_tokens(F.col("text"), vocabulary_file("byte_bpe_50k.json"))
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.with_verdict(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by three-word shingles and a similarity of 0.85."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, root, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Place of every piece of every document in training sequences, with a checksum of its token ids."""
    cut = documents.select("doc_id", sequence_packing.token_pieces(
        F.col("text"), vocabulary_file("word_bpe_49k.json")).alias("pieces"))
    pieces = sequence_packing.one_row_per_piece(cut, "pieces").select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequence_packing.pack_pieces(stored(pieces, "pieces"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL rules allow or block every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(
        F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
        for host, path, verdict in URL_RULES))))
    return url_filters.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A digest of the whole table, a proof for every document, and whether the proof holds for what is now there.

    To show that a proof finds a change, one document in seven is checked with a
    length that is off by one.
    """
    documents = read_table(spark, root, "documents")
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 0
    n_chars = F.col("n_chars") + F.when(changed, 1).otherwise(0)
    leaves = documents.select("doc_id", "lang", *(
        merkle_manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")).alias(name)
        for name, n in (("leaf", F.col("n_chars")), ("now", n_chars))))
    proven = merkle_manifest.with_witnesses(leaves)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        merkle_manifest.fold(F.col("now"), F.col("witness")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.mine_phrases(read_table(spark, root, "documents")).select(
        "lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined by five-word shingles and a similarity of 0.8, with the group that each belongs to."""
    return ngram_join.join_similar(read_table(spark, root, "documents"))
