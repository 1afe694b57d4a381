"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last
return the columns of ``documents``. ``sf_dir`` is the folder of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.llm import line_dedup, near_duplicates, quality_rules
from clickatlas.llm.queries import pack_documents
from clickatlas.llm.tables import stored
from clickatlas.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts fail."""
    return quality_rules.passing(docs.select(COLUMNS))


def boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sites share out of the texts. No document goes."""
    cleaned = line_dedup.remove_boilerplate(docs.select(COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows without an id all stay. Rows that share an id count as one document and
    one of them stays.
    """
    docs = docs.select(COLUMNS)
    found = near_duplicates.near_duplicates(docs)
    kept = found.where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi")
    # Only ids that occur more than once need a choice between rows.
    repeated = named.groupBy("doc_id").count().where("count > 1").select("doc_id")
    chosen = named.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (named.join(repeated, "doc_id", "left_anti").select(COLUMNS)
            .union(chosen.select(COLUMNS)).union(docs.where("doc_id is null")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; returns the place of every piece."""
    return pack_documents(docs)


STAGES = [("quality rules", quality), ("line dedup", boilerplate), ("near duplicates", near_copies), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
