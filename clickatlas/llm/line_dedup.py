"""Removing boilerplate lines: lines that stand on many different sites.

A HyperLogLog sketch per line estimates its number of sites; partial sketches
merge on the way to the shuffle, so a line on every page costs no more than a
rare one. Lines whose estimate is near the threshold get an exact distinct count.
An article that many sites copy is no boilerplate: near copies of a text count as
one site.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickatlas.llm.near_duplicates import near_duplicates
from clickatlas.llm.tables import stored
from clickatlas.operators.joins import fits_broadcast

# Distinct sites from which a line counts as boilerplate.
MIN_SITES = 5
# Base-2 logarithm of the sketch's registers, and the standard errors that count as near.
SKETCH_BITS, NEAR_ERRORS = 12, 4
# Texts that share this percentage of their word pairs are copies of one article. An edited word breaks only
# two pairs, so copies with one word in fifteen changed still count, while texts that share some lines do not.
COPY_WORDS, COPY_PERCENT = 2, 75
# Copies are of similar length: the same band, or the next one, on a scale of this ratio.
LENGTH_RATIO = 1.5
# Most texts with widespread lines whose keys are sent to every executor; beyond it the texts are shuffled.
HOLDING_TEXTS = 1_000_000


def line_key(line: Column) -> Column:
    """A hash of the line without outer spaces; null for a line without words."""
    bare = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines that stand on at least ``min_sites`` sites. ``lines`` has columns line and site."""
    sketches = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    margin = max(1, round(NEAR_ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites))
    spread = stored(sketches.where(F.col("sites") >= min_sites - margin), "line-sites")
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    return spread.where(F.col("sites") > min_sites + margin).select("line").union(exact)


def copy_groups(texts: DataFrame) -> DataFrame:
    """The group of near copies of each distinct text, as columns _text and group. ``texts`` has columns _text and text."""
    return near_duplicates(texts, "_text", "text", COPY_WORDS, COPY_PERCENT).select(
        "_text", F.col("component_id").alias("group"))


def one_site_per_group(lines: DataFrame) -> DataFrame:
    """Columns line and site, with one of its sites for each line and group of texts that hold it."""
    # A hash picks the site, so that a site which copies from all others does not stand for every group.
    site = F.struct(F.xxhash64("group", "site"), "site")
    return lines.groupBy("line", "group").agg(F.min(site).alias("picked")).select("line", "picked.site")


def on_texts_of_many_lengths(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of lines that ``min_sites`` sites hold in texts too different in length to be copies of each other."""
    band = F.floor(F.log(F.col("_length")) / math.log(LENGTH_RATIO))
    # Texts of neighbouring bands may be copies, so every other band is left out.
    return boilerplate_lines(one_site_per_group(lines.withColumn("group", band).where("group % 2 = 0")), min_sites)


def remove_boilerplate(documents: DataFrame, text_column: str = "text", site_column: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """The documents with boilerplate lines taken out of their text; all columns and rows stay.

    Lines are compared without outer spaces, and empty lines are never boilerplate.
    Texts that are near copies of each other count as one site for the lines they share.
    A text of boilerplate alone becomes empty. A null text stays null, and a null
    site is no site. Columns may have any names.
    """
    text = F.col(f"`{text_column}`")
    # Equal texts lose equal lines, so lines are looked up once per distinct text.
    key = [F.xxhash64(text).alias("_text"), F.length(text).alias("_length")]
    lines = documents.where(text.isNotNull()).select(
        *key, F.col(f"`{site_column}`").cast("string").alias("site"), F.posexplode_outer(F.split(text, "\n")).alias("at", "value"))
    lines = lines.withColumn("line", line_key(F.col("value"))).where("line is not null").drop("value")
    spread = boilerplate_lines(lines.where("site is not null").select("line", "site"), min_sites)
    # Grouping copies only lowers a line's sites, so the other lines are settled.
    lines = stored(lines.join(spread, "line", "left_semi"), "spread-lines")
    placed = lines.where("site is not null")
    settled = stored(on_texts_of_many_lengths(placed, min_sites), "settled-lines")
    # The rest may be lines of copied articles. Only texts that hold one are searched for copies.
    open_lines = stored(placed.join(settled, "line", "left_anti"), "open-lines")
    holding = open_lines.select("_text").distinct()
    if fits_broadcast(holding, HOLDING_TEXTS):
        holding = F.broadcast(holding)
    texts = documents.where(text.isNotNull()).select(key[0], text.alias("text")).join(holding, "_text", "left_semi")
    groups = copy_groups(stored(texts.groupBy("_text").agg(F.first("text").alias("text")), "open-texts"))
    removed = settled.union(boilerplate_lines(
        stored(one_site_per_group(open_lines.join(groups, "_text")), "group-sites"), min_sites))
    found = (lines.select("_text", "_length", "at", "line").join(removed, "line", "left_semi")
             .groupBy("_text", "_length").agg(F.collect_set("at").alias("removed")))
    # The row travels as one value, so that no name of its columns can clash.
    joined = documents.select(F.struct("*").alias("row"), *key).join(found, ["_text", "_length"], "left")
    original = F.col("row")[text_column]
    kept = F.filter(F.transform(F.split(original, "\n"), lambda line, at: F.when(~F.array_contains("removed", at), line)),
                    lambda line: line.isNotNull())
    cleaned = F.when(F.col("removed").isNotNull(), F.array_join(kept, "\n")).otherwise(original)
    return joined.select(*((cleaned if c == text_column else F.col("row")[c]).alias(c) for c in documents.columns))
