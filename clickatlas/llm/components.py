"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as columns id and component.

    ``links`` has two id columns. Each step points every id at its smallest
    neighbour, follows the pointers twice more, and contracts the links to the
    ids pointed at, so chains shorten by a constant factor. Links and pointers
    stay distributed.
    """
    a, b = links.columns
    links = stored(links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
                   .where("a <> b").distinct(), "links")
    found = links.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    first = True
    while first or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lead = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("lead"))
        lead = stored(lead, "leads")
        for _ in range(2):
            onward = lead.select(F.col("id").alias("lead"), F.col("lead").alias("next"))
            lead = lead.join(onward, "lead").select("id", F.col("next").alias("lead"))
        lead = stored(lead, "leads")
        if first:
            found = lead.select("id", F.col("lead").alias("component"))
        else:
            onward = lead.select(F.col("id").alias("component"), "lead")
            found = found.join(onward, "component", "left").select("id", F.coalesce("lead", "component").alias("component"))
        found = stored(found, "components")
        for end in ("a", "b"):
            links = links.join(lead.select(F.col("id").alias(end), "lead"), end).drop(end).withColumnRenamed("lead", end)
        links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
        first = False
    return found
