"""URL rules for hosts and path prefixes, found by one sorted sweep.

A rule names a host with all its subdomains and the beginning of a path. Hosts
are written in reverse ("org.example"), followed by the path; a rule then covers
one interval of these keys, and intervals nest or lie apart. URLs and rules are
sorted together. Each rule carries the stack of rules that it lies in, and the last
rule opened before a URL has the URL's innermost rule on its stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickatlas.llm.tables import named, numbered

# URLs of one host that are swept together; a host with more is split, and each part gets the host's rules.
SWEEP_ROWS = 20_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path. Both are empty for null and for a URL without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _with_stacks(rules: DataFrame) -> DataFrame:
    """Per rule: its host in reverse, its path, and the rules around it from the outermost to itself."""
    keyed = rules.select(reversed_host(F.split("host", r"\.")).alias("site"), "path",
                         F.concat("host", "path").alias("rule"), "verdict").dropDuplicates(["site", "path"])
    begins = keyed.select("site", "path", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"))
    begins = begins.select("site", "path", F.expr("substring(path, 1, n)").alias("outer"))
    outer = keyed.select("site", F.col("path").alias("outer"), "rule", "verdict")
    return (begins.join(outer, ["site", "outer"]).groupBy("site", "path")
            .agg(F.sort_array(F.collect_list(F.struct("outer", "rule", "verdict"))).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to the pages, in place of any columns with these names.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if
    the URL's path begins with the rule's. The longest rule wins, counted over host
    and path; between equally long ones the longer host. A URL that no rule fits has
    a null rule and the default verdict.
    """
    names = pages.columns
    host, path = url_parts(F.col(f"_{names.index(url_column)}"))
    pages = numbered(pages).withColumn("host", host).withColumn("path", path)
    # Only parents with as many labels as some rule's host can match.
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, most)))),
                          lambda n: reversed_host(F.slice(labels, -n, n)))
    urls = pages.select("host", "path").where("host <> ''").distinct().withColumn("site", F.explode(parents))
    stacks = _with_stacks(rules)
    sizes = (urls.join(stacks.select("site").distinct(), "site", "left_semi").groupBy("site").count()
             .select("site", F.ceil(F.col("count") / SWEEP_ROWS).cast("int").alias("parts")))
    urls = urls.join(sizes, "site").withColumn("part", F.pmod(F.xxhash64("host", "path"), F.col("parts")).cast("int"))
    opened = stacks.join(sizes, "site").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    events = opened.select("site", "part", "path", F.lit(None).cast("string").alias("host"), "stack").unionByName(
        urls.select("site", "part", "path", "host"), allowMissingColumns=True)
    # A rule comes before the URLs that equal its key.
    sweep = Window.partitionBy("site", "part").orderBy("path", F.col("host").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null")
    inner = F.try_element_at(F.filter("open", lambda r: F.startswith(F.col("path"), r["outer"])), F.lit(-1))
    best = (swept.select("host", "path", "site", inner.alias("found")).where("found is not null")
            .groupBy("host", "path").agg(F.max(F.struct(
                F.length("found.rule").alias("length"), F.length("site").alias("site"),
                F.col("found.rule").alias("rule"), F.col("found.verdict").alias("verdict"))).alias("_best")))
    judged = pages.join(best, ["host", "path"], "left").select(
        *pages.columns, F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
    return named(judged, names, ["host", "path", "rule", "verdict"])
