"""Allow or block URLs by rules, and by path templates learnt from the rules.

Rules decide the URLs that they fit.  For the others, each host's paths form a
tree of templates.  Segments that vary (those with digits, and those that few
of the host's URLs have at their place) become wildcards, and branches whose
labels do not differ statistically from their siblings' are merged.  A
template's purity is the share of blocked URLs among those that a rule labels,
smoothed towards its host's share and that towards the share of all hosts.
Templates of high purity are rejected with all their URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm.tables import read_table

# (rule, verdict); a rule is a host, which stands for its subdomains too, and the beginning of a path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

COMMON_SEGMENT = 0.05   # least share of a host's URLs for a segment that stays as it is
PRIOR = 10.0            # labelled URLs that the smoothing counts as
SIMILAR = 1.96          # standard errors within which sibling branches are merged
MAX_PURITY = 0.8        # templates with a larger share of blocked URLs are rejected


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case, else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to ``urls(host, path, ...)``: the path's segments, variable ones as ``*``."""
    shaped = urls.withColumn("segments", F.transform(
        F.split("path", "/"), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s)))
    at = shaped.select("host", F.posexplode("segments").alias("depth", "segment"))
    counts = at.groupBy("host", "depth", "segment").agg(F.count(F.lit(1)).alias("n"))
    size = shaped.groupBy("host").agg(F.count(F.lit(1)).alias("urls"))
    # at most 1 / COMMON_SEGMENT per host and depth
    common = (counts.join(size, "host").filter(F.col("n") >= COMMON_SEGMENT * F.col("urls"))
              .groupBy("host").agg(F.collect_set(F.struct("depth", "segment")).alias("common")))
    return shaped.join(common, "host", "left").withColumn("template", F.transform(
        "segments", lambda s, i: F.when(F.array_contains("common", F.struct(i.alias("depth"), s.alias("segment"))), s)
        .otherwise(F.lit("*")))).drop("segments", "common")


def template_purity(labelled: DataFrame) -> DataFrame:
    """``host, template, purity`` from ``labelled(host, template, blocked)``; blocked is 1, 0 or null.

    Templates of a host without any labelled URL have no purity.
    """
    leaf = labelled.groupBy("host", "template").agg(
        F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    everywhere = leaf.agg((F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).alias("all_share"))
    hosts = (leaf.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
             .crossJoin(F.broadcast(everywhere))  # one row
             .select("host", F.when(F.col("host_n") > 0, (F.col("host_bad") + PRIOR * F.col("all_share"))
                                    / (F.col("host_n") + PRIOR)).alias("host_share")))
    # siblings share all but their last segment
    leaf = leaf.withColumn("parent", F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0))))
    parents = leaf.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    merged = leaf.join(parents, ["host", "parent"])
    share = F.col("all_bad") / F.greatest("all_n", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    similar = F.abs(F.col("bad") - share * F.col("n")) <= SIMILAR * error * F.col("n")
    n, bad = (F.when(similar, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("n", "bad"))
    return merged.join(hosts, "host").select(
        "host", "template", ((bad + PRIOR * F.col("host_share")) / (n + PRIOR)).alias("purity"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict for every page's URL: by the longest rule that fits, else by its path template.

    A null URL or one without ``://`` has an empty host and path.  Repeated
    rows each get their verdict.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = path_templates(urls.select("*", rule_for(F.col("host"), F.col("path"), rules).alias("by_rule")))
    blocked = (F.col("by_rule.verdict") == "block").cast("int")
    purity = template_purity(urls.select("host", "template", blocked.alias("blocked")))
    learnt = F.when(F.col("purity") > MAX_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(purity, ["host", "template"], "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", learnt).alias("verdict"),
        F.array_join("template", "/").alias("template"), "purity")


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
