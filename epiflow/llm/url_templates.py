"""URL filter: hand-written host and path rules, and a tree of path templates per host.

Pages are counted by host and path, digits in a path being one sign. Going down the path, a
segment keeps its name only if it is frequent and its labelled pages differ significantly from
those of the other branches beside it. All other segments become a wildcard, which merges rare
and similar branches. A branch is followed as deep as its paths go, until too few pages are left to
split or their labels are all alike. A template is rejected if its smoothed share of bad pages is high.

Everything here is DataFrame operations.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.session import cut_lineage

# Pages that a named segment needs, and standard errors by which its bad share must differ.
LEAST_PAGES = 50
DIFFERENCE = 3.0
# The corpus-wide share of bad pages counts as this many labelled pages in every template.
PRIOR_PAGES = 20.0
REJECTED_SHARE = 0.7


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for NULL and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that fit, NULL if none does.

    ``rules`` maps ``host/path-prefix`` to a verdict. A rule fits its host and all subdomains if
    the path starts with the rule's path, its slash included.
    """

    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def template_tree(counts: DataFrame) -> DataFrame:
    """The template of every distinct host and path.

    ``counts`` has ``host, segments, pages, labelled, bad``. Adds ``template``.
    """
    rows = counts.withColumn("template", F.lit(""))
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
    settled, level = [], 0
    while True:
        # Only branches with enough longer paths, and with labels of both kinds, can be split further.
        longer = F.sum(F.when(F.size("segments") > level, F.col("pages"))).alias("longer")
        divisible = rows.groupBy("host", "template").agg(longer, *sums).where(
            (F.col("longer") >= LEAST_PAGES) & (F.col("bad") > 0) & (F.col("bad") < F.col("labelled"))
        )
        divisible = divisible.select(F.struct("host", "template").alias("_open"))
        rows = cut_lineage(rows.join(divisible, F.struct("host", "template") == F.col("_open"), "left"))
        settled.append(rows.where("_open is null").drop("_open"))
        rows = rows.where("_open is not null").drop("_open")
        if rows.isEmpty():
            return reduce(DataFrame.union, settled)
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        branches = rows.groupBy("host", "template", "segment").agg(*sums)
        beside = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")])
        others, others_bad = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") - F.col("bad")
        share = F.try_divide("all_bad", "all_labelled")
        error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), "labelled") + F.try_divide(F.lit(1.0), others)))
        differs = F.abs(F.try_divide("bad", "labelled") - F.try_divide(others_bad, others)) > DIFFERENCE * error
        own = (F.col("pages") >= LEAST_PAGES) & F.coalesce(differs, F.lit(False))
        named = branches.join(beside, ["host", "template"]).where(own).select(
            F.struct("host", "template", "segment").alias("_branch"), F.lit(True).alias("_named")
        )
        sign = F.when(F.col("segment").isNull(), "").when(F.col("_named"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        rows = (
            rows.join(named, F.struct("host", "template", "segment") == F.col("_branch"), "left")
            .withColumn("template", F.concat("template", sign))
            .drop("_branch", "_named", "segment")
        )
        level += 1


def rejected_paths(urls: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct ``host, shape`` whose template is rejected.

    ``urls`` has ``id, host, shape``; ``labels`` has ``id, bad`` (boolean) for some of them.
    Without labels nothing is rejected.
    """
    known = urls.join(labels.groupBy("id").agg(F.max("bad").alias("bad")), "id", "left")
    counts = known.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    levels = F.split(F.regexp_replace("shape", "^/", ""), "/")
    counts = cut_lineage(counts)
    tree = template_tree(counts.withColumn("segments", levels))
    total = counts.agg(F.try_divide(F.sum("bad"), F.sum("labelled")).alias("usual"))
    templates = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    usual = total.first()["usual"] or 0.0
    smoothed = (F.col("bad") + PRIOR_PAGES * usual) / (F.col("labelled") + PRIOR_PAGES)
    rejected = templates.where(smoothed >= REJECTED_SHARE).select("host", "template")
    return tree.join(rejected, ["host", "template"], "left_semi").select("host", "shape")


def judged_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict, ``allow`` or ``block``, for every URL.

    Returns ``id, host, path, rule, verdict``. A fitting rule decides; else the URL's template
    does. NULL and malformed URLs have an empty host and path, fit no rule, and are one template.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("shape", F.regexp_replace("path", "[0-9]+", "0"))
    rejected = rejected_paths(urls, labels).select(F.struct("host", "shape").alias("_path"), F.lit("block").alias("_template"))
    rule = rule_of(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda col, r: col.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    return (
        urls.join(rejected, F.struct("host", "shape") == F.col("_path"), "left")
        .withColumn("rule", rule)
        .select("id", "host", "path", "rule", F.coalesce(by_rule, "_template", F.lit("allow")).alias("verdict"))
    )
