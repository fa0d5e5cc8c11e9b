"""URL filter: explicit host and path rules, and per-host path templates for the rest.

Pages that a rule decides serve as labels.  Each host's paths form a tree whose
variable segments become wildcards; sibling branches with similar shares of
blocked pages are judged together, and a template is rejected where most of its
labelled pages are blocked.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.llm.storage import saved

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WILDCARD = "*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://`` or for NULL."""
    part = lambda k: F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def longest_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain and starts the path, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(paths: DataFrame, depth: int, min_share: float, enough: int) -> DataFrame:
    """``paths`` (host, segments, pages, ...) with the ``template`` of each path and its ``parent``.

    From the root down, a segment stays as it is if ``enough`` pages have it to be judged by,
    or at least two and ``min_share`` of those below the same parent; the others share a
    wildcard.
    Segments beyond ``depth`` do not count.
    """
    tree = saved(paths.withColumn("template", F.lit("")).withColumn("parent", F.lit("")), "url-paths")
    for level in range(1, depth + 1):
        tree = tree.withColumn("segment", F.try_element_at("segments", F.lit(level)))
        seen = tree.filter("segment is not null").groupBy("host", "template", "segment").agg(F.sum("pages").alias("seen"))
        below = seen.groupBy("host", "template").agg(F.sum("seen").alias("below"))
        common = (F.col("seen") >= 2) & (F.col("seen") >= min_share * F.col("below"))
        fixed = (seen.join(below, ["host", "template"]).filter((F.col("seen") >= enough) | common)
                 .select("host", "template", "segment", F.lit(True).alias("fixed")))
        name = F.when(F.col("fixed"), F.col("segment")).otherwise(WILDCARD)
        deeper = F.col("segment").isNotNull()
        tree = saved(tree.join(fixed, ["host", "template", "segment"], "left").withColumns({
            "parent": F.when(deeper, F.col("template")).otherwise(F.col("parent")),
            "template": F.when(deeper, F.concat("template", F.lit("/"), name)).otherwise(F.col("template"))})
            .drop("fixed", "segment"), "url-templates")
    return tree


def rejected(templates: DataFrame, depth: int, smoothing: float, similar: float) -> DataFrame:
    """The (host, template) pairs whose smoothed share of blocked pages is above one half.

    Siblings whose share lies within ``similar`` standard errors of that of all
    siblings together are merged before they are judged.  ``smoothing`` counts as so
    many allowed pages, so a template without labels is never rejected.  Nor is one with
    a wildcard whose labelled pages all have the same segment there: they say nothing
    about the others.
    """
    ends = [f(f"{f.__name__}_{k}").alias(f"{f.__name__}_{k}") for k in range(1, depth + 1) for f in (F.min, F.max)]
    nodes = templates.groupBy("host", "parent", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"), *ends).filter("labelled > 0")
    for k in range(1, depth + 1):
        wild = F.try_element_at(F.split("template", "/"), F.lit(k + 1)).eqNullSafe(WILDCARD)
        nodes = nodes.filter(~wild | (F.col(f"min_{k}") != F.col(f"max_{k}"))).drop(f"min_{k}", f"max_{k}")
    pools = nodes.groupBy("host", "parent").agg((F.sum("blocked") / F.sum("labelled")).alias("usual"))
    off = F.col("blocked") / F.col("labelled") - F.col("usual")
    error = F.sqrt(F.col("usual") * (1 - F.col("usual")) / F.col("labelled"))
    nodes = nodes.join(pools, ["host", "parent"]).withColumn(
        "branch", F.when(F.abs(off) <= similar * error + 1e-9, WILDCARD).otherwise(F.col("template")))
    bad = (nodes.groupBy("host", "parent", "branch").agg((F.sum("blocked") / (F.sum("labelled") + smoothing)).alias("purity"))
           .filter("purity > 0.5").select("host", "parent", "branch"))
    return nodes.join(bad, ["host", "parent", "branch"]).select("host", "template")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], depth: int = 4, min_share: float = 0.05, smoothing: float = 2.0,
               similar: float = 1.5, id_col: str = "page_id", url_col: str = "url", enough: int = 10) -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that decides it (or NULL) and its ``verdict``.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``.  Pages without a rule are blocked
    if their host's template is rejected.  NULL, empty and malformed URLs have an
    empty host and path and are allowed.  Every row is returned, repeated ones too.
    Templates have ``depth`` segments, or as many as the longest rule if that has more.
    """
    depth = max([depth, *(len([x for x in rule.split("/")[1:] if x]) for rule in rules)])
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(rules, F.col("host"), F.col("path")))
    rows = rows.withColumn("names", F.filter(F.split("path", "/"), lambda x: x != ""))
    # A segment with a digit is an id or a date: a wildcard from the start, which keeps the tree small.
    shape = F.transform("names", lambda x: F.when(x.rlike(r"\d"), WILDCARD).otherwise(x))
    rows = rows.withColumn("segments", F.slice(shape, 1, depth))
    blocks = F.lit(False)
    for rule, verdict in rules.items():
        blocks |= F.col("rule").eqNullSafe(rule) & F.lit(verdict == "block")
    # The least and greatest hash of the labelled pages' names differ where there are several names.
    name = lambda k: F.when(F.col("rule").isNotNull(), F.xxhash64(F.try_element_at("names", F.lit(k))))
    ends = [f(name(k)).alias(f"{f.__name__}_{k}") for k in range(1, depth + 1) for f in (F.min, F.max)]
    paths = rows.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("rule").alias("labelled"), F.count_if(blocks).alias("blocked"), *ends)
    templates = path_templates(paths, depth, min_share, enough)
    bad = templates.join(rejected(templates, depth, smoothing, similar), ["host", "template"]).select(
        F.col("host").alias("of"), F.col("segments").alias("like"), F.lit(True).alias("bad"))
    judged = rows.join(bad, (F.col("host") == F.col("of")) & (F.col("segments") == F.col("like")), "left")
    verdict = F.when(F.col("rule").isNotNull(), blocks).otherwise(F.coalesce("bad", F.lit(False)))
    return judged.select(F.col("page").alias(id_col), "host", "path", "rule",
                         F.when(verdict, "block").otherwise("allow").alias("verdict"))
