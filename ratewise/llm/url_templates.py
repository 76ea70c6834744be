"""Judges urls by explicit rules, and all others by templates of their host's paths.

A path is a list of segments.  Per host, segments that vary become wildcards: numbers,
long ids, and segments without labelled pages below a node whose segments seldom repeat.
That gives a tree of templates.  Sibling branches whose labelled pages are blocked at similar rates are merged,
so that small branches are judged by more pages.  A template is rejected when the share
of blocked pages among its labelled ones, smoothed towards one half, is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm import tables

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
# Stands for all unlabelled segments of a node whose segments vary.
ANY_SEGMENT = "**"
# Levels of the tree; the last one takes all that is left of a path as one segment.
DEPTH = 3
# Segments vary where each is found on fewer pages than this on average.
MIN_REPEATS = 2
# Branches are merged when their rate lies within so many standard errors of their parent's.
ALIKE = 2.0
# Labelled pages that the even prior counts for, and the smoothed share that rejects.
PRIOR_PAGES = 5.0
PRIOR_SHARE = 0.5
REJECT_SHARE = 0.8

_LEVELS = [f"_s{i}" for i in range(1, DEPTH + 1)]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


# Sections of the crawl with a settled verdict.
RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct (name, verdict), or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        this = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, this).otherwise(found)
    return found


def _segments(path: Column) -> list[Column]:
    """The segments of a path by level, with numbers and long ids as wildcards; empty where it is shorter."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    plain = F.transform(parts, lambda s: F.regexp_replace(F.regexp_replace(s, r"^[0-9a-fA-F-]{16,}", WILDCARD), r"\d+", WILDCARD))
    single = [F.coalesce(F.get(plain, F.lit(i)), F.lit("")) for i in range(DEPTH - 1)]
    rest = F.coalesce(F.array_join(F.slice(plain, DEPTH, F.greatest(F.size(plain), F.lit(1))), "/"), F.lit(""))
    return [segment.alias(name) for segment, name in zip([*single, rest], _LEVELS)]


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict of each template of ``pages`` (host, path, blocked, which is null when unlabelled).

    Returns host, the segments as found, the template, its purity (smoothed share of
    blocked pages) and whether it is rejected.  Pages are summed per template before
    anything else, so all later steps work on templates, of which a busy host has few.
    """
    found = pages.select("host", *_segments(F.col("path")), F.col("blocked").cast("int").alias("_b"))
    counted = tables.stored(
        found.groupBy("host", *_LEVELS).agg(F.count(F.lit(1)).alias("_pages"), F.count("_b").alias("_n"), F.coalesce(F.sum("_b"), F.lit(0)).alias("_bad")),
        "url-templates",
    )
    tree = counted.select("*", *(F.col(c).alias(f"{c}t") for c in _LEVELS))
    above = ["host"]
    for level in _LEVELS:
        segment = f"{level}t"
        segments = tree.groupBy(*above, segment).agg(F.sum("_pages").alias("_found"), F.sum("_n").alias("_labelled"))
        nodes = segments.groupBy(*above).agg(F.count(F.lit(1)).alias("_wide"), F.sum("_found").alias("_all"))
        varies = (F.col("_wide") > 1) & (F.col("_all") < MIN_REPEATS * F.col("_wide"))
        # A labelled page speaks for its own segment only.
        merged = varies & (F.col("_labelled") == 0) & ~F.col(segment).isin("", WILDCARD)
        tree = tree.join(segments.drop("_found"), [*above, segment]).join(nodes, above).withColumn(
            segment, F.when(merged, ANY_SEGMENT).otherwise(F.col(segment))
        ).drop("_labelled", "_wide", "_all")
        above = [*above, segment]
    template = F.concat_ws("/", *(F.when(F.col(f"{c}t") != "", F.col(f"{c}t")) for c in _LEVELS))
    tree = tables.stored(tree.withColumn("template", template), "url-template-tree")
    branches = tree.groupBy("host", f"{_LEVELS[0]}t", "template").agg(F.sum("_n").alias("n"), F.sum("_bad").alias("bad"))
    siblings = Window.partitionBy("host", f"{_LEVELS[0]}t")
    rate = F.sum("bad").over(siblings) / F.greatest(F.sum("n").over(siblings), F.lit(1))
    error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(0.01)) / F.greatest("n", F.lit(1)))
    alike = (F.col("n") > 0) & (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - rate) <= ALIKE * error)
    merged = branches.withColumn("_group", F.when(alike, F.lit("")).otherwise(F.col("template")))
    group = Window.partitionBy("host", f"{_LEVELS[0]}t", "_group")
    purity = (F.sum("bad").over(group) + PRIOR_PAGES * PRIOR_SHARE) / (F.sum("n").over(group) + PRIOR_PAGES)
    judged = merged.withColumn("purity", purity).select("host", "template", "purity")
    return tree.select("host", *_LEVELS, "template").join(judged, ["host", "template"]).withColumn(
        "rejected", F.col("purity") >= REJECT_SHARE
    )


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, url_column: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (name or null), template, purity and verdict.

    Pages that a rule decides are the labelled ones that templates learn from.  A page
    without a rule is blocked when its template is rejected, and allowed otherwise; so
    is a page without a host.  Columns of the names above are replaced.
    """
    added = ("host", "path", "rule", "template", "purity", "verdict")
    host, path = host_and_path(F.col(url_column))
    named = pages.select(
        *(F.col(c) for c in pages.columns if c not in added or c == url_column), host.alias("host"), path.alias("path")
    )
    ruled = named.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = template_verdicts(ruled.select("host", "path", (F.col("_rule.verdict") == BLOCK).alias("blocked")))
    joined = ruled.select("*", *_segments(F.col("path"))).join(tables.stored(verdicts, "url-verdicts"), ["host", *_LEVELS])
    by_template = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    return joined.withColumns(
        {"rule": F.col("_rule.name"), "verdict": F.coalesce(F.col("_rule.verdict"), by_template)}
    ).drop("_rule", "rejected", *_LEVELS)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page: page_id, host, path, rule, verdict, template, purity."""
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
