"""Allow or block pages by their url: given rules first, then learned path templates.

The paths of a host form a tree. Branches whose labels do not differ from those
of their siblings are merged, and among them segments that few pages share, such
as numbers and titles, become wildcards. What remains are templates, judged by the labels of
the pages that the rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockrank.plans.stages import materialize

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty where the url has no scheme."""
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, LETTERS, LETTERS.lower()), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits a url's host or a domain above it and its path's beginning."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def template_step(pages: DataFrame, level: int, least_share: float, z: float) -> DataFrame:
    """Extend every page's template by its segment at one level of the tree.

    A segment whose share of blocked pages lies more than ``z`` standard errors
    from its siblings' share stays. Of the others, those held by less than
    ``least_share`` of the pages below their parent become ``*``, the rest
    ``~``, the merged branch. One blocked and one allowed page are added to both
    sides of the comparison, so a single labelled page never sets a segment apart.
    """
    segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
    at = pages.withColumn("segment", segment)
    branches = at.groupBy("host", "template", "segment").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    parents = branches.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    own, others = F.col("bad") + F.col("good"), F.col("all_bad") + F.col("all_good") - F.col("bad") - F.col("good")
    share, rest = (F.col("bad") + 1) / (own + 2), (F.col("all_bad") - F.col("bad") + 1) / (others + 2)
    error = F.sqrt(share * (1 - share) / (own + 2) + rest * (1 - rest) / (others + 2))
    kind = (
        F.when(F.col("segment") == "", "")
        .when((own > 0) & (others > 0) & (F.abs(share - rest) > z * error), F.col("segment"))
        .when(F.col("n") < least_share * F.col("all_n"), "*")
        .otherwise("~")
    )
    named = branches.join(parents, ["host", "template"]).select("host", "template", "segment", kind.alias("kind"))
    step = F.when(F.col("kind") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), "kind"))
    return at.join(named, ["host", "template", "segment"]).withColumn("template", step).drop("segment", "kind")


def url_verdicts(
    pages: DataFrame, rules: dict[str, str], depth: int = 6, least_share: float = 0.05, z: float = 2.5, weight: float = 4.0
) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every page.

    ``rules`` maps ``host/path`` to a verdict and decides first. Any other page
    is blocked when more than half of its template's labelled pages are, each
    share being smoothed by ``weight`` pages of its host's share, and that by
    the share of all. Segments beyond ``depth`` count as one. Without any
    labelled page everything else is allowed. Null urls, and urls without a
    scheme, have an empty host and path and form one template. Repeated pages
    count each time; input columns with added names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == x, F.lit(v)) for x, v in rules.items()], F.lit(None).cast("string"))
    judged = judged.withColumn("_by_rule", by_rule)

    # One row for each path of a host, however many pages have it.
    paths = judged.groupBy("host", "path").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("_by_rule") == "block", 1)).alias("bad"),
        F.count(F.when(F.col("_by_rule") == "allow", 1)).alias("good"),
    )
    segments = F.filter(F.split("path", "/", depth + 1), lambda x: x != "")
    paths = materialize(paths.withColumn("segments", segments).withColumn("template", F.lit("")), "paths")
    tree = paths
    for level in range(depth):
        tree = materialize(template_step(tree, level, least_share, z), "templates")

    sums = [F.sum("bad").alias("bad"), F.sum("good").alias("good")]
    templates = tree.groupBy("host", "template").agg(*sums)
    hosts = templates.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("good").alias("host_good"))
    bad, good = templates.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    overall = bad / (bad + good) if bad + good else 0.0
    host_share = (F.col("host_bad") + weight * overall) / (F.col("host_bad") + F.col("host_good") + weight)
    purity = (F.col("bad") + weight * host_share) / (F.col("bad") + F.col("good") + weight)
    blocked = templates.join(hosts, "host").select("host", "template", purity.alias("_purity"))
    verdicts = tree.select("host", "path", "template").join(blocked, ["host", "template"])
    learned = F.when(F.col("_purity") > 0.5, "block").otherwise("allow")
    return (
        judged.join(verdicts.select("host", "path", "_purity"), ["host", "path"])
        .withColumn("verdict", F.coalesce("_by_rule", learned))
        .drop("_by_rule", "_purity")
    )
