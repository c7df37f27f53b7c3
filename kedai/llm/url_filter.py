"""Judging URLs by host rules, and by learned path templates where no rule fits.

URLs that a rule decides are the labelled examples. Every host gets a tree of
path templates. Segments lose their digits (``/en/825`` becomes ``/en/#``), and
where a host has many different segments in one place, those that are rare there
become a wildcard: ``/user/anna/posts`` and ``/user/bob/posts`` share ``/user/*/posts``.

A URL walks down its host's tree. A branch whose share of blocked examples doesn't
differ from its parent's is merged with it; any other one replaces what the parent
says, smoothed towards it. Where the examples end, the last branch with examples
decides by its own branches, each of which counts once. A host without examples
falls back to the same template on other hosts.

All levels of all trees are counted at once, so deep paths need no more jobs than short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.common import durable, lower_ascii, read_table, text_of


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path: ``example.org/es/``."""

    pattern: str
    verdict: str


RULES = (
    Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"), Rule("com/de/", "block"),
)
SIMILAR_ERRORS = 2.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))) \
        .otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return lower_ascii(host), path


def match_rules(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of pattern and verdict, else null."""
    fitting = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        host, _, path = rule.pattern.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        fitting = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(fitting)
    return fitting


def _steps(shapes: DataFrame, many: int) -> DataFrame:
    """One row per distinct path and level, with its ``step`` and the ``node`` of the tree that it reaches.

    A place is a level of a host's paths below one segment. Among more than
    ``many`` segments in a place, those with less than one in ``many`` of its URLs
    become ``*``. A node is the hash of all steps down to it, the same on every host.
    """
    levels = shapes.select("path_id", "host", "urls", "blocked", "labelled", "shape",
                           F.posexplode(F.concat(F.array(F.lit("")), "shape")).alias("level", "segment")) \
        .withColumn("above", F.coalesce(F.get("shape", F.col("level") - 2), F.lit(""))).drop("shape")
    place = ["host", "level", "above"]
    segments = levels.groupBy(*place, "segment").agg(F.sum("urls").alias("here"))
    rare = segments.join(segments.groupBy(*place).agg(F.count("*").alias("kinds"), F.sum("here").alias("all")), place) \
        .filter((F.col("kinds") > many) & (F.col("here") * many < F.col("all"))) \
        .select(*place, "segment", F.lit("*").alias("wildcard"))
    down = Window.partitionBy("path_id").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    return levels.join(rare, [*place, "segment"], "left") \
        .withColumn("step", F.coalesce("wildcard", "segment")) \
        .withColumn("own", F.xxhash64("level", "step")) \
        .withColumn("node", F.expr("bit_xor(own)").over(down)) \
        .select("path_id", "host", "level", "step", "node", F.col("node").bitwiseXOR(F.col("own")).alias("parent"),
                "blocked", "labelled")


def _walk(start: Column) -> Column:
    """Purity and template at the end of ``nodes``, the nodes of one path from the root down."""
    def smoothed(blocked: Column, labelled: Column, towards: Column) -> Column:
        return (blocked + towards * F.col("weight")) / (labelled + F.col("weight"))

    def down(state: Column, node: Column) -> Column:
        share = node["blocked"] / node["labelled"]
        error = F.sqrt(state["share"] * (1 - state["share"]) / node["labelled"])
        merged = F.abs(share - state["share"]) <= SIMILAR_ERRORS * error
        known = node["labelled"] > 0
        purity = F.when(~known, state["unseen"]).when(merged, state["purity"]) \
            .otherwise(smoothed(node["blocked"], node["labelled"], state["purity"]))
        return F.struct(
            purity.alias("purity"),
            F.when(known, smoothed(node["blocked_branches"], node["branches"], start)).otherwise(state["unseen"]).alias("unseen"),
            F.when(known & ~F.coalesce(merged, F.lit(False)), share).otherwise(state["share"]).alias("share"))

    nothing = F.struct(start.alias("purity"), start.alias("unseen"), F.lit(None).cast("double").alias("share"))
    return F.aggregate("nodes", nothing, down, lambda state: state["purity"])


def learn_templates(shapes: DataFrame, weight: float = 5.0, many: int = 20) -> DataFrame:
    """The template of every distinct path of a host, and how likely it is to be blocked.

    ``shapes`` has ``path_id``, ``host``, ``shape`` (array of segments), and the
    numbers of its ``urls``, of those ``labelled`` and of those ``blocked``.
    Returns ``path_id``, ``template`` and ``purity``.
    """
    steps = durable(_steps(shapes, many))
    totals = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")]
    nodes = durable(steps.groupBy("host", "level", "node", "parent").agg(*totals))
    branches = nodes.filter("labelled > 0").groupBy("host", F.col("parent").alias("node")) \
        .agg(F.count("*").alias("branches"), F.sum(F.col("blocked") / F.col("labelled")).alias("blocked_branches"))
    everywhere = nodes.groupBy("node").agg(F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled"))
    others = F.col("all_labelled") - F.col("labelled")
    # A node that ends all its examples' paths has no branches: it counts as one itself.
    known = nodes.join(branches, ["host", "node"], "left").join(everywhere, "node").select(
        "host", "node", F.struct(
            "blocked", "labelled", F.coalesce("branches", F.lit(1)).alias("branches"),
            F.coalesce("blocked_branches", F.col("blocked") / F.greatest("labelled", F.lit(1))).alias("blocked_branches"),
            F.when(others > 0, (F.col("all_blocked") - F.col("blocked")) / others).alias("elsewhere")).alias("counts"))
    return steps.join(known, ["host", "node"]).groupBy("path_id") \
        .agg(F.array_sort(F.collect_list(F.struct("level", "step", "counts.*"))).alias("nodes")) \
        .withColumn("weight", F.lit(weight)) \
        .withColumn("start", F.coalesce(F.element_at("nodes", -1)["elsewhere"], F.lit(0.0))) \
        .select("path_id", F.array_join("nodes.step", "/").alias("template"), _walk(F.col("start")).alias("purity"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "page_id", url_column: str = "url",
               weight: float = 5.0, block_above: float = 0.7, many: int = 20) -> DataFrame:
    """A verdict on every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    The longest fitting rule decides. Other URLs are blocked when the smoothed
    share of blocked examples of their path template exceeds ``block_above``;
    ``weight`` is how many examples the smoothing counts for, and ``many`` from how
    many different segments in one place rare ones become a wildcard. A null URL has
    an empty host and path and is allowed unless such URLs were labelled otherwise.
    One row per input row, repeated ones included; other columns are ignored.
    """
    host, path = split_url(text_of(url_column))
    judged = durable(
        pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
        .withColumn("by_rule", match_rules(rules))
        .withColumn("shape", F.split(F.regexp_replace(F.ltrim("path", F.lit("/")), "[0-9]+", "#"), "/+")))
    shapes = durable(judged.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("by_rule").alias("labelled"),
        F.count_if(F.col("by_rule.verdict") == "block").alias("blocked"))
        .withColumn("path_id", F.monotonically_increasing_id()))
    verdicts = shapes.select("path_id", "host", "shape").join(learn_templates(shapes, weight, many), "path_id")
    learned = F.when(F.col("purity") > block_above, "block").otherwise("allow")
    return judged.join(verdicts, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("by_rule.pattern").alias("rule"),
        F.coalesce("by_rule.verdict", learned).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the whole pages table."""
    return judge_urls(read_table(spark, folder, "pages"))
