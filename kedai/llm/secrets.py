"""Secrets in texts, told apart from published examples by who holds them.

Three kinds are always reported: assignments of a value to a name such as
``password``, access keys that start with AKIA, and long runs of hexadecimal
digits. Other long random-looking strings are only candidates. For all of them,
how many distinct owners and repositories hold the same value across the whole
corpus tells copied examples from values that look live. A candidate is reported,
as kind ``owned``, only if it looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.common import durable, read_table, sha256_hex, text_of

# Name, pattern, group that holds the secret value, fewest characters of that value.
KINDS = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
CANDIDATE = ("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
MATCHES = "array<struct<kind:int,place:int,gap:int,chars:int,fits:boolean,value:string>>"
SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"
JUDGED = "array<struct<start:int,end:int,kind:int,value:string,copied:boolean>>"


def find_matches(text: str, number: int, pattern: str, group: int, shortest: int) -> Column:
    """All leftmost non-overlapping matches, each with its length and that of the text between it and the one before.

    ``fits`` tells whether the value is long enough and, for a candidate, looks
    random. Values are kept as hashes, so that no secret is written anywhere.
    Texts without a match skip the work.
    """
    matched = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"),
                       F.split(text, pattern).alias("gaps"))

    def measured(found: Column) -> Column:
        def measure(match: Column, place: Column) -> Column:
            value = found["values"][place]
            fits = F.length(value) >= shortest
            if number == len(KINDS):
                fits &= value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
            return F.struct(F.lit(number).alias("kind"), place.alias("place"), F.length(found["gaps"][place]).alias("gap"),
                            F.length(match).alias("chars"), fits.alias("fits"), sha256_hex(value).alias("value"))
        return F.transform(found["all"], measure)

    # As the variable of a function, the matches are found once and not again for every one of them.
    matches = F.transform(F.array(matched), measured)[0]
    return F.when(F.col(text).rlike(pattern), matches).otherwise(F.array().cast(MATCHES))


def _spans(scanned: DataFrame) -> DataFrame:
    """One row per span, without the candidates that overlap a fixed kind.

    Positions are running sums over a text's matches, and overlaps follow from the
    furthest end of the fixed spans that start before a candidate ends, so the work
    grows with the number of matches alone.
    """
    along = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    fixed = F.col("kind") < len(KINDS)
    until = Window.partitionBy("row").orderBy("reaches", "fixed").rowsBetween(Window.unboundedPreceding, 0)
    return scanned.select("row", "owner", "repository", F.inline("matches")).repartition("row") \
        .withColumn("end", F.sum(F.col("gap") + F.col("chars")).over(along).cast("int")) \
        .withColumn("start", F.col("end") - F.col("chars")).filter("fits") \
        .withColumn("fixed", fixed).withColumn("reaches", F.when(fixed, F.col("start")).otherwise(F.col("end"))) \
        .withColumn("taken_to", F.coalesce(F.max(F.when(fixed, F.col("end"))).over(until), F.lit(0))) \
        .filter(F.col("fixed") | (F.col("taken_to") <= F.col("start"))) \
        .select("row", "owner", "repository", "start", "end", "kind", "value")


def scan_secrets(documents: DataFrame, owner_column: str = "source", repository_column: str = "doc_id",
                 id_column: str = "doc_id", text_column: str = "text", example_owners: int = 3,
                 example_repositories: int = 100) -> DataFrame:
    """Secret spans per document: ``doc_id``, ``base``, ``spans`` and ``judged`` (arrays of start, end, kind, value).

    ``value`` is the SHA-256 of the secret, which itself is not kept.

    ``judged`` holds the three fixed kinds and the candidates that don't overlap
    them, each with ``copied``: whether at least ``example_owners`` distinct
    owners hold its value, in whatever kind of span. Fewer owners, but more than
    one, are enough if they hold it in ``example_repositories`` distinct
    repositories; what a single owner holds is never a copied example. ``base`` holds the fixed kinds, copied or not;
    ``spans`` adds the candidates that aren't copied. Positions are code points,
    ends are exclusive, and spans are ordered by start. One row per input row,
    repeated rows included; null texts are empty, null owners count as one owner.
    """
    rules = enumerate(rule for _, *rule in (*KINDS, CANDIDATE))
    scanned = durable(
        documents.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
            F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
            text_of(text_column).alias("text"))
        .withColumn("matches", F.concat(*[find_matches("text", number, *rule) for number, rule in rules])).drop("text"))
    held = durable(_spans(scanned))
    holders = held.select("value", "owner", "repository").distinct() \
        .groupBy("value", "owner").agg(F.count("*").alias("repositories")) \
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    widely_copied = (F.col("owners") >= example_owners) \
        | (F.col("owners") > 1) & (F.col("repositories") >= example_repositories)
    judged = held.join(durable(holders.select("value", widely_copied.alias("copied"))), "value") \
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "value", "copied"))).alias("judged"))
    reported = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])).cast(SPAN)
    return scanned.select("row", "doc_id").join(judged, "row", "left") \
        .withColumn("judged", F.coalesce("judged", F.array().cast(JUDGED))) \
        .select("doc_id", reported(F.filter("judged", lambda s: s["kind"] < len(KINDS))).alias("base"),
                reported(F.filter("judged", lambda s: (s["kind"] < len(KINDS)) | ~s["copied"])).alias("spans"), "judged")


def _listed(spans: str, judged: bool = False) -> Column:
    names = F.array(*[F.lit(kind[0]) for kind in (*KINDS, CANDIDATE)])
    verdict = lambda s: [F.when(s["copied"], "copied").otherwise("live").alias("verdict")] if judged else []
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"], *verdict(s))))
    return F.array_join(F.transform(in_order, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"),
        *([s["verdict"]] if judged else []))), ",")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts per fixed kind, a digest of the fixed spans, and all spans as ``kind:start:end`` text.

    ``verdicts`` lists every judged span as ``kind:start:end:copied`` or ``kind:start:end:live``.
    """
    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{kind[0]}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, sha256_hex(_listed("base")).alias("base_sha256"),
                        _listed("spans").alias("spans"), _listed("judged", judged=True).alias("verdicts"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole documents table."""
    return secret_digests(scan_secrets(read_table(spark, folder, "documents")))
