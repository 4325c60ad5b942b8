"""Judge page addresses by host and path rules, and all others by gradient-boosted trees.

The trees learn from the addresses that a rule decides. They see how an address
is written: length, depth, share of digits, entropy of its characters, number of
parameters, and how often addresses with the same host ending were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import cut_lineage, ensure_checkpoint_dir

# Rule (host and beginning of the path) and its verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
SAMPLE = 20_000  # labelled addresses used for training at most
SEED = 5
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "labels", "suffix_blocked", "suffix_seen"]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(known, _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's host or a parent of it and whose path begins the address's path."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        of_host, _, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(f"/{of_path}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _lexical(pages: DataFrame) -> DataFrame:
    """The features that an address gives by itself, and its suffix: the last part of the host."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    characters = F.filter(F.split(url, ""), lambda c: c != "")
    share = F.transform(F.array_distinct(characters), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(share, F.lit(0.0), lambda s, n: s - n / length * F.log2(n / length))
    return pages.withColumns({
        "length": length.cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "hyphens": F.regexp_count(url, F.lit("-")).cast("double"), "labels": F.size(F.split("host", "[.]")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_addresses(pages: DataFrame, rules: dict[str, str] | None = None, sample: int = SAMPLE) -> DataFrame:
    """Allow or block every address.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict``
    and ``score`` (the trees' probability of a block). A NULL url has an empty host
    and path and is judged by the trees like any other. Where the rules decide no address, or all
    the same way, there is nothing to learn: the rest is allowed, with score 0.
    """
    rules = RULES if rules is None else rules
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocks = [r for r, verdict in rules.items() if verdict == "block"]
    judged = _lexical(ruled).withColumn("label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocks).cast("double")))
    result = ["page_id", "host", "path", "rule"]

    labelled = judged.where("label IS NOT NULL")
    train = labelled.orderBy(F.xxhash64(F.lit(SEED), "url"), "url").limit(sample).transform(cut_lineage)
    if train.select("label").distinct().count() < 2:
        verdict = F.when(F.col("label") == 1, "block").otherwise("allow")
        return judged.select(*result, verdict.alias("verdict"), F.lit(0.0).alias("score"))
    suffixes = train.groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"), F.log1p(F.count(F.lit(1))).alias("suffix_seen")
    ).transform(cut_lineage)

    # Both verdicts weigh the same, whatever their share among the ruled addresses.
    shares = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, sum(shares.values()) / shares[1.0]).otherwise(sum(shares.values()) / shares[0.0])

    def assembled(rows: DataFrame) -> DataFrame:
        known = rows.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=SEED, weightCol="weight").fit(
        assembled(train).select("features", "label", weight.alias("weight"))
    )
    scored = trees.transform(assembled(judged)).withColumn("score", vector_to_array("probability")[1])
    verdict = F.when(F.coalesce("label", "prediction") == 1, "block").otherwise("allow")
    return scored.select(*result, verdict.alias("verdict"), "score")
