"""Allowing or blocking web pages by their address.

A list of rules decides for the hosts it names.  Addresses without a rule are
judged by gradient-boosted trees on lexical features: length, depth, shares
of digits and hyphens, character entropy, number of parameters, how common
the host suffix is, and how often other rules block it.  The trees are trained
on addresses that the rules label.  Everything runs as built-in functions and
Spark ML on the executors.

A rule often names a suffix, so a share of blocked addresses that counted it
would only repeat the rule, and every other address of that suffix would get
its verdict.  So an address is never described by its own rule, and a suffix
counts as often blocked or allowed only where several rules say so.

A null or malformed address has an empty host and path, matches no rule and
is judged by the trees.  Repeated rows are each judged, further columns are
ignored, an empty table gives an empty result.  If the labelled addresses do
not show both verdicts, unmatched ones get the only one seen, or ``allow``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.functions.sizing import SMALL_DIMENSION_ROWS, broadcast_if
from zipledger.llm.labelled_sample import lowest_hashes
from zipledger.sources.storage import cut_lineage

BLOCK, ALLOW = "block", "allow"
TRAINING_ROWS = 20_000
TREES = 12
TREE_DEPTH = 4
# Rules that must have labelled a suffix before their verdicts describe it.
FEWEST_RULES = 2


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
FEATURES = (
    "length",
    "depth",
    "host_parts",
    "digits",
    "hyphens",
    "entropy",
    "parameters",
    "has_fragment",
    "is_secure",
    "suffix_blocked",
    "suffix_rarity",
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"url": url, "host": host, "path": F.regexp_extract(url, parts, 2)})


def with_rule(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Add the longest ``rule`` that fits and its ``rule_verdict``; null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        name = F.when(rule.fits(), F.lit(rule.name)).otherwise(name)
        verdict = F.when(rule.fits(), F.lit(rule.verdict)).otherwise(verdict)
    return pages.withColumns({"rule": name, "rule_verdict": verdict})


def entropy(text: Column) -> Column:
    """Bits per character of the text's own character frequencies."""
    length = F.greatest(F.length(text), F.lit(1))
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    shares = F.transform(characters, lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / length)
    return F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))


def with_lexical_features(pages: DataFrame) -> DataFrame:
    url = F.col("url")
    size = F.greatest(F.length(url), F.lit(1))

    def count(text: Column, characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("double")

    return pages.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "length": F.length(url).cast("double"),
            "depth": count(F.col("path"), "/"),
            "host_parts": count(F.col("host"), "."),
            "digits": count(url, string.digits) / size,
            "hyphens": count(url, "-_") / size,
            "entropy": entropy(url),
            "parameters": count(url, "&") + url.contains("?").cast("double"),
            "has_fragment": url.contains("#").cast("double"),
            "is_secure": url.startswith("https").cast("double"),
        }
    )


def described_pages(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Pages with host, path, matching ``rule`` (empty without one), its ``label`` (1: block) and all features."""
    described = with_lexical_features(with_rule(with_host_and_path(pages), rules)).withColumns(
        {"rule": F.coalesce("rule", F.lit("")), "label": (F.col("rule_verdict") == BLOCK).cast("double")}
    )
    by_rule = described.groupBy("suffix", "rule").agg(F.count("*").alias("pages"), F.sum("label").alias("blocked"))
    counts = cut_lineage(by_rule)
    ruled = F.col("rule") != ""
    suffixes = counts.groupBy("suffix").agg(
        F.sum("pages").alias("all_pages"),
        F.coalesce(F.sum(F.when(ruled, F.col("pages"))), F.lit(0)).alias("ruled_pages"),
        F.coalesce(F.sum("blocked"), F.lit(0)).alias("ruled_blocked"),
        F.count_if(ruled).alias("rules"),
    )
    total = counts.agg(F.sum("pages")).first()[0] or 0
    own = ruled.cast("int")
    others_blocked = (F.col("ruled_blocked") - F.coalesce("blocked", F.lit(0))) / (
        F.col("ruled_pages") - own * F.col("pages")
    )
    statistics = counts.join(suffixes, "suffix").select(
        "suffix",
        "rule",
        F.when(F.col("rules") - own >= FEWEST_RULES, others_blocked).otherwise(0.5).alias("suffix_blocked"),
        F.floor(F.log10(F.lit(total) / F.col("all_pages"))).cast("double").alias("suffix_rarity"),
    )
    return described.join(broadcast_if(statistics, counts.count() <= SMALL_DIMENSION_ROWS), ["suffix", "rule"])


def assembled(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def with_learned_verdict(described: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add the ``learned`` verdict of trees fitted on at most ``training_rows`` of the labelled pages."""
    blocked, known = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if blocked in (0, known):
        return described.withColumn("learned", F.lit(BLOCK if blocked else ALLOW))
    examples = labelled.select("url", "page_id", "label", *FEATURES)
    sample = cut_lineage(lowest_hashes(examples, ["url", "page_id"], training_rows, known))
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=7).fit(assembled(sample))
    return trees.transform(assembled(described)).withColumn(
        "learned", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    )


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    Suffixes are counted on all pages.  The trees are fitted on at most
    ``training_rows`` pages that a rule labels, picked by a hash of the address.
    """
    described = described_pages(pages.select("page_id", "url"), rules)
    judged = with_learned_verdict(described, described.where("rule <> ''"), training_rows)
    rule, verdict = F.nullif("rule", F.lit("")), F.coalesce("rule_verdict", "learned")
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def accuracy_on_unseen_rules(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> dict[str, float]:
    """For each rule, the share of its pages that trees trained on all other rules' pages judge as it does."""
    described = described_pages(pages.select("page_id", "url"), rules)
    shares = {}
    for rule in rules:
        own, others = described.where(F.col("rule") == rule.name), described.where(~F.col("rule").isin("", rule.name))
        agreed = (F.col("learned") == F.col("rule_verdict")).cast("double")
        shares[rule.name] = with_learned_verdict(own, others).agg(F.avg(agreed)).first()[0]
    return shares


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, matching rule and verdict of every web page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
