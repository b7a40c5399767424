"""URL filter: host and path rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The lower-case host; empty for null and for urls without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty for null and for urls without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest (rule, verdict) that fits as a struct, else null.

    A rule is a host and a path prefix written together, like ``org/`` or ``example.org/es/``; it
    fits the host and its subdomains.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, _, prefix = rule.partition("/")
        under = (host == name) | host.endswith(f".{name}")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(under & path.startswith(f"/{prefix}"), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _entropy(text: Column) -> Column:
    """Bits per character of a text's own character distribution."""
    size = F.length(text)
    signs = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    shares = F.transform(signs, lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, F.aggregate(shares, F.lit(0.0), lambda bits, p: bits - p * F.log2(p))).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a url is written."""
    size = F.greatest(F.length(url), F.lit(1))
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.size(F.split(host, r"\.")),
        "path_depth": F.regexp_count(path, F.lit("/+[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "sign_ratio": F.regexp_count(url, F.lit("[^A-Za-z0-9]")) / size,
        "host_signs": F.regexp_count(host, F.lit("[-_0-9]")),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")),
        "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "has_file_suffix": F.regexp_like(path, F.lit(r"\.[A-Za-z0-9]{1,5}$")).cast("int"),
    }


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], rows: int = 20_000) -> DataFrame:
    """``urls`` (any columns with url) judged: row (all its columns), host, path, rule, verdict.

    ``rules`` are (rule, "allow" or "block") pairs and decide where one fits. The urls they decide
    are the labelled examples from which the trees are fitted, on about ``rows`` of them at most;
    the trees decide the other urls. Statistics of host suffixes (the last label: its number of
    urls and its share of blocked ones among the labelled) cover all urls. Null and malformed urls
    have an empty host and path and are judged like any other. If the rules decide no url, or all
    of them alike, the trees have nothing to learn and the other urls get that verdict, or "allow".
    """
    url = F.coalesce(F.col("row.url"), F.lit(""))
    rows_ = urls.select(F.struct("*").alias("row"))
    found = rows_.select("row", host_of(url).alias("host"), path_of(url).alias("path"))
    found = found.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    found = found.withColumn("suffix", F.element_at(F.split("host", r"\."), -1))
    blocked = (F.col("fit.verdict") == "block").cast("double")
    suffixes = found.groupBy("suffix").agg(
        F.log2(F.count("*") + F.lit(1.0)).alias("suffix_urls"),
        ((F.sum(F.coalesce(blocked, F.lit(0.0))) + 1) / (F.count("fit") + 2)).alias("suffix_blocked"),
        F.count("fit").alias("labelled"),
        F.sum(blocked).alias("blocked"),
    )
    suffixes = cut_lineage(suffixes, "suffixes")  # stored, so that Spark knows its size when it joins
    n, bad = suffixes.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if bad in (0, n):
        judged = found.withColumn("guess", F.lit("block" if n and bad else "allow"))
    else:
        numbers = lexical_features(url, F.col("host"), F.col("path"))
        found = found.join(suffixes.drop("labelled", "blocked"), "suffix").withColumns(numbers)
        vector = VectorAssembler(inputCols=[*numbers, "suffix_urls", "suffix_blocked"], outputCol="features")
        found = vector.transform(found).withColumn("label", blocked)
        chosen = F.pmod(F.xxhash64("row.url"), F.lit(1_000_000)) < int(min(1.0, rows / n) * 1_000_000)
        training = cut_lineage(found.where(F.col("label").isNotNull() & chosen).select("features", "label"), "training")
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(training)
        judged = trees.transform(found).withColumn("guess", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select(
        "row", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "guess").alias("verdict")
    )
