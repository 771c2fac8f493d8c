"""URL filter: host rules first, then gradient-boosted trees on lexical features of the URL.

The trees learn from labelled URLs. All features are DataFrame expressions: lengths, path
depth, digit share, character entropy, parameter counts, and how often labelled URLs with the
same host suffix were blocked.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import hash_fraction, staged

LEXICAL = ["url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio", "host_digits", "hyphens",
           "entropy", "parameters", "has_fragment", "has_extension", "is_https", "suffix_blocked", "suffix_known"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): host after the first ``://`` with A-Z lower-cased, path up to ``?`` or ``#``; else both empty."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then a path prefix from the first ``/``) that fits, null if none does.

    A rule fits its host and all subdomains. Equally long rules are tried in code point order.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy in bits of the characters of ``text``; 0 for empty text."""
    size = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(text, char))) / size
        return total - share * F.log2(share)

    return F.when(size > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)).otherwise(0.0)


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the lexical columns of ``url``, ``host`` and ``path`` as doubles, and the host's ``suffix``."""
    url, host, path = F.coalesce(F.col("url"), F.lit("")), F.col("host"), F.col("path")
    columns = {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_labels": F.size(F.split(host, r"\.")), "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "host_digits": F.regexp_count(host, F.lit("[0-9]")), "hyphens": F.regexp_count(url, F.lit("[-_]")),
        "entropy": entropy(url), "parameters": F.regexp_count(url, F.lit("[?&][^?&=#]*=")),
        "has_fragment": F.contains(url, F.lit("#")), "has_extension": F.rlike(path, F.lit(r"\.[a-zA-Z0-9]+$")),
        "is_https": F.startswith(F.lower(url), F.lit("https:"))}
    return pages.withColumns({k: v.cast("double") for k, v in columns.items()} | {"suffix": F.substring_index(host, ".", -1)})


def block_probability(urls: DataFrame, labelled: DataFrame, sample_rows: int = 50_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """Add ``block_probability`` to every row of ``urls`` (with ``url``, ``host``, ``path``).

    ``labelled`` has the same columns and ``blocked`` (0 or 1). The trees are fitted on a
    reproducible sample of about ``sample_rows`` labelled URLs; every URL is scored. If only one
    label occurs it is returned for all, and 0 if there are no labels.
    """
    labelled = staged(labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("blocked")), "labelled_urls")
    rows, low, high = labelled.agg(F.count("*"), F.min("blocked"), F.max("blocked")).first()
    if low == high:
        return urls.withColumn("block_probability", F.lit(float(low or 0)))
    sample = labelled.where(hash_fraction(F.col("url")) < sample_rows / rows)
    # One row per suffix seen in the bounded sample, so its size is bounded too.
    suffixes = staged(lexical_features(sample).groupBy("suffix").agg(
        ((F.sum("blocked") + 0.5) / (F.count("*") + 1)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_known")), "suffixes")

    def vectors(df: DataFrame) -> DataFrame:
        known = lexical_features(df).join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_known": 0.0})
        return VectorAssembler(inputCols=LEXICAL, outputCol="features").transform(known)

    training = staged(vectors(sample).select("features", "blocked"), "url_features")
    model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=7).fit(training)
    return (model.transform(vectors(urls)).withColumn("block_probability", vector_to_array("probability")[1])
            .select(*urls.columns, "block_probability"))


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every URL: the longest fitting rule decides, else trees trained on the URLs that rules label.

    Returns the ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``) and ``block_probability``. Null URLs and URLs without ``://`` have an
    empty host and path and are judged by the trees; repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    scored = block_probability(ruled, ruled.where("rule is not null").withColumn("blocked", blocking.cast("int")))
    blocked = F.when(F.col("rule").isNotNull(), blocking).otherwise(F.col("block_probability") >= 0.5)
    return scored.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "block_probability")
