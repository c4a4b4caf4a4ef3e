"""Classify URLs by rules, falling back to logistic regression on character n-grams."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.reshape import union_all
from stationflow.sources.storage import cached

ALLOW, BLOCK = "allow", "block"

_GRAM_LENGTHS = (3, 4, 5)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``, both empty if ``url`` is null or has no ``://``.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path follows the host and ends at ``?`` or ``#``.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    normalized_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": normalized_host, "path": path})


def fit_url_model(
    examples: DataFrame,
    examples_per_class: int = 2000,
    n_features: int = 1 << 16,
    l2: float = 1e-4,
) -> PipelineModel | None:
    """Fit a model predicting ``verdict`` from ``url``. Return None unless allow and block both occur.

    Up to ``examples_per_class`` distinct URLs per class are sampled by hash, and the classes are
    weighted equally. Rows with a null URL, or a null or unknown verdict, are ignored.
    """
    deduplicated = (
        examples.filter("url IS NOT NULL").select("url", "verdict").distinct()
    )
    stratified_sample = union_all(
        deduplicated.filter(F.col("verdict") == verdict)
        .orderBy(F.xxhash64("url"))
        .limit(examples_per_class)
        for verdict in (ALLOW, BLOCK)
    )
    with cached(stratified_sample) as sample:
        counts = dict(sample.groupBy("verdict").count().collect())
        if len(counts) < 2:
            return None
        is_blocked = F.col("verdict") == BLOCK
        train_df = split_urls(sample).select(
            _url_ngrams(F.col("host"), F.col("path")),
            is_blocked.cast("double").alias("label"),
            (1 / F.when(is_blocked, counts[BLOCK]).otherwise(counts[ALLOW])).alias(
                "weight"
            ),
        )
        stages = [
            HashingTF(
                inputCol="grams",
                outputCol="hashed",
                numFeatures=n_features,
                binary=True,
            ),
            Normalizer(inputCol="hashed", outputCol="features"),
            LogisticRegression(
                weightCol="weight", regParam=l2, standardization=False, tol=1e-4
            ),
        ]
        return Pipeline(stages=stages).fit(train_df)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: PipelineModel | None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the predicted probability ``block_chance``.

    ``rule`` is the host and path of the longest matching rule (the first on ties), which determines
    the verdict. If no rule matches, it is null and the URL is blocked when ``block_chance`` exceeds
    ``threshold``. The probability is 0 if there is no model or the URL has neither host nor path.
    Rows are classified independently without a shuffle, so duplicates are preserved and get the
    same result. URLs are never truncated.
    """
    host, path = F.col("row.host"), F.col("row.path")
    df = split_urls(pages).select(F.struct("*").alias("row"))
    probability = F.lit(0.0)
    if model is not None:
        df = model.transform(df.select("row", _url_ngrams(host, path)))
        predicted = vector_to_array(F.col("probability"))[1]
        probability = F.when(F.concat(host, path) != "", predicted).otherwise(
            probability
        )

    rule = _longest_rule(host, path, rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("chance") > threshold, BLOCK), F.lit(ALLOW)
    )
    classified = (
        F.col("row").withField("rule", rule["name"]).withField("verdict", verdict)
    )
    classified = classified.withField("block_chance", F.col("chance"))
    return (
        df.withColumn("chance", probability)
        .select(classified.alias("row"))
        .select("row.*")
    )


def _url_ngrams(host: Column, path: Column) -> Column:
    """Extract character n-grams with boundary markers, prefixed to distinguish host from path."""

    def extract_ngrams(prefix: str, part: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(prefix), ngram))

    parts = (("h", host), ("p", path))
    return F.concat(
        *(extract_ngrams(*part, n) for part in parts for n in _GRAM_LENGTHS)
    ).alias("grams")


def _longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'")

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path).alias("name")
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name, verdict.alias("verdict"))
        return F.when(host_matches & path.startswith(rule.path), rule_struct)

    matches = map(
        match_rule, sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
