"""Matching URL rules take precedence, and the model generalises to unseen URLs.

All URLs in this file are synthetic.
"""

import math
import random

import pytest

from stationflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)

RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "a.example.com", "/d"),
)
# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.net/no-scheme": ("", "", None, ALLOW),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://planet/": ("planet", "/", None, ALLOW),
    "http://example.net?q=/x": ("example.net", "", None, ALLOW),
    "HTTP://É.Example.NET/en/A?b#c": (
        "É.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
    "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", BLOCK),
    "x://a.example.com/de/y://z": (
        "a.example.com",
        "/de/y://z",
        "example.com/de/",
        BLOCK,
    ),
}


def make_pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def make_labelled_examples(seed: int) -> list[tuple[str, str]]:
    rng, examples = random.Random(seed), []
    for _ in range(60):
        a, b, c = generate_text(rng, 3).split()
        examples += [
            (f"https://{a}.example/{b}/{c}", ALLOW),
            (f"https://{b}.example/news/casino-{a}", ALLOW),
            (f"https://{c}-casino.example/{a}", BLOCK),
            (f"https://{a}.example/cheap-pills/{b}", BLOCK),
        ]
    return examples


@pytest.fixture(scope="module")
def examples(spark):
    rows = [*make_labelled_examples(1) * 2, (None, BLOCK), ("http://a.example/", None)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, verdict string"), "label", "grams"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_url_model(examples)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    results = collect_sorted_by_id(
        classify_urls(make_pages(spark, CASES), RULES, None), "page_id"
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == CASES


def test_model_classifies_unseen_urls_and_distinguishes_host_from_path(spark, model):
    urls, verdicts = zip(*make_labelled_examples(2), strict=True)
    results = collect_sorted_by_id(
        classify_urls(make_pages(spark, urls), [], model), "page_id"
    )
    assert tuple(row.verdict for row in results) == verdicts


def test_model_generalises_to_unseen_hosts(spark, model):
    training_hosts = {url.split("/")[2] for url, _ in make_labelled_examples(1)}
    unseen = {
        url: verdict
        for url, verdict in make_labelled_examples(3)
        if url.split("/")[2] not in training_hosts
    }
    classified_df = classify_urls(make_pages(spark, unseen), [], model).select(
        "url", "verdict"
    )
    assert len(unseen) > 100 and dict(classified_df.collect()) == unseen


def test_block_probability_matches_manual_scoring_of_hashed_ngrams(spark, model):
    hashing_tf, _, regression = model.stages
    weights = regression.coefficients.toArray()
    urls = [
        *(url for url, _ in make_labelled_examples(4)[:4]),
        "x://a",
        "x:///p",
        "x://É.casino/🙂\naaaaaaa?q",
    ]
    for row in classify_urls(make_pages(spark, urls), [], model).collect():
        feature_indices = {
            hashing_tf.indexOf(prefix + part[start : start + length])
            for prefix, part in (("h", f"^{row.host}$"), ("p", f"^{row.path}$"))
            for length in (3, 4, 5)
            for start in range(len(part) - length + 1)
        }
        margin = regression.intercept + weights[
            list(feature_indices)
        ].sum() / math.sqrt(len(feature_indices))
        assert row.block_chance == pytest.approx(1 / (1 + math.exp(-margin)))


def test_rules_override_model_and_edge_case_rows_are_preserved(spark, model):
    spam_url = "https://casino.example/cheap-pills/"
    df = make_pages(spark, [None, spam_url, "https://a.example/" + "ab/" * 100_000])
    df = with_conflicting_columns(
        df, "row", "rule", "host", "grams", "features", "probability", "chance"
    )
    results = collect_sorted_by_id(
        classify_urls(df.union(df), [UrlRule(ALLOW, "casino.example")], model),
        "page_id",
    )
    assert results[::2] == results[1::2] and {row.features for row in results} == {
        "mine"
    }
    assert [row.verdict for row in results[:4]] == [ALLOW] * 4
    assert results[0].block_chance == 0 and results[2].block_chance > 0.9
    assert classify_urls(df.limit(0), RULES, model).collect() == []


def test_fit_returns_none_without_both_classes(examples):
    assert fit_url_model(examples.filter("verdict = 'allow'")) is None
    assert fit_url_model(examples.limit(0)) is None
