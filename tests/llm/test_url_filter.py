"""Tests for URL rules, lexical features and gradient-boosted trees. All URLs are synthetic."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr, struct

from flowsieve.llm import url_filter
from flowsieve.llm.queries import URL_RULES
from flowsieve.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from flowsieve.session import create_small_dataframe
from tests.builders import values
from tests.llm.corpora import with_conflicting_columns

LABELLED_URL_SCHEMA = {"url": "string", "label": "int"}


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, list(enumerate(urls)), {"page_id": "bigint", "url": "string"}
        )
    )


def generate_labelled_urls(count, seed):
    """Generate URLs with alternating labels; positives have a random numeric host or many query parameters."""
    rng, rows = Random(seed), []
    for i in range(count):
        host = (
            f"{rng.getrandbits(48):012d}"
            if i % 4 == 1
            else rng.choice(["news", "my-garden", "wiki"])
        )
        query = "&".join(
            f"k={j}"
            for j in range(rng.randint(5, 9) if i % 4 == 3 else rng.randint(0, 2))
        )
        rows.append((f"https://{host}.example/{rng.randrange(10**4)}?{query}", i % 2))
    return rows


@pytest.fixture(scope="module")
def trees(spark):
    labelled_df = create_small_dataframe(
        spark,
        [*generate_labelled_urls(400, 1), (None, 1), ("http://x.example", None)],
        LABELLED_URL_SCHEMA,
    )
    return fit_url_model(
        with_conflicting_columns(labelled_df), max_examples=300, trees=3
    )


def test_classifies_unseen_urls_correctly_without_python_udfs(spark, trees, capsys):
    urls, labels = zip(*generate_labelled_urls(200, 2))
    classified_df = classify_urls(create_pages_df(spark, urls), trees)
    assert [
        verdict == BLOCK for _, verdict in values(classified_df, "page_id", "verdict")
    ] == list(labels)
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not [word for word in ("Python", "Arrow", "UDF") if word in plan]


def test_longest_matching_rule_takes_precedence(spark, trees):
    expected = {
        "http://WWW.Example.NET/en/x?y#z": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "ftp://net/": ("net", "/", "net/"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "http://É.org/fr/a://b.net/": ("É.org", "/fr/a://b.net/", "org/fr/"),
        "http://a.example.com/de/"
        + "x" * 100_000: ("a.example.com", "/de/" + "x" * 100_000, "example.com/de/"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified_rows = (
        classify_urls(create_pages_df(spark, [*expected, None]), trees, URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.path, row.rule) for row in classified_rows] == [
        *expected.values(),
        expected[None],
    ]
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, BLOCK if row.block_score >= 0.5 else ALLOW)
        for row in classified_rows
    )


def test_block_rule_takes_precedence_on_equal_length(spark, trees):
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/bc")]
    assert values(
        classify_urls(create_pages_df(spark, ["http://a.org/bc"]), trees, rules),
        "verdict",
    ) == [BLOCK]


def test_extracts_lexical_features(spark, trees):
    pages_df = create_pages_df(spark, ["x://a-1.bb/c/d.html?e=1&f#?g"])
    features = (
        url_filter.with_features(pages_df, trees.suffixes, "page_id")
        .first()
        .features.asDict()
    )
    expected = {
        "host_length": 6,
        "host_depth": 2,
        "path_depth": 2,
        "parameters": 2,
        "extension_length": 4,
    }
    expected |= {
        "host_digit_ratio": 1 / 6,
        "host_entropy": math.log2(6) - 1 / 3,
        "suffix_block_rate": 0.5,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_sql_expression_matches_gbt_model_probabilities(spark):
    df = spark.range(200).selectExpr(
        "id % 7 / 3e9 AS a", "double(id % 11) AS b", "int(id % 7 > id % 11) AS label"
    )
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df.coalesce(1)
    )
    model = GBTClassifier(maxIter=3, maxDepth=2).fit(features_df)
    log_odds = expr(url_filter.log_odds_sql(model, ["a", "b"]))
    scored_df = model.transform(features_df).withColumn("features", struct("a", "b"))
    score_pairs = scored_df.select("probability", log_odds).collect()
    assert [1 / (1 + math.exp(-logit)) for _, logit in score_pairs] == pytest.approx(
        [probabilities[1] for probabilities, _ in score_pairs]
    )


def test_keyword_labelling_matches_only_whole_words_in_host(spark):
    urls = ["http://free-BETS.example/", "http://alphabets.example/casino", None]
    assert url_filter.label_by_keywords(create_pages_df(spark, urls)).collect() == list(
        zip(urls, [1, 0, 0])
    )


@pytest.mark.parametrize("labelled", [[], [("http://only.example/", 0)]])
def test_model_without_positive_examples_allows_all_urls(spark, labelled):
    model = fit_url_model(
        create_small_dataframe(spark, labelled, LABELLED_URL_SCHEMA), trees=2
    )
    assert values(
        classify_urls(create_pages_df(spark, ["http://123456.example/"]), model),
        "verdict",
    ) == [ALLOW]
    assert classify_urls(create_pages_df(spark, []), model).collect() == []
