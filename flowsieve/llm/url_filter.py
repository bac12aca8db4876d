"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features.

The trees are trained with MLlib and compiled to a single SQL expression. Feature extraction, rule
matching and scoring therefore use only built-in functions, and no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    count,
    exp,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from flowsieve.functions.expressions import array_sum, prevent_inlining
from flowsieve.llm.columns import url_host, url_path, whole_text
from flowsieve.operators.joins import join_lookup
from flowsieve.session import materialize_as_parquet, checkpoint

ALLOW, BLOCK = "allow", "block"

# Keywords found in the hostnames of gambling, adult, drug, spam and advertising sites.
BLOCKLIST_WORDS = (
    *("bet", "bets", "betting", "casino", "poker"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra"),
    *("spam", "phishing", "malware"),
    *("ads", "adserver"),
)

# Fixed partition count for the training sample, so training is reproducible on any cluster.
_TRAINING_TASKS = 4


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and the host suffix statistics they were trained on."""

    log_odds: str
    """SQL expression over the fields of the ``features`` struct."""
    suffixes: DataFrame


def _host_suffix(host: Column) -> Column:
    return substring_index(host, ".", -1)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Return Shannon entropy in bits per character, counting each character by the length lost on removing it."""
    characters = array_remove(array_distinct(F.split(text, "")), "")
    probabilities = transform(
        characters, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return array_sum(transform(probabilities, lambda p: -p * log2(p)))


def _feature_columns(url: Column, host: Column, path: Column) -> dict[str, Column]:
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "query_length": length(query),
        "extension_length": length(regexp_extract(path, r"\.(\w+)\z", 1)),
        "suffix_length": length(_host_suffix(host)),
        "suffix_urls": coalesce("suffix_urls", lit(0)),
        "suffix_block_rate": coalesce("suffix_block_rate", lit(0.5)),
    }


def with_features(df: DataFrame, suffix_stats: DataFrame, keep_col: str) -> DataFrame:
    """Select ``keep_col`` and ``url``, and add ``host``, ``path`` and the ``features`` struct."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed = df.select(
        keep_col, url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    features = (
        col.cast("double").alias(name)
        for name, col in _feature_columns(whole_text(url), host, path).items()
    )
    joined = join_lookup(
        parsed.withColumn("suffix", _host_suffix(host)),
        suffix_stats,
        "suffix",
        struct(keep_col, url),
        "left",
    )
    return joined.select(
        *parsed.columns, prevent_inlining(struct(*features)).alias("features")
    )


def label_by_keywords(
    urls: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Assign weak labels to unlabelled URLs: ``label`` is 1 if a hostname token is a keyword, else 0.

    The keywords are not features, so the model learns lexical patterns that generalize to other URLs.
    """
    has_keyword = arrays_overlap(
        F.split(url_host(F.col("url")), "[^a-z]+"), lit(list(keywords))
    )
    return urls.select("url", has_keyword.cast("int").alias("label"))


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree in an MLlib debug string to a CASE expression."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return f"{float(line.removeprefix('Predict:'))!r}D"
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN features.{feature_names[int(split[1])]} <= {split[2]}D THEN {left_sql} ELSE {right_sql} END"


def log_odds_sql(trees: GBTClassificationModel, feature_names: Sequence[str]) -> str:
    """Build the SQL for the log odds of label 1, which are twice the weighted sum of the tree predictions."""
    cases = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in trees.trees
    )
    return " + ".join(
        f"{2 * weight!r}D * ({case})" for weight, case in zip(trees.treeWeights, cases)
    )


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, trees: int = 12, max_depth: int = 3
) -> UrlModel:
    """Train on ``url`` and ``label`` (1 = block, 0 = allow), ignoring rows where either is null.

    Suffix statistics cover all rows. The trees are trained on a hash-based sample of at most
    ``max_examples`` distinct rows. With no training rows, the model allows every URL.
    """
    labelled = labelled.filter(
        F.col("url").isNotNull() & F.col("label").isin(0, 1)
    ).select("url", "label")
    suffix_stats = materialize_as_parquet(
        labelled.groupBy(_host_suffix(url_host(F.col("url"))).alias("suffix")).agg(
            count("*").alias("suffix_urls"),
            ((F.sum("label") + 1) / (count("*") + 2)).alias("suffix_block_rate"),
        )
    )
    sample = (
        labelled.distinct().orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    )
    featurized = with_features(
        sample.repartition(_TRAINING_TASKS), suffix_stats, "label"
    )
    examples = checkpoint(featurized.select("label", "features.*"))
    if examples.isEmpty():
        return UrlModel("double('-inf')", suffix_stats)
    feature_names = examples.columns[1:]
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(examples)
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=42, checkpointInterval=-1
    )
    return UrlModel(
        log_odds_sql(classifier.fit(assembled), feature_names), suffix_stats
    )


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in by_precedence
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` for every row.

    The longest matching rule applies, with ties going to block rules. If no rule matches, ``rule``
    is null and the URL is blocked when its score is at least ``threshold``. A URL that is null or
    lacks ``://`` has an empty host and path, and is scored as usual. Duplicate rows get the same
    verdict, and a null ``page_id`` is preserved. URLs are never truncated. Other columns are
    ignored, and empty input gives an empty result.
    """
    rule = _match_rule(rules, F.col("host"), F.col("path"))
    model_verdict = when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        with_features(pages, model.suffixes, "page_id")
        .withColumns(
            {
                "rule": rule.getField("name"),
                "block_score": 1 / (1 + exp(-expr(model.log_odds))),
            }
        )
        .withColumn("verdict", coalesce(rule.getField("verdict"), model_verdict))
        .drop("features")
    )
