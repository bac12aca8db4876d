"""Queries that run the corpus operators on full tables in a data directory. Each takes ``(spark, data_dir)``.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the environment variable
``TOKENIZER_DIR``. Queries expressible in plain SQL have a DuckDB equivalent in a ``*_SQL`` constant.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, crc32, length, sha2

from flowsieve.llm.bpe import BytePairCodec, decode_documents, encode_documents
from flowsieve.llm.exact_dedup import ExactDeduplicator
from flowsieve.llm.html_extraction import extract_main_text
from flowsieve.llm.jaccard_blocks import SimilarityParams
from flowsieve.llm.jaccard_join import find_near_duplicate_groups
from flowsieve.llm.line_dedup import drop_duplicate_lines
from flowsieve.llm.packing import split_into_pieces, assign_to_sequences
from flowsieve.llm.quality import QualityModel, fit_quality_model, score_documents
from flowsieve.llm.token_counts import count_tokens
from flowsieve.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_keywords,
)
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.sources.inputs import table_path
from flowsieve.sources.parquet import read_parquet

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES``, selecting only the columns in its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "documents"), ["doc_id"])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and return the retained ID and group size for each document."""
    return (
        ExactDeduplicator(spark, table_path(data_dir, "documents"))
        .catch_up()
        .groups()
        .drop("locator")
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, holding out 20% as a test set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    scored_df = score_documents(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, count of lines seen in earlier documents, and deduplicated text hash."""
    deduplicated_df = drop_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, SentencePiece token count, and whether it exceeds the context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), vocabulary_path(PIECE_BPE, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's position, replacing its token IDs with a checksum."""
    pieces = split_into_pieces(
        docs, BytePairCodec.load(vocabulary_path(BYTE_BPE, tokenizer_dir))
    )
    return assign_to_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted article text and its character count."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token IDs and decoded text."""
    codec = BytePairCodec.load(vocabulary_path(BYTE_BPE, tokenizer_dir))
    return decode_documents(
        encode_documents(_read_documents(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and near-duplicate group (Jaccard similarity >= 0.85)."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityParams(words=4, at_least=0.85)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER doc, lead(word, 2) OVER doc, lead(word, 3) OVER doc) AS s
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split)
    WINDOW doc AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a tree model trained on labelled URLs.

    The tables have no URL labels, so training labels are derived from keywords in hostnames.
    """
    pages = read_table(spark, data_dir, "pages")
    verdicts_df = classify_urls(
        pages, fit_url_model(label_by_keywords(pages)), URL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
