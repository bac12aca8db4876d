"""Corpus preparation pipeline: quality filtering, exact and near deduplication, and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return a subset of ``docs`` with rows unchanged and any extra columns preserved. Empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm.exact_dedup import drop_exact_duplicates
from flowsieve.llm.jaccard_blocks import SimilarityParams
from flowsieve.llm.jaccard_join import drop_near_duplicates
from flowsieve.llm.quality import drop_low_quality
from flowsieve.llm.queries import build_packing_manifest, quality_model, read_table
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.session import materialize_as_parquet, build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null or empty text is rejected. Only the text is scored, so duplicate rows get the same result
    and nulls in other columns are ignored. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty.

    Keeps the row with the lowest ``doc_id`` (nulls last), or the first occurrence of a duplicate row.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Rows with no words or a null id never match and are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, SimilarityParams(words=5, at_least=0.8))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that maps document chunks to positions in 2,048-token sequences.

    Longer texts are split, null or empty text yields only a separator, and duplicate rows are each packed.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage on the documents in ``sf_dir``, materializing its output as Parquet in the shared workspace."""
    docs = repartition_to_cores(read_table(spark, sf_dir, "documents"), ["doc_id"])
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
