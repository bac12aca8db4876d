"""A k-nearest-neighbours (k-NN) classifier for document quality.

Texts are converted to weighted term counts and projected into a latent semantic space, fitted by
truncated SVD on the labelled documents. The labelled vectors are broadcast, and each task multiplies
blocks of its documents by all of them, so the search is exact and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from flowsieve.llm.batches import Columns, map_batches, make_text_udf
from flowsieve.llm.columns import whole_text
from flowsieve.llm.spans import lists_to_matrix, matrix_to_lists
from flowsieve.llm.terms import NUM_TERMS, term_vectors
from flowsieve.session import materialize_as_parquet

ACCEPT_FROM = 0.3
# Candidate exponents for weighting votes by cosine similarity. All texts share common terms, so with raw
# similarities the few examples of a rare type of low-quality text can be outvoted by far less similar prose.
SHARPNESSES = (1, 2, 4, 8, 16, 32, 64, 128)

# Sum the Gram matrix over a fixed number of partitions so the model is reproducible across clusters.
_FITTING_TASKS = 4
_BLOCK_PRODUCTS = 1 << 21


@dataclass(frozen=True)
class QualityModel:
    """Labelled unit vectors and their projection matrix. ``fit_quality_model`` bounds the size of both."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: int = 1
    """The exponent applied to a neighbour's cosine similarity to weight its vote."""

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.ones(len(texts))
        blocks = self._blocks(_embed(term_vectors(texts), self.projection))
        return np.concatenate(
            [
                self._vote(block @ self.examples.T, [self.sharpness])[0]
                for block in blocks
            ]
        )

    def left_out_errors(self, examples: np.ndarray) -> np.ndarray:
        """Return the total leave-one-out squared error at the given example indices for each of ``SHARPNESSES``."""
        errors = np.zeros(len(SHARPNESSES))
        for block in self._blocks(examples):
            similarities = self.examples[block] @ self.examples.T
            similarities[np.arange(len(block)), block] = -np.inf
            errors += np.square(
                self._vote(similarities, SHARPNESSES) - self.labels[block]
            ).sum(axis=1)
        return errors

    def _blocks(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        block_size = max(1, _BLOCK_PRODUCTS // len(self.labels))
        return (
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        )

    def _vote(self, similarities: np.ndarray, exponents: Sequence[int]) -> np.ndarray:
        """Compute one row of scores per exponent from a text-by-example cosine similarity matrix."""
        kth = max(len(self.labels) - self.neighbours, 0)
        top_k = np.partition(similarities, kth, axis=1)[:, kth:]
        text_idx, example_idx = np.nonzero(
            similarities >= np.maximum(top_k[:, :1], np.finfo(similarities.dtype).tiny)
        )
        # Scale by the highest similarity so a large exponent cannot underflow all weights to zero.
        relative_similarities = (
            similarities[text_idx, example_idx].astype(np.float64)
            / top_k.max(axis=1)[text_idx]
        )
        scores = np.zeros((len(exponents), len(similarities)))
        for row, exponent in zip(scores, exponents):
            weights = relative_similarities**exponent
            weight_sums = np.bincount(text_idx, weights, len(row))
            np.divide(
                np.bincount(text_idx, weights * self.labels[example_idx], len(row)),
                weight_sums,
                out=row,
                where=weight_sums > 0,
            )
        return scores


def _embed(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    vectors = terms @ projection
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sample_df = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    terms_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: matrix_to_lists(term_vectors(texts)),
        "array<float>",
    )
    return (
        docs.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sample_df), "doc_id")
        .withColumn("terms", terms_udf("text"))
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
    )


def _compute_svd_projection(examples: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the leading right singular vectors of the examples' term matrix from its Gram matrix."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matrices = (
            lists_to_matrix(batch["terms"], NUM_TERMS).astype(np.float64)
            for batch in batches
        )
        if np.ndim(partial_gram := sum(terms.T @ terms for terms in matrices)):
            yield ([partial_gram.tobytes()],)

    repartitioned_df = examples.repartition(_FITTING_TASKS).select("terms")
    gram_matrix = np.zeros((NUM_TERMS, NUM_TERMS))
    for serialized_gram in map_batches(
        repartitioned_df, compute_partial_gram, "gram binary"
    ).toArrow()["gram"]:
        gram_matrix += np.frombuffer(serialized_gram.as_buffer()).reshape(
            NUM_TERMS, NUM_TERMS
        )
    _, eigenvectors = np.linalg.eigh(gram_matrix)
    return np.ascontiguousarray(eigenvectors[:, ::-1][:, :dimensions], np.float32)


def _tune_weight_exponent(spark: SparkSession, model: QualityModel) -> int:
    """Select the weight exponent by leave-one-out cross-validation, preferring the lowest on ties."""
    broadcast_model = spark.sparkContext.broadcast(model)

    def cross_validate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (
                list(SHARPNESSES),
                broadcast_model.value.left_out_errors(batch["id"].to_numpy()),
            )
            for batch in batches
        )

    indices_df = spark.range(len(model.labels), numPartitions=_FITTING_TASKS)
    errors_by_exponent = map_batches(
        indices_df, cross_validate, "sharpness int, error double"
    ).groupBy("sharpness")
    best = (
        errors_by_exponent.agg(F.round(F.sum("error"), 6).alias("error"))
        .orderBy("error", "sharpness")
        .first()
    )
    return best.sharpness if best else model.sharpness


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_384,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``: 1 = good, 0 = bad).

    Samples at most ``max_examples`` labelled documents by ID hash, which limits the model to
    ``4 * max_examples * (dimensions + 1)`` bytes plus the projection matrix. Null labels and labels
    with no matching document are ignored, and multiple labels for a document are averaged. The vote
    weight exponent is tuned on the same examples by leave-one-out cross-validation.
    """
    examples = materialize_as_parquet(
        _build_training_examples(docs, labels.select("doc_id", "quality"), max_examples)
    )
    projection = _compute_svd_projection(examples, dimensions)

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], batch["label"], matrix_to_lists(
                _embed(lists_to_matrix(batch["terms"], NUM_TERMS), projection)
            )

    embeddings = (
        map_batches(
            examples, embed_batches, "doc_id bigint, label float, vector array<float>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = lists_to_matrix(
        embeddings["vector"].combine_chunks(), projection.shape[1]
    )
    model = QualityModel(
        projection, vectors, embeddings["label"].to_numpy(), neighbours
    )
    return replace(model, sharpness=_tune_weight_exponent(docs.sparkSession, model))


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Score a text from 0 to 1 using only its content. Examples tied with the k-th neighbour also vote.

    Null text or text without words matches no example and scores 0. A model fitted without labels
    has no basis for rejecting documents, so it scores every text 1.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )(text)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_FROM
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row, including duplicates.

    Texts are never truncated, and null or empty text scores 0. A null ``doc_id`` is preserved.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    scored_df = docs.select(
        "doc_id", quality_score(docs.sparkSession, model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_FROM
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)
