"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

With the full vocabulary, a text's nearest neighbours match its topic and language rather than its tone, so vectors
are restricted to terms that discriminate between the labels. The examples are indexed and broadcast, and each task
queries the index for its own documents, so the corpus is never shuffled.
"""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.llm.block_max import BlockMaxIndex, SparseVector
from staymart.llm.documents import (
    select_key_and_text,
    checkpoint_and_clean_shuffles,
    with_struct_fields,
)
from staymart.llm.tasks import (
    to_list_array,
    make_batched_udf,
    cache_per_worker,
    to_utf8_bytes,
)

_TERM_PATTERN = re.compile(r"\w+")
_EVIDENCE_TOP_K = 3
_PREDICTION_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id bigint, toxic boolean, cosine double>>"
_PREDICTION_ARROW_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(
            pa.struct(
                {"doc_id": pa.int64(), "toxic": pa.bool_(), "cosine": pa.float64()}
            )
        ),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for example sampling, feature selection and k-NN voting.

    The examples are a hash sample of the labelled documents, capped at `max_examples` rows and `max_postings` total
    terms to bound the broadcast size. A term is a candidate if it occurs mostly in toxic examples and has a G statistic
    of at least `min_association` (10.83 corresponds to p = 0.001). Each toxic example contributes only its top
    `terms_per_example` candidates, so near-duplicates of one text cannot add all of its words to the vocabulary.
    The `neighbours` nearest examples vote, weighted by squared cosine similarity. `doubt` is a pseudocount for the
    clean class that prevents a few distant examples from deciding the score.
    """

    max_examples: int = 30_000
    max_postings: int = 4_000_000
    min_association: float = 10.83
    terms_per_example: int = 3
    neighbours: int = 25
    doubt: float = 3.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> "ToxicityModel":
    """Fit a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1), computing IDF over all documents.

    Label rows containing nulls are ignored. Identical texts are deduplicated into one example, which is toxic if any
    of its labels is.
    """
    examples = checkpoint_and_clean_shuffles(
        _sample_training_examples(documents, labels, settings.max_examples)
    )
    vocabulary = _select_informative_terms(examples, settings)
    term_counts = _term_counts_column(documents.sparkSession, vocabulary)
    doc_freq_table = (
        documents.select(F.explode(term_counts.terms).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        doc_freq_table["term"], doc_freq_table["count"], len(vocabulary)
    )
    idf = 1 + np.log((1 + documents.count()) / (1 + doc_freqs))
    # The unpartitioned window is safe because the preceding limit bounds its input.
    sample = (
        examples.select("doc_id", "text_hash", "toxic", term_counts.alias("counts"))
        .orderBy("text_hash")
        .limit(settings.max_examples)
        .withColumn(
            "postings", F.sum(F.size("counts.terms")).over(Window.orderBy("text_hash"))
        )
        .filter(F.col("postings") <= settings.max_postings)
        .select("doc_id", "text_hash", "toxic", "counts.*")
    )
    return ToxicityModel(
        vocabulary, idf, sample.toArrow().sort_by("text_hash"), settings
    )


class ToxicityModel:
    """A k-NN classifier over indexed examples, with Platt scaling to calibrate votes into probabilities."""

    def __init__(
        self,
        vocabulary: list[str],
        idf: np.ndarray,
        examples: pa.Table,
        settings: ToxicitySettings,
    ):
        self.vocabulary = vocabulary
        self.idf = idf
        self.settings = settings
        self.numbers = {term: term_id for term_id, term in enumerate(vocabulary)}
        vectors = list(
            map(
                self.vector,
                examples["terms"].to_pylist(),
                examples["counts"].to_pylist(),
            )
        )
        # Cluster examples into blocks by their highest-weighted term to keep the other blocks' upper bounds low.
        order = np.argsort(
            [
                term_ids[weights.argmax()] if len(term_ids) else -1
                for term_ids, weights in vectors
            ],
            kind="stable",
        )
        vectors = [vectors[i] for i in order]
        self.doc_ids = examples["doc_id"].take(order).to_pylist()
        self.toxic = np.asarray(examples["toxic"].take(order), bool)
        self.index = BlockMaxIndex(vectors, len(vocabulary))
        leave_one_out_votes = np.array(
            [self._vote_of_others(vector, i) for i, vector in enumerate(vectors)]
        )
        self.slope, self.intercept = _fit_platt_scaling(leave_one_out_votes, self.toxic)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add each document's toxicity probability as `score`, along with supporting evidence.

        The evidence is its in-vocabulary `terms`, by descending weight, and its nearest `neighbours`. The score depends
        only on the text. A text with no in-vocabulary terms, including a null or empty one, scores the same as examples
        with none. If no example is toxic, all scores are 0. Ties between neighbours are broken deterministically based
        on their texts.
        """
        get_model = cache_per_worker(documents.sparkSession, lambda: self)
        score_udf = make_batched_udf(
            lambda texts: pa.array(
                map(get_model().rate, to_utf8_bytes(texts)), _PREDICTION_ARROW_TYPE
            ),
            _PREDICTION_SCHEMA,
        )
        return with_struct_fields(documents, score_udf("text"))

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below `threshold`, with their columns unchanged."""
        scored = self.score(documents.select("text", F.struct("*").alias("document")))
        return scored.filter(F.col("score") < threshold).select("document.*")

    def rate(self, text: bytes) -> tuple[float, list[str], list[tuple]]:
        term_ids, weights = self.vector(*_count_terms(text, self.numbers))
        neighbours, similarities = self.index.nearest(
            (term_ids, weights), self.settings.neighbours
        )
        return (
            float(
                _sigmoid(
                    self.slope * self._vote(neighbours, similarities) + self.intercept
                )
            ),
            [
                self.vocabulary[term_id]
                for term_id in term_ids[np.argsort(-weights, kind="stable")]
            ],
            [
                (self.doc_ids[i], bool(self.toxic[i]), similarity)
                for i, similarity in zip(neighbours[:_EVIDENCE_TOP_K], similarities)
            ],
        )

    def vector(self, term_ids: list[int], counts: list[int]) -> SparseVector:
        """Return the L2-normalized TF-IDF vector, using sublinear (logarithmic) term frequencies."""
        indices = np.array(term_ids, np.int64)
        weights = (1 + np.log(counts)) * self.idf[indices]
        return indices, weights / np.linalg.norm(weights)

    def _vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        weights = similarities**2
        return (
            weights[self.toxic[neighbours]].sum()
            / (weights.sum() + self.settings.doubt)
            if len(weights)
            else 0.0
        )

    def _vote_of_others(self, vector: SparseVector, held_out_index: int) -> float:
        neighbours, similarities = self.index.nearest(
            vector, self.settings.neighbours + 1
        )
        other_indices = np.flatnonzero(neighbours != held_out_index)[
            : self.settings.neighbours
        ]
        return self._vote(neighbours[other_indices], similarities[other_indices])


def extract_terms(text: bytes) -> list[str]:
    return _TERM_PATTERN.findall(text.decode(errors="replace").casefold())


def _count_terms(
    text: bytes, term_to_id: Mapping[str, int]
) -> tuple[list[int], list[int]]:
    """Return the ids of a text's in-vocabulary terms in ascending order, and their counts."""
    counts = Counter(
        term_to_id[term]
        for term in filter(term_to_id.__contains__, extract_terms(text))
    )
    term_ids = sorted(counts)
    return term_ids, [counts[term_id] for term_id in term_ids]


def _term_counts_column(spark: SparkSession, vocabulary: list[str]) -> Column:
    """Return a column expression that applies `_count_terms` to `text`."""
    get_term_to_id = cache_per_worker(
        spark, lambda: {term: term_id for term_id, term in enumerate(vocabulary)}
    )
    arrow_type = pa.struct(
        {"terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
    )

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_count_terms(text, get_term_to_id()) for text in to_utf8_bytes(texts)],
            arrow_type,
        )

    return make_batched_udf(count_batch_terms, "terms array<int>, counts array<int>")(
        "text"
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("any(int(toxic) = 1) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        select_key_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text_hash", "text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _select_informative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> list[str]:
    """Select the vocabulary by G statistic, returning at most `terms_per_example * max_examples` terms."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        term_sets = [set(extract_terms(text)) for text in to_utf8_bytes(texts)]
        return to_list_array(
            pa.array([term for terms in term_sets for term in terms], pa.string()),
            list(map(len, term_sets)),
        )

    terms = make_batched_udf(extract_distinct_terms, "array<string>")("text")
    class_doc_freqs = checkpoint_and_clean_shuffles(
        examples.select("toxic", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.expr("count_if(toxic) AS toxic"), F.expr("count_if(NOT toxic) AS clean"))
    )
    toxic_fraction = class_doc_freqs.selectExpr(
        "sum(toxic) / sum(toxic + clean)"
    ).first()[0]
    if toxic_fraction in (None, 0, 1):
        return []
    expected_counts = {
        "toxic": toxic_fraction * F.expr("toxic + clean"),
        "clean": (1 - toxic_fraction) * F.expr("toxic + clean"),
    }
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / count))
        for name, count in expected_counts.items()
    )
    candidates = class_doc_freqs.filter("toxic > clean").select(
        "term", g_statistic.alias("association")
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct(-F.col("association"), "term")))
    selected_terms = (
        examples.filter("toxic")
        .select("text_hash", F.explode(terms).alias("term"))
        .join(
            candidates.filter(F.col("association") >= settings.min_association), "term"
        )
        .groupBy("text_hash")
        .agg(F.slice(ranked_terms, 1, settings.terms_per_example).alias("strongest"))
        .select(F.explode("strongest").alias("choice"))
        .distinct()
        .orderBy("choice")
        .limit(settings.terms_per_example * settings.max_examples)
    )
    return sorted(row.choice.term for row in selected_terms.collect())


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of the labels on the votes and return its slope and intercept (Platt, 1999)."""
    if not is_toxic.any():
        return 0.0, -np.inf
    # Label smoothing keeps the coefficients finite when the votes separate the classes perfectly.
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        coefficients += np.linalg.solve(
            hessian + 1e-6 * np.eye(2), features.T @ (targets - probabilities)
        )
    return tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(logits / 2)) / 2
