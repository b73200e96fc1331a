"""Toxicity scoring with weak supervision.

1. Lexicon and pattern voters (labeling functions) vote on every document. If labels are provided,
   additional lexicons are mined from them.
2. A generative label model learns the voters' accuracies and correlations from all the votes and
   converts each document's votes into a probabilistic label.
3. A logistic regression is trained on these labels using hashed words and voter hit densities, so
   it generalizes to wording that no voter covers. It produces the final scores from text alone.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from searchtrail.llm import ragged
from searchtrail.llm.documents import (
    early_shuffle_cleanup,
    select_id_and_text,
    map_texts,
)
from searchtrail.llm.label_model import LabelModel, fit_label_model
from searchtrail.llm.voters import VOTERS, BagsOfWords, Voter, mine_lexicons
from searchtrail.llm.words import ALPHANUMERIC, find_words, word_hashes
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.rows import create_empty_df
from searchtrail.storage.scratch import materialize

MAX_EXAMPLES = 20_000

# The vote pattern table is collected to the driver and can hold up to 2 ** MAX_VOTERS patterns.
MAX_VOTERS = 20

_WORD_HASH_BITS = 16

# Every task sends a full gradient on each iteration, so a few large tasks are cheapest.
_EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class ToxicityModel:
    voters: Sequence[Voter]
    label_model: LabelModel
    """Includes an extra final voter that votes clean when no toxic-class voter has any hits."""
    weights: np.ndarray
    intercept: float

    def accuracies(self) -> dict[str, float]:
        """Return each voter's accuracy when it fires, as estimated by the label model."""
        estimates = self.label_model.accuracies(
            _get_voter_classes(self.voters)
        ).tolist()
        return {voter.name: estimate for voter, estimate in zip(self.voters, estimates)}

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row.

        Identical texts get identical scores. Null or empty texts get the baseline score for no
        evidence, and long texts are not truncated. Ids may be null or duplicated. Other columns
        are ignored. Empty input produces empty output.
        """
        return map_texts(select_id_and_text(docs), self._scores, "score double")

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        bags = BagsOfWords(texts)
        indices, values, offsets = _extract_features(
            bags, _count_hits(bags, self.voters)
        )
        products = self.weights[indices] * values
        logits = self.intercept + np.bincount(
            ragged.sequence_indices(offsets), products, len(texts)
        )
        return [np.exp(-np.logaddexp(0, -logits))]


@early_shuffle_cleanup()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model on the documents and optional ``labels`` (``doc_id``, ``toxic``).

    The label model is fitted on all documents. Lexicons are mined from at most ``max_examples``
    labeled texts, and the classifier is trained on at most that many texts. Both samples are
    deduplicated and selected by hash. Null labels are ignored, and conflicting labels resolve to
    toxic. If there are no documents, the model always scores 0.
    """
    if labels is None:
        labels = create_empty_df(docs.sparkSession, "doc_id long, toxic int")
    any_toxic = F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    labels = labels.groupBy("doc_id").agg(any_toxic)
    texts_df = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    digests_df = materialize(
        lookup_join(texts_df.drop("text"), labels, "doc_id", heavy=docs)
    )

    labeled_df = digests_df.filter("toxic IS NOT NULL").groupBy("digest").agg(any_toxic)
    voters = [
        *voters,
        *mine_lexicons(_sample_texts(texts_df, labeled_df, max_examples)),
    ]
    if len(voters) >= MAX_VOTERS:
        raise ValueError(
            f"With the mined lexicons there must be fewer than {MAX_VOTERS} voters."
        )
    label_model = _fit_to_votes(texts_df.drop("digest"), labels, voters)

    examples_df = _sample_texts(
        texts_df, digests_df.select("digest").distinct(), max_examples
    )
    return ToxicityModel(
        voters, label_model, *_fit_classifier(examples_df, voters, label_model)
    )


def _sample_texts(
    texts_df: DataFrame, digests_df: DataFrame, sample_size: int
) -> DataFrame:
    sampled_digests_df = broadcast(digests_df.orderBy("digest").limit(sample_size))
    return materialize(
        texts_df.drop("doc_id")
        .join(sampled_digests_df, "digest")
        .dropDuplicates(["digest"])
    )


def _fit_to_votes(
    texts_df: DataFrame, labels: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    bit_positions = np.arange(len(voters) + 1)

    def encode_vote_patterns(texts: pa.Array) -> list[np.ndarray]:
        bags = BagsOfWords(texts)
        return [
            _compute_votes(bags, _count_hits(bags, voters), voters)
            @ (1 << bit_positions)
        ]

    votes_df = lookup_join(
        map_texts(texts_df, encode_vote_patterns, "pattern long"),
        labels,
        "doc_id",
        heavy=texts_df,
    )
    pattern_counts = (
        votes_df.groupBy("pattern", "toxic").count().toArrow().sort_by("pattern")
    )
    votes = pattern_counts["pattern"].to_numpy()[:, None] >> bit_positions & 1
    known_labels = pattern_counts["toxic"].to_numpy().astype(float)
    return fit_label_model(
        votes,
        pattern_counts["count"].to_numpy(),
        known_labels,
        _get_voter_classes(voters),
    )


def _fit_classifier(
    examples_df: DataFrame, voters: Sequence[Voter], label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and intercept.

    Each example appears once as toxic and once as clean, weighted by the class posterior.
    """
    n_features = (1 << _WORD_HASH_BITS) + 2 * len(voters)
    n_examples = examples_df.count()
    if not n_examples:
        return np.zeros(n_features), -np.inf

    def featurize_and_label(texts: pa.Array) -> list:
        bags = BagsOfWords(texts)
        hits = _count_hits(bags, voters)
        vectors = _to_sparse_vectors(*_extract_features(bags, hits), n_features)
        return [vectors, label_model.posterior(_compute_votes(bags, hits, voters))]

    features_df = map_texts(
        examples_df.select("text").coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK)),
        featurize_and_label,
        StructType().add("features", VectorUDT()).add("posterior", "double"),
    )
    training_df = features_df.selectExpr(
        "features", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.5 / n_examples,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(training_df)
    return model.coefficients.toArray(), model.intercept


def _count_hits(bags: BagsOfWords, voters: Sequence[Voter]) -> np.ndarray:
    return np.array([voter.hits(bags) for voter in voters], float)


def _get_voter_classes(voters: Sequence[Voter]) -> np.ndarray:
    return np.array([*(voter.side for voter in voters), 0])


def _compute_votes(
    bags: BagsOfWords, hits: np.ndarray, voters: Sequence[Voter]
) -> np.ndarray:
    no_toxic_hits = _get_voter_classes(voters)[:-1] @ hits == 0
    votes = [
        voter.fires(bags, voter_hits)
        for voter, voter_hits in zip(voters, hits, strict=True)
    ]
    return np.column_stack([*votes, no_toxic_hits]).astype(np.int64)


def _extract_features(
    bags: BagsOfWords, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in CSR form as ``(indices, values, offsets)``.

    Each row holds L2-normalized hashed words, then each voter's strength, then the same strengths
    for only those voters with more than one hit.
    """
    buckets = word_hashes(find_words(bags.vocabulary, ALPHANUMERIC)) >> (
        64 - _WORD_HASH_BITS
    )
    indices, _, offsets = ragged.unique_with_counts(
        buckets.astype(np.int32)[bags.word], bags.offsets
    )
    lengths = np.diff(offsets)
    values = np.repeat(1 / np.sqrt(np.maximum(lengths, 1)), lengths)

    strengths = bags.strength(hits)
    voter_features = np.vstack([strengths, strengths * (hits > 1)]).T
    rows, columns = np.nonzero(voter_features)
    return (
        np.insert(indices, offsets[rows + 1], (1 << _WORD_HASH_BITS) + columns),
        np.insert(values, offsets[rows + 1], voter_features[rows, columns]),
        ragged.lengths_to_offsets(lengths + np.count_nonzero(voter_features, axis=1)),
    )


def _to_sparse_vectors(
    indices: np.ndarray, values: np.ndarray, offsets: np.ndarray, n_features: int
) -> pa.StructArray:
    """Convert CSR rows to the struct representation of MLlib's ``VectorUDT``."""
    n_rows = len(offsets) - 1
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, n_features, np.int32),
        "indices": ragged.as_lists(indices, offsets),
        "values": ragged.as_lists(values, offsets),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
