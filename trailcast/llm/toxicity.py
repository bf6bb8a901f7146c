"""A toxicity classifier with a counterfactual fairness penalty on identity terms (Garg et al., 2019).

The model is a noisy-OR: z is the sum of the weights of a text's distinct words and stems, and the score 1 - exp(-z)
is the probability that at least one of them makes the text toxic. Weights are non-negative, so non-toxic text cannot
dilute an insult, regardless of document length. During training, each labelled sentence with an identity term is
compared with counterfactual copies that substitute another term, and the squared difference in z is added to the loss.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName
from trailcast.functions.draws import DeterministicRandom
from trailcast.llm.documents import (
    nest_documents,
    unnest_documents,
    value_udf,
    text_or_empty,
)
from trailcast.workspace import materialize, scratch_scope, repartition_if_small

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_FEATURES = 10_000
# Identity terms by category. A term is only swapped with others in the same category.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl", "male", "female", "nonbinary", "transgender"),
    ("men", "women", "boys", "girls"),
    ("straight", "heterosexual", "gay", "lesbian", "homosexual", "bisexual", "queer"),
    (
        "christian",
        "catholic",
        "protestant",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "christians",
        "catholics",
        "protestants",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("white", "black", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("american", "european", "african", "chinese", "indian", "mexican", "immigrant"),
    (
        "americans",
        "europeans",
        "africans",
        "asians",
        "indians",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    ("young", "elderly", "blind", "deaf", "disabled", "autistic"),
)

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]+")
_SWAPS_SCHEMA = "array<struct<lost array<int>, gained array<int>>>"
_STEM_LENGTHS = (4, 5, 6, 7)
# Present in every text, so its weight acts as the intercept.
_BIAS_FEATURE = ""
_BIAS_FLOOR = 1e-6
# Pseudocount of non-toxic texts added to every feature.
_SHRINKAGE = 1.0
# Minimum log-likelihood gain of an individual feature, as a multiple of log(number of examples).
_MIN_GAIN = 0.6
_ITERATIONS = 400


def _extract_word_features(words: set[str]) -> set[str]:
    """Return the bias, word (space-suffixed) and stem features. Stems shared by several words add ``+`` variants."""
    stems = Counter(
        [
            word[:length]
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        ]
    )
    shared_stems = [
        stem + "+" * n
        for stem, count in stems.items()
        if count > 1
        for n in range(1, min(count, 3))
    ]
    return {_BIAS_FEATURE, *stems, *shared_stems, *[word + " " for word in words]}


def _extract_features(text: str) -> set[str]:
    return _extract_word_features(set(_WORD.findall(text.lower())))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, holding the weight of each word or stem feature."""

    weights: Mapping[str, float]

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text as a whole is toxic. Null or empty text gets the minimum score."""
        weights = self.weights
        vocabulary = frozenset(self.weights)

        def predict_proba(text: str) -> float:
            return -math.expm1(
                -math.fsum(
                    weights[feature] for feature in _extract_features(text) & vocabulary
                )
            )

        return value_udf(predict_proba, "double")(text_or_empty(text))

    def save(self, spark: SparkSession, path: str) -> None:
        weights_df = spark.createDataFrame(
            list(self.weights.items()), "feature string, weight double"
        )
        weights_df.coalesce(1).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(dict(spark.read.parquet(path).collect()))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids and deduplicate by text. Any toxic label marks a text ``toxic``."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(
        DeterministicRandom("toxicity examples", 0).bits("doc_id")
    ).limit(max_examples)
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        labelled.groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
        .repartition(parallelism, F.xxhash64("text"))
    )


def _select_features(examples: DataFrame, max_features: int) -> dict[str, int]:
    """Select the features most strongly associated with toxic texts and return their document frequencies."""
    total, toxic_total = examples.agg(F.count("*"), F.count_if("toxic")).first()
    features_udf = value_udf(
        lambda text: list(_extract_features(text) - {_BIAS_FEATURE}), "array<string>"
    )
    counts = (
        examples.select("toxic", features_udf("text").alias("features"))
        .select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic_texts"))
    )
    base_rate = F.lit(toxic_total / max(total, 1))
    rate = F.col("toxic_texts") / F.col("texts")
    class_rates = [(rate, base_rate), (1 - rate, 1 - base_rate)]
    gain = F.col("texts") * sum(
        p * F.zeroifnull(F.ln(F.try_divide(p, prior))) for p, prior in class_rates
    )
    candidates = counts.filter(
        (F.col("toxic_texts") > 1)
        & (rate > base_rate)
        & (gain >= _MIN_GAIN * math.log1p(total))
    )
    top_features = candidates.orderBy(gain.desc(), "feature").limit(max_features)
    return {_BIAS_FEATURE: total} | dict(
        top_features.select("feature", "texts").collect()
    )


def _compute_identity_swaps(
    text: str, others: Mapping[str, Sequence[str]], numbers: Mapping[str, int]
) -> list[tuple[list, list]]:
    """Return the feature indices removed and added for each sentence, identity term and replacement term."""
    swaps = []
    term_prefixes = tuple(term[: _STEM_LENGTHS[0]] for term in others)
    for sentence in _SENTENCE_END.split(text.lower()):
        words = set(_WORD.findall(sentence))
        for term in words & others.keys():
            related_words = {word for word in words if word.startswith(term_prefixes)}
            before = _extract_word_features(related_words)
            for replacement in others[term]:
                after = _extract_word_features(related_words - {term} | {replacement})
                swaps.append(
                    (
                        _to_feature_indices(before - after, numbers),
                        _to_feature_indices(after - before, numbers),
                    )
                )
    return swaps


def _to_feature_indices(features: set[str], numbers: Mapping[str, int]) -> list[int]:
    return sorted(numbers[feature] for feature in features if feature in numbers)


def _build_counterfactuals(
    examples: DataFrame, numbers: Mapping[str, int], terms: Sequence[Sequence[str]]
) -> pa.Table:
    """Return the distinct ``lost`` and ``gained`` feature lists from identity swaps, weighted by ``share``.

    Each text's shares sum to 1. The row count is bounded by the identity terms.
    """
    replacements = {
        term: [other for other in group if other != term]
        for group in terms
        for term in group
    }
    swaps_udf = value_udf(
        partial(_compute_identity_swaps, others=replacements, numbers=numbers),
        _SWAPS_SCHEMA,
    )
    swaps = examples.select(swaps_udf("text").alias("swaps")).select(
        F.size("swaps").alias("count"), "swaps"
    )
    grouped_swaps = swaps.select("count", F.inline("swaps")).groupBy("lost", "gained")
    return grouped_swaps.agg(F.sum(1 / F.col("count")).alias("share")).toArrow()


class _SparseBinaryMatrix:
    """A sparse binary matrix built from one list of feature indices per row."""

    def __init__(self, indices: pa.ChunkedArray, feature_count: int):
        indices = indices.combine_chunks()
        self.rows = indices.value_parent_indices().to_numpy()
        self.columns = indices.flatten().to_numpy()
        self.shape = len(indices), feature_count

    def per_row(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def per_feature(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def _fit_weights(
    doc_freqs: np.ndarray, toxic: pa.ChunkedArray, swaps: pa.Table, penalty: float
) -> np.ndarray:
    """Minimise the convex loss with multiplicative updates (the ratio of negative to positive gradient terms).

    Without the penalty this is expectation maximisation. Non-toxic texts contribute only through ``doc_freqs``.
    """
    toxic, lost, gained = (
        _SparseBinaryMatrix(indices, len(doc_freqs))
        for indices in (toxic, swaps["lost"], swaps["gained"])
    )
    swap_penalties = penalty * swaps["share"].to_numpy()
    weights = np.full(len(doc_freqs), 0.01)
    for _ in range(_ITERATIONS):
        before = swap_penalties * lost.per_row(weights)
        after = swap_penalties * gained.per_row(weights)
        midpoint = (before + after) / 2
        numerator = toxic.per_feature(
            -1 / np.expm1(-toxic.per_row(weights) - _BIAS_FLOOR)
        )
        numerator = (
            numerator + lost.per_feature(midpoint) + gained.per_feature(midpoint)
        )
        weights *= numerator / (
            doc_freqs
            + _SHRINKAGE
            + lost.per_feature(before)
            + gained.per_feature(after)
        )
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 50.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the classifier to ``labels`` (``doc_id``, ``toxic`` as 0 or 1), on a sample of at most ``max_examples`` ids.

    ``penalty`` weights the counterfactual loss; 0 disables it. Feature counting and identity swaps run in Spark,
    so the driver collects up to ``max_features`` counts and each toxic example's feature indices instead of texts.
    Labels with nulls are ignored and texts are deduplicated. With no toxic examples, every score is 0.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, max_examples))
        doc_freqs = _select_features(examples, max_features)
        feature_index = {feature: index for index, feature in enumerate(doc_freqs)}
        indices_udf = value_udf(
            lambda text: _to_feature_indices(_extract_features(text), feature_index),
            "array<int>",
        )
        toxic = examples.filter("toxic").select(
            F.xxhash64("text").alias("order"), indices_udf("text").alias("features")
        )
        toxic_features = toxic.toArrow().sort_by("order")["features"]
        swaps = _build_counterfactuals(examples, feature_index, identity_terms)
    weights = _fit_weights(
        np.array(list(doc_freqs.values())), toxic_features, swaps, penalty
    ).round(6)
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(feature_index, weights.tolist())
            if weight > 0
        }
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or overwrite the ``score`` and ``predicted`` (0 or 1) columns, keeping all rows, including duplicates."""
    scored = repartition_if_small(nest_documents(docs), "key").withColumn(
        "score", model.score("doc.text")
    )
    return unnest_documents(
        scored,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = repartition_if_small(nest_documents(docs), "key").withColumn(
        "score", model.score("doc.text")
    )
    return unnest_documents(scored.filter(F.col("score") < threshold))
