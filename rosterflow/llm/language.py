"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed character n-grams, so the classifier for two related
languages learns only the features that distinguish them.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from rosterflow.llm.arrays import lengths_to_offsets
from rosterflow.llm.learning import fit_sigmoid, sample_per_label
from rosterflow.llm.tasks import (
    make_batched_udf,
    iter_with_memory_release,
    broadcast_model,
    sanitize_text,
)
from rosterflow.storage import materialize

UNDETERMINED = "und"

_NUM_FEATURES = 2**16
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SNIPPET_WORDS = 6
_SVM_PENALTY = 1.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One linear SVM per pair of ``size`` classes, calibrated so that a margin is the first class's log-odds."""

    size: int
    weights: np.ndarray

    def winner(self, features: np.ndarray, values: np.ndarray) -> tuple[int, float]:
        """Return the class with the most pairwise votes and its probability, breaking ties by probability."""
        log_odds = np.zeros((self.size, self.size))
        log_odds[np.less.outer(range(self.size), range(self.size))] = (
            values @ self.weights[features]
        )
        log_odds -= log_odds.T
        # Pairwise coupling by Price, Knerr, Personnaz and Dreyfus (1994).
        probabilities = np.exp(-np.logaddexp.reduce(-log_odds, axis=1))
        best = int(np.argmax((log_odds > 0).sum(axis=1) + probabilities / 2))
        return best, float(probabilities[best])


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical language classifier. Uses 256 KB per pairwise SVM, regardless of corpus size."""

    families: list[list[str]]
    between: _OneVsOneClassifier
    within: list[_OneVsOneClassifier]

    def identify(self, text: Column | str) -> Column:
        """Predict the language of a full text as a struct of ``lang`` and ``score``, its probability from 0 to 1.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
        Results are deterministic, and exact ties go to the first language by name.
        """
        model_broadcast = broadcast_model(self)

        def identify_batch(texts: pa.Array) -> pa.Array:
            predictions = map(model_broadcast.value.identify_text, texts.to_pylist())
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return make_batched_udf(identify_batch, "lang string, score double")(
            sanitize_text(text)
        )

    def identify_text(self, text: str) -> tuple[str, float]:
        features, values = _extract_ngram_features(text)
        if not len(features) or not self.families:
            return UNDETERMINED, 0.0
        family_idx, family_prob = self.between.winner(features, values)
        lang_idx, lang_prob = self.within[family_idx].winner(features, values)
        return self.families[family_idx][lang_idx], family_prob * lang_prob


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 2000,
    families: Sequence[Sequence[str]] | None = None,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using up to ``max_examples`` distinct texts per language.

    If ``families`` is omitted, the n languages are clustered by n-gram similarity into about sqrt(n)
    families. Otherwise, each unlisted language forms its own family. Each pairwise SVM is trained in a
    separate task. Rows with a null language or no letters are ignored.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("label"), sanitize_text("text").alias("text")
    )
    sample = sample_per_label(labelled, "text", max_examples)
    examples = materialize(
        sample.mapInArrow(
            _build_training_examples,
            "lang string, draw long, features binary, values binary",
        )
    )
    profiles = (
        examples.groupBy("lang")
        .applyInArrow(_build_language_profile, "lang string, profile binary")
        .collect()
    )
    profiles = {
        lang: np.frombuffer(profile, np.float32) for lang, profile in sorted(profiles)
    }
    families = (
        _cluster_languages(profiles)
        if families is None
        else _complete_families(families, list(profiles))
    )

    class_sets = [families, *([[lang] for lang in family] for family in families)]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    weight_matrix = _train_pairwise_classifiers(examples, class_pairs)
    offsets = lengths_to_offsets([math.comb(len(classes), 2) for classes in class_sets])
    family_classifier, *language_classifiers = (
        _OneVsOneClassifier(len(classes), weight_matrix[start:stop].T.copy())
        for classes, start, stop in zip(class_sets, offsets, offsets[1:])
    )
    return LanguageModel(families, family_classifier, language_classifiers)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a score above ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.families:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] > min_score)


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of square-rooted hashed n-gram counts. Non-letters act as word separators."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.uint16), np.zeros(0, np.float32)
    code_points = np.where(is_letter, code_points, ord(" "))[
        np.append(True, is_letter[1:] | is_letter[:-1])
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    features, counts = np.unique(np.concatenate(hashes) >> 16, return_counts=True)
    return features.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Featurize each full text plus a short snippet of it, since short texts are the hardest to classify."""
    for batch in iter_with_memory_release(batches):
        examples = []
        for lang, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            words = text.split() or [""]
            text_hash = zlib.crc32(text.encode())
            snippet = words[text_hash % len(words) :][
                : 1 + (text_hash >> 16) % _SNIPPET_WORDS
            ]
            for features, values in (
                _extract_ngram_features(text),
                _extract_ngram_features(" ".join(snippet)),
            ):
                if len(features):
                    vector = {
                        "features": features.tobytes(),
                        "values": values.tobytes(),
                    }
                    examples.append({"lang": lang, "draw": text_hash, **vector})
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _get_feature_vectors(examples: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return zero-copy views of each example's feature indices and values."""
    buffers = zip(
        *(
            (value.as_buffer() for value in examples[name])
            for name in ("features", "values")
        )
    )
    return [
        (np.frombuffer(features, np.uint16), np.frombuffer(values, np.float32))
        for features, values in buffers
    ]


def _build_language_profile(examples: pa.Table) -> pa.Table:
    total = np.zeros(_NUM_FEATURES)
    for features, values in _get_feature_vectors(examples):
        total[features] += values
    profile = (total / np.linalg.norm(total)).astype(np.float32)
    return pa.table({"lang": examples["lang"][:1], "profile": [profile.tobytes()]})


def _cluster_languages(profiles: dict[str, np.ndarray]) -> list[list[str]]:
    """Group n languages into about sqrt(n) families by average-linkage agglomerative clustering."""
    languages = list(profiles)
    matrix = np.array(list(profiles.values())).reshape(-1, _NUM_FEATURES)
    similarity = matrix @ matrix.T
    clusters = [[idx] for idx in range(len(languages))]
    while len(clusters) > round(math.sqrt(len(languages))):
        first, second = max(
            combinations(clusters, 2), key=lambda pair: similarity[np.ix_(*pair)].mean()
        )
        clusters.remove(second)
        first += second
    return [[languages[idx] for idx in sorted(cluster)] for cluster in clusters]


def _complete_families(
    families: Sequence[Sequence[str]], languages: list[str]
) -> list[list[str]]:
    family_by_lang = {lang: tuple(family) for family in families for lang in family}
    langs_by_family: dict[tuple[str, ...], list[str]] = {}
    for lang in languages:
        langs_by_family.setdefault(family_by_lang.get(lang, (lang,)), []).append(lang)
    return list(langs_by_family.values())


def _train_pairwise_classifiers(
    examples: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
) -> np.ndarray:
    """Train an SVM for each pair of language lists and return one row of weights per pair."""
    weight_matrix = np.zeros((len(class_pairs), _NUM_FEATURES), np.float32)
    if not class_pairs:
        return weight_matrix
    pair_labels = [
        {"contest": pair_idx, "lang": lang, "is_first": lang in positive_langs}
        for pair_idx, (positive_langs, negative_langs) in enumerate(class_pairs)
        for lang in positive_langs + negative_langs
    ]
    train_df = examples.join(
        broadcast(
            examples.sparkSession.createDataFrame(pa.Table.from_pylist(pair_labels))
        ),
        "lang",
    )
    train_df = train_df.withColumn(
        "contest", col("contest").cast("int")
    ).repartitionById(len(class_pairs), "contest")
    for pair_idx, weights in (
        train_df.groupBy("contest")
        .applyInArrow(_train_calibrated_svm, "contest int, weights binary")
        .collect()
    ):
        weight_matrix[pair_idx] = np.frombuffer(weights, np.float32)
    return weight_matrix


def _train_calibrated_svm(examples: pa.Table) -> pa.Table:
    """Estimate the Platt scaling slope on a 25% holdout, then refit the SVM on all examples and scale it."""
    order = pc.sort_indices(
        examples, [(name, "ascending") for name in ("draw", "features", "is_first")]
    ).to_numpy()
    unsorted_vectors = _get_feature_vectors(examples)
    vectors = [unsorted_vectors[row] for row in order]
    is_positive = examples["is_first"].to_numpy()[order]
    train_size = len(vectors) - len(vectors) // 4
    calibration_weights = _fit_linear_svm(
        vectors[:train_size], is_positive[:train_size]
    )
    margins = np.array(
        [
            calibration_weights[features] @ values
            for features, values in vectors[train_size:]
        ]
    )
    # Mirror the margins to force a zero intercept. Add one correct margin of 1 in case the holdout is empty.
    margins = np.append(np.where(is_positive[train_size:], margins, -margins), 1.0)
    labels = np.repeat([True, False], len(margins))
    slope, _ = fit_sigmoid(np.append(margins, -margins), labels, np.ones(len(labels)))
    weights = (max(slope, 1.0) * _fit_linear_svm(vectors, is_positive)).astype(
        np.float32
    )
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
    )


def _fit_linear_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]], is_positive: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on unit vectors and return its weights.

    See Hsieh, Chang, Lin, Keerthi and Sundararajan, "A dual coordinate descent method for large-scale linear
    SVM" (2008).
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(vectors)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    ridge = 1 / (2 * _SVM_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            features, values = vectors[row]
            gradient = (
                signs[row] * float(weights.take(features) @ values)
                - 1
                + ridge * duals[row]
            )
            step = max(-gradient / (1 + ridge), -duals[row])
            if step:
                duals[row] += step
                weights[features] += step * signs[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
