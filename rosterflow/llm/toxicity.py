"""Toxic passage detection using maximal scoring segments over word log-odds.

A word's log-odds compare its toxic and clean document frequencies under a mixture of two Dirichlet
priors: nearly all words follow the base rate, and a few strongly indicate toxicity. A word that appears in
one or two toxic documents by chance therefore scores near zero. Segment scores are tested against the
length-adjusted extreme value distribution of clean documents, and their summed evidence is calibrated to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    dense_rank,
    explode,
    expr,
    lit,
    log1p,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.window import Window

from rosterflow.llm.arrays import split_balanced_ranges, split_bytes, flatten_bytes
from rosterflow.llm.learning import fit_sigmoid, sample_per_label, sigmoid
from rosterflow.llm.minhash import shingle_hashes
from rosterflow.llm.segments import ExtremeValues, Segment, find_maximal_segments
from rosterflow.llm.tasks import (
    make_batched_udf,
    iter_with_memory_release,
    broadcast_model,
    sanitize_text,
)
from rosterflow.storage import materialize

# Words are also counted by prefix, so unseen word forms score like others with the same stem.
_STEM_LENGTHS = (4, 5, 6, 7)
# Prior fraction of words that indicate toxicity. Their Dirichlet prior is (_INDICATIVE_RATIO, 1).
_MIN_INDICATIVE_SHARE = 0.002
_INDICATIVE_RATIO = 4
# Log-odds of a neutral word: about 2% of the words in a toxic passage are insults.
_NEUTRAL_LOG_ODDS = math.log(1 - 0.02)
# Word occurrences are bursty, so a repeat within this many words is not new evidence.
_BURST_WORDS = 50
# Lower-scoring segments are mostly words that appeared in two toxic documents by chance.
_MIN_SEGMENT_SCORE = 1.5

# Splitting text into words uses about 30x the input size in memory.
_BATCH_BYTES = 2 * 2**20

_SCAN_SCHEMA = "label boolean, weight double, words long, scores array<double>"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


class _Words(NamedTuple):
    """Dictionary-encoded words (lowercased alphanumeric runs) for a batch of texts."""

    distinct: pa.Array
    numbers: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        """Split texts into words. ``numbers`` index ``distinct``; ``starts`` and ``ends`` are per-text code point offsets."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        )
        is_word = np.strings.isalnum(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<U1")
        )
        bounds = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        words = split_bytes(data, np.append(0, char_offsets[bounds]))[1::2].cast(
            pa.large_string()
        )
        encoded = pc.utf8_lower(words).dictionary_encode()
        text_starts = np.searchsorted(char_offsets, offsets)
        text_offsets = np.searchsorted(bounds[::2], text_starts)
        base_offsets = np.repeat(text_starts[:-1] + 1, np.diff(text_offsets))
        distinct = encoded.dictionary.cast(pa.string())
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            text_offsets,
            bounds[::2] - base_offsets,
            bounds[1::2] - base_offsets,
        )

    def text_numbers(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )

    def keys(self) -> Iterator[pa.Array]:
        """Yield the lexicon keys: the distinct words, then their stems at each length (null if a word is too short)."""
        yield self.distinct
        lengths = pc.utf8_length(self.distinct)
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, length), "-", ""
            )
            yield pc.if_else(pc.greater(lengths, length), stems, None)


@dataclass(frozen=True)
class _Lexicon:
    """Toxic and clean document frequencies per key, and the overall toxic fraction of the counts."""

    keys: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def segments(
        self, words: _Words, held_out_label: bool | None = None
    ) -> Iterator[list[Segment]]:
        """Yield each text's segments that score at least ``_MIN_SEGMENT_SCORE``.

        For training texts, pass their label as ``held_out_label`` to get leave-one-out scores.
        """
        key_idx = (
            pc.index_in(pa.concat_arrays(list(words.keys())), self.keys)
            .fill_null(-1)
            .to_numpy()
        )
        toxic = self.toxic - (held_out_label is True)
        clean = self.clean - (held_out_label is False)
        key_scores = np.append(self._log_odds(toxic.clip(0), clean.clip(0)), 0.0)
        scores = (
            key_scores[key_idx]
            .reshape(1 + len(_STEM_LENGTHS), -1)
            .max(axis=0)[words.numbers]
        )

        positive_idx = np.flatnonzero(scores > 0)
        positive_idx = positive_idx[
            np.argsort(words.numbers[positive_idx], kind="stable")
        ]
        is_repeat = (np.diff(words.numbers[positive_idx]) == 0) & (
            np.diff(words.text_numbers()[positive_idx]) == 0
        )
        scores[
            positive_idx[1:][is_repeat & (np.diff(positive_idx) <= _BURST_WORDS)]
        ] = 0
        scores += _NEUTRAL_LOG_ODDS
        for first, stop in pairwise(words.text_offsets):
            yield [
                segment
                for segment in find_maximal_segments(scores[first:stop])
                if segment.score >= _MIN_SEGMENT_SCORE
            ]

    def _log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Compute the posterior log-odds that a new document containing each key is toxic, relative to the base rate."""
        base_rate = self.toxic_share
        log_fact = self._log_factorials
        loglik_indicative = (
            log_fact[toxic + _INDICATIVE_RATIO - 1]
            + log_fact[clean]
            - log_fact[toxic + clean + _INDICATIVE_RATIO]
        )
        loglik_neutral = toxic * math.log(base_rate) + clean * math.log(1 - base_rate)
        p_indicative = sigmoid(
            math.log(
                _INDICATIVE_RATIO * _MIN_INDICATIVE_SHARE / (1 - _MIN_INDICATIVE_SHARE)
            )
            + loglik_indicative
            - loglik_neutral
        )
        p_toxic = (
            p_indicative
            * (toxic + _INDICATIVE_RATIO)
            / (toxic + clean + _INDICATIVE_RATIO + 1)
            + (1 - p_indicative) * base_rate
        )
        return np.log(p_toxic / (1 - p_toxic)) - math.log(base_rate / (1 - base_rate))

    @cached_property
    def _log_factorials(self) -> np.ndarray:
        return np.append(
            0.0,
            np.cumsum(
                np.log(
                    np.arange(
                        1,
                        (self.toxic + self.clean).max(initial=0)
                        + _INDICATIVE_RATIO
                        + 1,
                    )
                )
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: _Lexicon
    extremes: ExtremeValues
    slope: float
    intercept: float

    def assess(self, text: Column | str, max_p_value: float = 0.05) -> Column:
        """Return a struct of ``score`` (the probability that the full text is toxic) and significant ``passages``.

        Each passage has zero-based ``start`` and ``end`` code point offsets, ``log_odds``, and a ``p_value``: the
        probability that a clean text of the same length has a passage scoring at least as high. Null or empty
        text gets no passages and the lowest score. Identical texts get identical results.
        """
        broadcast = broadcast_model(self)
        assess_udf = make_batched_udf(
            lambda texts: broadcast.value.assess_texts(texts, max_p_value),
            _ASSESSMENT_SCHEMA,
            _BATCH_BYTES,
        )
        return assess_udf(sanitize_text(text))

    def assess_texts(self, texts: pa.Array, max_p_value: float = 0.05) -> pa.Array:
        words = _Words.of(texts)
        evidence = np.zeros(len(texts))
        passages = []
        for text_idx, segments in enumerate(self.lexicon.segments(words)):
            first, stop = words.text_offsets[text_idx : text_idx + 2]
            surprisals = (
                self.extremes.surprise(
                    (segment.score for segment in segments), stop - first
                )
                if segments
                else []
            )
            evidence[text_idx] = sum(surprisals)
            passages.append(
                [
                    (
                        words.starts[first + start],
                        words.ends[first + end - 1],
                        score,
                        math.exp(-surprisal),
                    )
                    for (start, end, score), surprisal in zip(segments, surprisals)
                    if math.exp(-surprisal) <= max_p_value
                ]
            )
        scores = pa.array(sigmoid(self.slope * np.log1p(evidence) + self.intercept))
        return pa.StructArray.from_arrays(
            [scores, pa.array(passages, pa.list_(_PASSAGE_TYPE))], ["score", "passages"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_keys: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs``, joined on ``doc_id`` to the ``toxic`` flag (1 or 0) in ``labels``.

    At most ``max_examples`` labels per class are used, so they can be broadcast and no text is shuffled.
    The model keeps the ``max_keys`` words and stems most associated with toxicity, and is calibrated on
    the same examples using leave-one-out counts.

    Null and unmatched labels are ignored. A document with both labels counts toward both classes.
    Duplicates and near duplicates count roughly once. Without toxic examples, no text scores above 0.5.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    lexicon = _fit_lexicon(examples, max_keys)
    scored = materialize(
        examples.mapInArrow(partial(_scan, broadcast_model(lexicon)), _SCAN_SCHEMA)
    )
    excess = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + score - _MIN_SEGMENT_SCORE
    )
    # Sum as decimals so the result does not depend on row order.
    totals = scored.filter("NOT label").agg(
        *map(F.sum, ("words", size("scores"), excess.cast("decimal(20,6)")))
    )
    null_distribution = ExtremeValues.fit(
        _MIN_SEGMENT_SCORE, *(float(total or 0) for total in totals.first())
    )

    @arrow_udf("double")
    def compute_evidence(scores: pa.Array, word_counts: pa.Array) -> pa.Array:
        rows = zip(scores.to_pylist(), word_counts.to_pylist())
        return pa.array(
            [null_distribution.surprise(*row).sum() for row in rows], pa.float64()
        )

    calibration = scored.select(
        log1p(compute_evidence("scores", "words")).alias("evidence"), "label", "weight"
    ).toArrow()
    calibration = calibration.sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        *fit_sigmoid(*(column.to_numpy() for column in calibration.columns)),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(model.assess("text")["score"] < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``label``, ``weight`` and ``text`` for a bounded, approximately deduplicated sample.

    Without deduplication, every rare word in a heavily duplicated toxic text would look like an insult.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    sampled_labels = sample_per_label(labels, "doc_id", max_examples)
    sample = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            "weight",
            sanitize_text("text").alias("text"),
            shingle_hashes("text").alias("hashes"),
        )
        .withColumns(
            {
                "whole": xxhash64("hashes"),
                "least": array_min("hashes"),
                "greatest": array_max("hashes"),
            }
        )
        .drop("hashes")
    )
    # Near duplicates usually share their min or max shingle hash, but so can texts with just one line in common.
    deduplicated = sample.drop("text")
    for signature, max_docs in {"whole": 1, "least": 2, "greatest": 2}.items():
        rank = dense_rank().over(
            Window.partitionBy("label", signature).orderBy("doc_id")
        )
        deduplicated = deduplicated.withColumn("place", rank).filter(
            col("place") <= max_docs
        )
    deduplicated = materialize(deduplicated.select("doc_id", "label"))
    return sample.join(F.broadcast(deduplicated), ["doc_id", "label"], "semi").select(
        "label", "weight", "text"
    )


def _fit_lexicon(examples: DataFrame, max_keys: int) -> _Lexicon:
    partial_counts = examples.mapInArrow(
        _count_words, "key string, toxic long, clean long"
    )
    word_counts = materialize(
        partial_counts.groupBy("key").sum().toDF(*partial_counts.columns)
    )
    toxic, clean = (
        total or 0 for total in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = (toxic + 1) / (toxic + clean + 2)
    doc_freq = col("toxic") + col("clean")
    association = (col("toxic") - base_rate * doc_freq) / sqrt(doc_freq)
    top_keys = (
        word_counts.union(_count_stems(word_counts))
        .filter(association > 0)
        .orderBy(association.desc(), "key")
        .limit(max_keys)
        .toArrow()
    )
    return _Lexicon(
        top_keys["key"].combine_chunks(),
        top_keys["toxic"].to_numpy(),
        top_keys["clean"].to_numpy(),
        base_rate,
    )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate counts by stem. The most toxic word counts once, since one insult is weak evidence for its prefix."""
    stems = array(
        *(
            expr(f"IF(length(key) > {n}, concat(left(key, {n}), '-'), NULL)")
            for n in _STEM_LENGTHS
        )
    )
    return (
        word_counts.withColumn("key", explode(array_compact(stems)))
        .groupBy("key")
        .agg(expr("sum(toxic) - greatest(max(toxic) - 1, 0)"), F.sum("clean"))
    )


def _iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.RecordBatch, _Words]]:
    """Yield ``(label, rows, words)`` for size-bounded, single-label slices of the examples."""
    for batch in iter_with_memory_release(batches):
        for label in (False, True):
            rows = batch.filter(pc.equal(batch["label"], label))
            for first, stop in split_balanced_ranges(
                flatten_bytes(rows["text"])[1], _BATCH_BYTES
            ):
                yield label, rows[first:stop], _Words.of(rows["text"][first:stop])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, _, words in _iter_labelled_words(batches):
        word_doc_pairs = np.sort(
            words.numbers.astype(np.int64) << 32 | words.text_numbers()
        )
        doc_freq = np.bincount(
            word_doc_pairs[np.diff(word_doc_pairs, prepend=-1) > 0] >> 32
        )
        yield pa.record_batch(
            {
                "key": words.distinct,
                "toxic": doc_freq * label,
                "clean": doc_freq * (not label),
            }
        )


def _scan(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for label, rows, words in _iter_labelled_words(batches):
        scores = [
            [segment.score for segment in segments]
            for segments in lexicon.value.segments(words, label)
        ]
        rows = rows.select(["label", "weight"]).append_column(
            "words", pa.array(np.diff(words.text_offsets))
        )
        yield rows.append_column("scores", pa.array(scores, pa.list_(pa.float64())))
