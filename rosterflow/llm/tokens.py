"""Token counts and token ids, computed by batch encoding in Arrow UDFs.

Each task splits long texts at safe boundaries, groups the segments into batches of similar byte size, and
tokenizes only the words that are not already cached. No shuffle is required.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rosterflow.llm.arrays import (
    TOKEN_ID,
    split_balanced_ranges,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from rosterflow.llm.tasks import (
    BATCH_BYTES,
    make_batched_udf,
    broadcast_model,
    sanitize_text,
)

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_SUFFIXES = np.array(
    [int.from_bytes(chr(code).encode()[-2:]) for code in _MULTIBYTE_SPACES]
)

# Covers every boundary type. Used to check that splitting does not change a tokenizer's output.
_PROBE_TEXT = "It's  a test, e.g. of 12 345 cuts.\n\n  Ünï\u00a0 code: ΟΔΟΣ.Α\tend, \n (a.b),c \u0301x!\nlast "

_WORDS_PER_CALL = 512


def token_count(text: Column | str, tokenizer: "Tokenizer") -> Column:
    """Count the tokens in the full text, without adding special tokens. Null or empty text counts as 0.

    Only the counts are returned to the JVM. Rows are counted independently, so duplicates get the same count.
    """
    broadcast_tokenizer = broadcast_model(tokenizer)
    return make_batched_udf(
        lambda texts: broadcast_tokenizer.value.lengths(texts), "long"
    )(sanitize_text(text))


def token_ids(
    text: Column | str, tokenizer: "Tokenizer", end_id: int | None = None
) -> Column:
    """Encode the full text as a binary value of ``TOKEN_ID`` items, appending ``end_id`` if given.

    Null text is treated as empty.
    """
    broadcast_tokenizer = broadcast_model(tokenizer)
    return make_batched_udf(
        lambda texts: broadcast_tokenizer.value.ids(texts, end_id), "binary"
    )(sanitize_text(text))


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes at which a word-splitting tokenizer starts a new word.

    A boundary is a space or line feed after non-whitespace, or a comma or period after an
    ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    is_safe = np.zeros(len(data), bool)
    is_safe[1:] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_safe[1:] & (previous > 0x7F)) + 1
    suffixes = data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1]
    is_safe[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_safe[1:] |= ((current == ord(",")) | (current == ord("."))) & (
        (previous | 0x20) - np.uint8(ord("a")) < 26
    )
    return is_safe


class Tokenizer:
    """A tokenizer loaded from a ``.json`` (Hugging Face tokenizers) or ``.model`` (SentencePiece) file.

    The file is read on the driver and serialized with the job. Results match the library's on full texts,
    with its default special token handling and no truncation or padding. Texts are not split if the
    tokenizer depends on context across :func:`find_safe_boundaries`. ``memo_bytes`` limits each worker's
    cache of words and token ids; it only affects performance.
    """

    def __init__(
        self,
        path: str,
        batch_bytes: int = 2 * BATCH_BYTES,
        memo_bytes: int = 64 * 2**20,
    ) -> None:
        self._library = (_SentencePiece if path.endswith(".model") else _JsonTokenizer)(
            Path(path).read_bytes()
        )
        self._batch_bytes = batch_bytes
        self._memo_bytes = memo_bytes
        self._memo: list[tuple[pa.Array, pa.Array]] = []

    @property
    def vocabulary_size(self) -> int:
        return self._library.vocabulary_size()

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Texts must be non-null."""
        totals = np.zeros(len(texts), np.int64)
        for counts, _, _ in self._encode(texts):
            totals += counts
        return pa.array(totals)

    def ids(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return the token ids of each text as a binary value. Texts must be non-null."""
        totals = np.zeros(len(texts), np.int64)
        chunks = [np.zeros(0, TOKEN_ID)]
        for counts, ids_by_word, word_idx in self._encode(texts):
            totals += counts
            chunks.append(flatten_bytes(ids_by_word.take(word_idx))[0].view(TOKEN_ID))
        ids = np.concatenate(chunks)
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(totals), end_id)
            totals = totals + 1
        return split_bytes(ids, lengths_to_offsets(totals)).cast(pa.binary())

    def _encode(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield each batch's token counts per text, token ids per distinct word, and word dictionary indices."""
        data, offsets = flatten_bytes(texts)
        segment_offsets = self._segments(data, offsets)
        for first, stop in split_balanced_ranges(segment_offsets, self._batch_bytes):
            batch = data[segment_offsets[first] : segment_offsets[stop]]
            is_boundary = np.append(self._boundaries(batch), True)
            is_boundary[segment_offsets[first:stop] - segment_offsets[first]] = True
            word_offsets = np.flatnonzero(is_boundary)
            encoded = split_bytes(batch, word_offsets).dictionary_encode()
            ids_by_word = self._word_ids(encoded.dictionary)
            word_idx = encoded.indices.to_numpy()
            token_offsets = lengths_to_offsets(
                (pc.binary_length(ids_by_word).to_numpy() // TOKEN_ID.itemsize)[
                    word_idx
                ]
            )
            text_starts = np.searchsorted(
                word_offsets, np.clip(offsets - segment_offsets[first], 0, len(batch))
            )
            yield np.diff(token_offsets[text_starts]), ids_by_word, word_idx

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text offsets, plus a split point about every eighth of a batch within long texts."""
        step = max(2, self._batch_bytes // 8)
        split_points = [offsets]
        for text_idx in np.flatnonzero(np.diff(offsets) > step):
            for start in range(offsets[text_idx] + step, offsets[text_idx + 1], step):
                boundaries = np.flatnonzero(
                    self._boundaries(data[start - 2 : start + step])[2:]
                )
                split_points.append(start + boundaries[:1])
        return np.unique(np.concatenate(split_points))

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        return (
            find_safe_boundaries(data) if self._may_cut else np.zeros(len(data), bool)
        )

    @cached_property
    def _may_cut(self) -> bool:
        probe = pa.array(
            [
                _PROBE_TEXT
                + "".join(
                    f"a {text}  {text}, b" for text in self._library.special_strings()
                )
            ]
        )
        data, _ = flatten_bytes(probe)
        words = split_bytes(
            data, np.array([0, *np.flatnonzero(find_safe_boundaries(data)), len(data)])
        )
        unsplit_ids, split_ids = (
            flatten_bytes(self._library.encode(texts.cast(pa.string())))[0]
            for texts in (probe, words)
        )
        return np.array_equal(unsplit_ids, split_ids)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding only cache misses."""
        hit_indices, ids = [np.zeros(0, np.int32)], []
        if self._memo:
            lookup = pc.index_in(
                pa.chunked_array([cached for cached, _ in self._memo]), words
            ).combine_chunks()
            for start, (cached, cached_ids) in zip(
                lengths_to_offsets([len(cached) for cached, _ in self._memo]),
                self._memo,
            ):
                matches = lookup[start : start + len(cached)]
                hit_indices.append(matches.drop_null().to_numpy())
                ids.append(cached_ids.filter(matches.is_valid()))
        is_new = np.ones(len(words), bool)
        is_new[np.concatenate(hit_indices)] = False
        new_words = words.filter(is_new)
        new_ids = self._library.encode(new_words.cast(pa.string()))
        self._remember(new_words, new_ids)

        order = np.empty(len(words), np.int64)
        order[np.concatenate([*hit_indices, np.flatnonzero(is_new)])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([*ids, new_ids]).take(order)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words are cached first, so evict the newer half when the cache is full.
        if len(words):
            self._memo.append((words, ids))
        while (
            sum(cached.nbytes + cached_ids.nbytes for cached, cached_ids in self._memo)
            > self._memo_bytes
        ):
            del self._memo[len(self._memo) // 2 :]


class _JsonTokenizer:
    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    def vocabulary_size(self) -> int:
        definition = json.loads(self._definition)
        vocabulary = definition["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        return 1 + max([*ids, *(token["id"] for token in definition["added_tokens"])])

    def special_strings(self) -> list[str]:
        return [
            token.content for token in self._loaded.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Plain words are concatenated first, which halves encoding time."""
        is_plain = pc.match_substring_regex(texts, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        chunks = [pa.array([], pa.binary())]
        for mask, encode in (
            (is_plain, self._encode_joined),
            (~is_plain, self._encode_each),
        ):
            subset = texts.filter(mask)
            for start in range(0, len(subset), _WORDS_PER_CALL):
                chunks.append(
                    encode(
                        subset[start : start + _WORDS_PER_CALL]
                        .to_numpy(zero_copy_only=False)
                        .tolist()
                    )
                )
        order = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(chunks).take(order)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return _as_binary(
            [
                encoding.ids
                for encoding in self._loaded.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        # Each word has at least one token that marks its start or end. If the marker count equals the
        # word count, the markers identify the word boundaries.
        ids = np.array(
            self._loaded.encode_batch_fast(["".join(words)], add_special_tokens=False)[
                0
            ].ids,
            TOKEN_ID,
        )
        has_end_markers, is_marker = self._word_marks
        markers = np.flatnonzero(is_marker[ids])
        if len(markers) != len(words):
            return self._encode_each(words)
        return split_bytes(
            ids,
            (
                np.append(0, markers + 1)
                if has_end_markers
                else np.append(markers, len(ids))
            ),
        ).cast(pa.binary())

    @cached_property
    def _word_marks(self) -> tuple[bool, np.ndarray]:
        """Whether the vocabulary uses an end-of-word suffix instead of a leading space, and a mask of marker ids."""
        suffix = getattr(self._loaded.model, "end_of_word_suffix", None)
        vocabulary = self._loaded.get_vocab()
        is_marker = np.zeros(1 + max(vocabulary.values()), bool)
        for token, token_id in vocabulary.items():
            is_marker[token_id] = (
                token.endswith(suffix) if suffix else token.startswith("Ġ")
            )
        return bool(suffix), is_marker

    @cached_property
    def _loaded(self):
        import tokenizers

        # Spark allocates one core per task, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _SentencePiece:
    def __init__(self, definition: bytes) -> None:
        import sentencepiece

        self._loaded = sentencepiece.SentencePieceProcessor(model_proto=definition)

    def vocabulary_size(self) -> int:
        return self._loaded.vocab_size()

    def special_strings(self) -> list[str]:
        return []

    def encode(self, texts: pa.Array) -> pa.Array:
        return _as_binary(self._loaded.encode(texts.to_pylist(), num_threads=1))


def _as_binary(id_lists: list[list[int]]) -> pa.Array:
    list_array = pa.array(id_lists, pa.list_(pa.uint32()))
    return split_bytes(
        list_array.values.to_numpy(), list_array.offsets.to_numpy()
    ).cast(pa.binary())
