"""One-permutation MinHash document fingerprints, using only built-in Spark functions and no shuffle.

Shingles are hashed once and binned (Li, Owen and Zhang, "One permutation hashing", 2012). Empty bins are
filled as in Shrivastava, "Optimal densification for fast and accurate minwise hashing" (2017), and only
the low bits of each bin are kept (Li and König, "b-bit minwise hashing", 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rosterflow.llm.tasks import sanitize_text

SHINGLE_WORDS = 5

_DIRECT_PROBES = 8


def shingle_hashes(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Hash each shingle of lowercased words. A text that is empty or shorter than a shingle yields one hash."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(shingle_words))
            ),
        )

    return _let(
        regexp_extract_all(lower(sanitize_text(text)), lit(r"\S+"), 0), hash_shingles
    )


@dataclass(frozen=True)
class MinHash:
    """Computes and compares fingerprints of ``bins`` values with ``bits`` bits each; both must be powers of two."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words, with bits up to 32."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a full text, bit-packed into an array of longs.

        The result depends only on the set of shingles, so identical texts have identical fingerprints.
        Null, empty and blank texts all have the same fingerprint.
        """
        minima = self._bin_minima(shingle_hashes(text, self.shingle_words))
        return _let(_let(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        Corrects for random collisions, which affect one in ``2**bits`` bins. Null if either fingerprint is null.
        """
        mismatches = aggregate(
            zip_with(left, right, self._differing_values),
            lit(0),
            lambda acc, x: acc + x,
        )
        p_collision = 2.0**-self.bits
        return _let(
            (1 - mismatches / self.bins - p_collision) / (1 - p_collision),
            lambda x: when(x < 0, 0.0).otherwise(x),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash per bin, or null for an empty bin. A hash's high bits determine its bin."""
        shift = 65 - self.bins.bit_length()
        low_mask = (1 << shift) - 1
        # Add each bin's maximum value as a sentinel, so every bin has exactly one first element after sorting.
        signed_bins = sequence(
            lit(-self.bins // 2).cast("long"), lit(self.bins // 2 - 1).cast("long")
        )
        sentinels = transform(
            signed_bins, lambda bin_id: shiftleft(bin_id, shift).bitwiseOR(low_mask)
        )

        def take_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda h, i: ~shiftright(h, shift).eqNullSafe(
                    shiftright(get(ordered, i - 1), shift)
                ),
            )

        minima = _let(sort_array(concat(hashes, sentinels)), take_first_per_bin)
        return transform(minima, lambda h: when(h.bitwiseAND(low_mask) != low_mask, h))

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

        After a few direct probes, it falls back to all non-empty bins in hash order, so a value is always found.
        """
        bin_ids = sequence(lit(0), lit(self.bins - 1))

        def fill_bin(nonempty_bins: Column, bin_id: Column) -> Column:
            probes = (
                F.hash(bin_id, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_DIRECT_PROBES)
            )
            ranked = transform(
                nonempty_bins,
                lambda other: struct(xxhash64(bin_id, other), other.alias("donor")),
            )
            return coalesce(
                *(
                    get(minima, source)
                    for source in (bin_id, *probes, array_min(ranked)["donor"])
                )
            )

        return _let(
            F.filter(bin_ids, lambda bin_id: get(minima, bin_id).isNotNull()),
            lambda nonempty_bins: transform(
                bin_ids, lambda bin_id: fill_bin(nonempty_bins, bin_id)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def hash_to_low_bits(bin_id: Column) -> Column:
            # Salt with the bin id so that bins filled from the same source bin collide independently.
            return xxhash64(get(values, bin_id), bin_id).bitwiseAND(
                (1 << self.bits) - 1
            )

        def pack_word(first_bin: Column) -> Column:
            bin_ids = sequence(first_bin, first_bin + (bins_per_word - 1))
            return aggregate(
                bin_ids,
                lit(0).cast("long"),
                lambda acc, i: shiftleft(acc, self.bits).bitwiseOR(hash_to_low_bits(i)),
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)), pack_word
        )

    def _differing_values(self, left: Column, right: Column) -> Column:
        difference = left.bitwiseXOR(right)
        any_bit = reduce(
            lambda a, b: a.bitwiseOR(b),
            (shiftrightunsigned(difference, n) for n in range(self.bits)),
        )
        lsb_mask = (
            -1 if self.bits == 1 else sum(1 << bit for bit in range(0, 64, self.bits))
        )
        return bit_count(any_bit.bitwiseAND(lsb_mask))


def as_hex(words: Column | str) -> Column:
    """Format an array of longs as a lowercase hex string, with 16 digits per element."""
    return array_join(
        transform(words, lambda word: lpad(lower(F.hex(word)), 16, "0")), ""
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inside a lambda, Spark would re-evaluate it per element."""
    return get(transform(array(value), lambda bound: body(bound)), 0)
