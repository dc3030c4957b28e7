"""Fixed-width bit packing of unsigned integers, least significant bit first."""

import numpy as np

from rosterflow.llm.arrays import TOKEN_ID


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every token id in a vocabulary."""
    if not 0 < vocabulary_size <= 2**32:
        raise ValueError("A vocabulary has between 1 and 2**32 ids.")
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack values below ``2**bit_width``, zero-padding the last byte."""
    if bit_width in (8, 16, 32):
        return values.astype(f"<u{bit_width // 8}").tobytes()
    bit_matrix = np.unpackbits(
        values.astype(TOKEN_ID).view(np.uint8).reshape(-1, 4), 1, bit_width, "little"
    )
    return np.packbits(bit_matrix, bitorder="little").tobytes()


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values from ``packed``."""
    if bit_width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bit_width // 8}", count).astype(TOKEN_ID)
    # Each value fits within the 64-bit word that starts at its first byte.
    words = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=1)
    bit_offsets = np.arange(count, dtype=np.uint64) * np.uint64(bit_width)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**bit_width - 1)).astype(
        TOKEN_ID
    )
