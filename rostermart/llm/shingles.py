"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rostermart.llm.arrays import sorted_distinct

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    `shingle_size` words yields a single shingle, and a null or blank text yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    doc_offsets = np.concatenate([[0], np.cumsum(is_word)])[
        tokens.offsets.to_numpy()
    ].tolist()
    encoded_tokens = tokens.flatten().dictionary_encode()
    vocabulary = encoded_tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = vocab_hashes[encoded_tokens.indices.to_numpy()[is_word]]
    shingle_hashes = _hash_shingles(word_hashes, shingle_size)

    def get_shingles(start: int, end: int) -> np.ndarray:
        return (
            shingle_hashes[start : end - shingle_size + 1]
            if end - start >= shingle_size
            else _hash_shingles(word_hashes[start:end], end - start)
        )

    return [
        sorted_distinct(get_shingles(start, end))
        for start, end in zip(doc_offsets, doc_offsets[1:])
    ]


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    state = word_hashes
    for offset in range(1, shingle_size):
        state = state[:-1] * _HASH_MULTIPLIER
        state = (state ^ (state >> 32)) * _HASH_MULTIPLIER + word_hashes[offset:]
    return state.view(np.int64)
