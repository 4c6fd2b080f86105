"""Tokenizes a batch of texts without creating a Python object per token.

Texts are split on ASCII whitespace, and A to Z are lowercased. Each text ends with an empty
end-of-text token, which is also the context of its first token. Words and bigrams (pairs) are keyed
by 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plotveil.llm.arrays import distinct, splitmix64


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine context and word keys into bigram keys."""
    return splitmix64(contexts) + words


class Tokens(NamedTuple):
    """Dictionary-encoded tokens.

    `words` holds the sorted distinct word keys, `codes` each token's index into `words`, and
    `lengths` the token count of each text.
    """

    words: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts given as bytes, which need not be valid UTF-8."""
        lowered = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
        # Append a space so that the split yields the empty end-of-text token.
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowered, "", " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = token_lists.flatten().view(pa.binary()).dictionary_encode()
        keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
        )
        words, inverse = distinct(keys)
        codes = inverse.take(encoded.indices.to_numpy())
        return cls(
            words, codes, token_lists.value_lengths().to_numpy().astype(np.int64)
        )

    @property
    def contexts(self) -> np.ndarray:
        """The code of each token's preceding token."""
        return np.roll(self.codes, 1)

    def pair_keys(self) -> np.ndarray:
        """Return the key of the bigram that ends at each token."""
        return pair_keys(self.words[self.contexts], self.words[self.codes])
