"""Tokenize a batch of texts into a flat array of token IDs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filinglake.llm.ragged import lengths_to_offsets

ASCII_WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` has the tokens ``ids[bounds[i]:bounds[i + 1]]``, indexing ``vocabulary``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def terminated(self) -> tuple[np.ndarray, np.ndarray]:
        """Append a unique sentinel, greater than any token ID, to each text and return the IDs and updated offsets."""
        text_indices = np.arange(len(self.bounds))
        token_ids = np.insert(
            self.ids.astype(np.int64),
            self.bounds[1:],
            len(self.vocabulary) + text_indices[:-1],
        )
        return token_ids, self.bounds + text_indices


def tokenize_texts(
    texts: list[bytes], separators: bytes = ASCII_WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split UTF-8 texts on runs of the ASCII ``separators``. ``lower`` lowercases ASCII letters only."""
    joined = separators[:1].join([*texts, b""])
    joined = joined.lower() if lower else joined
    token_mask = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(encoded.indices.to_numpy(), text_offsets, encoded.dictionary)
