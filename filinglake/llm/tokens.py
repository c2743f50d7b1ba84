"""Encode texts as token IDs with a pretrained tokenizer."""

import re
import struct

import numpy as np
from tokenizers import Tokenizer

from filinglake.llm.ragged import lengths_to_offsets, expand_ranges
from filinglake.llm.words import tokenize_texts

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 300_000

LATIN_LETTERS = "".join(letter for letter in map(chr, range(0x100)) if letter.isalpha())
TRAILING_PUNCTUATION = ".,;:!?#$%&*"
PLAIN_WORD_PATTERN = re.compile(f"([{LATIN_LETTERS}]+)([{TRAILING_PUNCTUATION}]*)")

# Probe texts used to check that each fast path produces the same IDs as the tokenizer.
WHITESPACE_PROBE_TEXT = (
    " It's  a test,\tof New York\n\nin 12 345 parts (a) . . don 't\r\n\v\fÉté ́x 東京 "
)
PLAIN_WORD_PROBE_TEXT = (
    f"{LATIN_LETTERS} camelCase UPPERlower a{TRAILING_PUNCTUATION} "
    + " ".join(f"It{m}" for m in TRAILING_PUNCTUATION)
)


class TextEncoder:
    """Produces the same IDs as ``Tokenizer.encode`` without special tokens, several times faster where possible.

    If the tokenizer discards whitespace and encodes words independently, each word is encoded once and cached. If it
    also preprocesses plain words character by character, those words are passed directly to its model. Any other
    tokenizer falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        per_word_ids = b"".join(
            self._encode_whole(word.decode())
            for word in WHITESPACE_PROBE_TEXT.encode().split()
        )
        self.by_word = per_word_ids == self._encode_whole(WHITESPACE_PROBE_TEXT)
        self.spelling = self._learn_spelling()
        if any(
            self._encode_word(word.encode()) != self._encode_whole(word)
            for word in PLAIN_WORD_PROBE_TEXT.split()
        ):
            self.spelling, self.known = None, {}

    def __reduce__(self):
        """Pickle only the tokenizer definition for broadcast. A job's tasks in one process then share the word cache."""
        return type(self), (self.definition,)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token IDs of each UTF-8 text, packed as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [self._encode_whole(text.decode(errors="replace")) for text in texts]
        words = tokenize_texts(texts)
        distinct_words = words.distinct()
        encoded = [
            ids or self._remembered(word)
            for word, ids in zip(distinct_words, map(self.known.get, distinct_words))
        ]
        # Evict the newest entries first, since common words tend to be cached early.
        while len(self.known) > MAX_CACHED_WORDS:
            self.known.popitem()

        token_counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_ID_DTYPE.itemsize
        )
        lengths = token_counts[words.ids]
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)[
            expand_ranges(lengths_to_offsets(token_counts)[words.ids], lengths)
        ]
        return [
            text_ids.tobytes()
            for text_ids in np.split(
                ids, lengths_to_offsets(lengths)[words.bounds[1:-1]]
            )
        ]

    def _remembered(self, word: bytes) -> bytes:
        if word not in self.known:
            self.known[word] = self._encode_word(word)
        return self.known[word]

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = self.spelling and PLAIN_WORD_PATTERN.fullmatch(text)
        if not plain_match:
            return self._encode_whole(text)
        letters, punctuation = plain_match.groups()
        if punctuation:
            return self._remembered(letters.encode()) + self._remembered(
                punctuation.encode()
            )
        return _ids_to_bytes(
            [
                token.id
                for token in self.model.tokenize(letters.translate(self.spelling))
            ]
        )

    def _encode_whole(self, text: str) -> bytes:
        return _ids_to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn_spelling(self) -> dict[int, str] | None:
        """Build a translation table from each letter to its normalized, pre-tokenized form.

        Return None if there is no pre-tokenizer or a plain word could contain one of the added tokens.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            not token.content.strip(LATIN_LETTERS + TRAILING_PUNCTUATION)
            for token in added_tokens
        ):
            return None
        normalize = str if normalizer is None else normalizer.normalize_str
        return {
            ord(letter): "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalize(letter))
            )
            for letter in LATIN_LETTERS
        }


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
