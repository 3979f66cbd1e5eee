"""Encode batches of texts with a tokenizer from the ``tokenizers`` library, without adding special tokens."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakewright.llm.batches import to_list_array, lengths_to_offsets, split_words
from lakewright.llm.tokens import ID_TYPE, CachedPieceEncoder

WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes each text in full, using a tokenizer loaded from its JSON definition."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word only once and caches the result.

    The ids match those of :class:`TextEncoder` provided the tokenizer drops whitespace and splits both on whitespace
    and wherever punctuation follows a letter.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        added_token_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.marks = set(string.punctuation) - set(added_token_chars)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.has_word_ends = bool(suffix)
        self.memo = CachedPieceEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        return self.memo.encode(
            *split_words(_insert_space_before_punctuation(texts, self.marks))
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort([not word.isalpha() for word in words], kind="stable")
        alphabetic_first = np.array(words, object)[order].tolist()
        batches = (
            alphabetic_first[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        ids, counts = map(np.concatenate, zip(*map(self._encode_at_once, batches)))
        ids_per_word = to_list_array(ids, lengths_to_offsets(counts)).take(
            np.argsort(order)
        )
        return ids_per_word.values.to_numpy(), np.diff(ids_per_word.offsets)

    def _encode_at_once(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, skipping offset tracking when each word has exactly one end-of-word token."""
        if self.has_word_ends and "".join(words).isalpha():
            [encoding] = self.tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            if len(word_ends := np.flatnonzero(self.ends_word[ids])) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


def _insert_space_before_punctuation(
    texts: pa.Array, punctuation: set[str]
) -> pa.Array:
    """Insert a space before each of the ASCII ``punctuation`` characters that follows an ASCII letter."""
    encoded = texts.cast(pa.binary()).to_pylist()
    joined = b"".join(encoded)
    offsets = lengths_to_offsets([len(text) for text in encoded])

    def is_in(characters: Iterable[str]) -> np.ndarray:
        return np.frombuffer(
            joined.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )

    insert_positions = (
        np.flatnonzero(is_in(string.ascii_letters)[:-1] & is_in(punctuation)[1:]) + 1
    )
    spaced = np.insert(np.frombuffer(joined, np.uint8), insert_positions, ord(" "))
    shifted_offsets = (offsets + np.searchsorted(insert_positions, offsets)).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(shifted_offsets), pa.py_buffer(spaced)
    )
