"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from wattledger.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_python_strings,
    text_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# Encoding batch size. Larger batches have a higher proportion of duplicate words.
ENCODING_BYTES = 4 << 20

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves. Alternatives
# that need no lookahead are grouped so the regex engine can try them in a single step.
_SPLIT_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# True for bytes that cannot end a UTF-8 whitespace character. The highest whitespace is U+3000.
_ENDS_WORD = np.ones(256, bool)
_ENDS_WORD[
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()]
] = False


class SharedTokenizer:
    """A tokenizer that is broadcast to executors. Only the driver needs access to its file.

    The file defaults to `DEFAULT_FILE` in the folder named by `TOKENIZER_DIR`. No special tokens are
    added, and any that appear in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
        self._definition = spark.sparkContext.broadcast(file.read_text("utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as uint32 token ids, without truncation."""
        return _get_encoder(self._definition.value).encode_all(to_python_strings(texts))


class Encoder:
    """Produces the same ids as `tokenizers`, using the much faster `tiktoken` where equivalent."""

    def __init__(self, definition: str):
        self._definition = definition
        parsed = json.loads(definition)
        self._fast = _to_tiktoken_encoding(parsed)
        self._token_bytes = (
            _token_lengths(parsed["model"]["vocab"]) if self._fast else None
        )
        self._general = None

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """Encode a batch of texts. With byte-level BPE, each distinct word is encoded only once."""
        if not self._fast:
            return pa.array(
                [self.encode(text) for text in texts], pa.list_(pa.uint32())
            )
        words, word_offsets = _split_words(pa.array(texts, pa.large_string()))
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        if self._fast:
            try:
                return self._fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive spaces, so fall back.
                pass
        return np.array(
            self._tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode adjacent words that cannot merge in one call, then split the ids by byte length."""
        data, offsets = text_bytes(words)
        boundaries = offsets[1:-1]
        chunks = np.split(data, boundaries[~_is_word_boundary(data, boundaries)])
        ids = np.concatenate(
            [self.encode(chunk.tobytes().decode()) for chunk in chunks]
        )
        return to_list_array(
            ids, np.diff(sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets))
        )

    def _tokenizer(self) -> tokenizers.Tokenizer:
        if self._general is None:
            self._general = tokenizers.Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = True
            self._general.no_truncation()
            self._general.no_padding()
        return self._general


def _is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions where a space follows a word. The split pattern never spans or looks past one."""
    return (data[positions] == ord(" ")) & _ENDS_WORD[data[positions - 1]]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable words. Return them with each text's word offset."""
    data, offsets = text_bytes(texts)
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = _is_word_boundary(data, spaces)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, boundaries.searchsorted(offsets)


def _token_lengths(vocabulary: dict[str, int]) -> np.ndarray:
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert to `tiktoken` if the tokenizer is byte-level BPE with ids in merge order, else None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or not all(token["special"] for token in definition.get("added_tokens", []))
    ):
        return None

    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or any(
        vocab[a] >= vocab[b] for a, b in zip(merged, merged[1:])
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
    # With no special tokens, the search for them stops at every byte. This dummy is never allowed.
    dummy_tokens = {"<|unused|>": max(vocab.values()) + 1}
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dummy_tokens
    )
