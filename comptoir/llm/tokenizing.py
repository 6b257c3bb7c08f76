"""Batch text encoding with a ``tokenizers`` file, tokenizing each distinct word only once."""

import json
import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from comptoir.llm.arrays import Ragged, lengths_to_offsets
from comptoir.llm.tasks import resident
from comptoir.llm.words import between

# Maximum number of words cached per Python worker, at about 25 bytes per word.
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 512
# Options for ``map_batches`` and ``map_partitions`` in tasks that use :func:`encoder_for`.
ENCODING_TASK_OPTIONS = {"batch_bytes": 2**21, "keep_resident": True}

# Normalizers and split pattern of word-level BPE tokenizers that never cross word boundaries.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Text limited to ASCII and these letters is already NFC and can be lowercased per character.
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_NOT_LATIN = rf"[^\t\n\r -~{_LATIN_LETTERS}]"
# Equivalent of ``_WORD_SPLIT`` for such text, with a NUL character as the word delimiter.
_LATIN_SPLIT = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN_LETTERS}]+|[0-9\0]|[^\s{_LATIN_LETTERS}0-9\0]+"
)
# UTF-8 lead bytes of whitespace characters, plus the control characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_SEPARATOR = " ~"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. It only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def get_component_steps(component: dict | None) -> list[dict]:
    """Return the steps of a tokenizer's normalizer or pre-tokenizer."""
    if component and component["type"] == "Sequence":
        return component.get("normalizers") or component.get("pretokenizers") or []
    return [component] if component else []


def encodes_words_independently(config: dict) -> bool:
    """Check whether a tokenizer is known to encode each word independently of its context."""
    steps = get_component_steps(config["pre_tokenizer"])
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_component_steps(config["normalizer"])
        )
        and all(s == _WORD_SPLIT or s["type"] == "ByteLevel" for s in steps)
        and any(s == _WORD_SPLIT or s["use_regex"] for s in steps)
        and not any(s.get("add_prefix_space") for s in steps)
        and not config["model"].get("dropout")
        and not any(
            " " in token["content"]
            or any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in config["added_tokens"]
        )
    )


def _splits_lower_case_words(config: dict) -> bool:
    """Check whether a word-level tokenizer applies only Lowercase, ``_WORD_SPLIT`` and ByteLevel."""
    steps = get_component_steps(config["pre_tokenizer"])
    return (
        {"type": "Lowercase"} in get_component_steps(config["normalizer"])
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and not steps[1]["use_regex"]
    )


class WordCache:
    """Append-only Arrow cache of packed token ids for short words, with no per-word objects."""

    def __init__(self, capacity: int = WORD_CACHE_SIZE):
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, returning null for cache misses."""
        # Build the hash table on the batch, which is the smaller side.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        return self._ids.take(pa.array(cache_indices, mask=cache_indices < 0))

    def learn(self, words: pa.Array, ids: pa.Array) -> None:
        """Add new short words to the cache until it reaches capacity."""
        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_LENGTH)
        if len(
            indices := pc.indices_nonzero(is_cacheable)[: self._capacity - len(self)]
        ):
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._ids = pa.concat_arrays([self._ids, ids.take(indices)])


class Encoder:
    """Batch equivalent of ``encode(text, add_special_tokens=False)``, untruncated and unpadded."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_count = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.uint16 if self.id_count <= 2**16 else np.uint32
        self._remembered = WordCache()
        self._separator = self.encode_plainly([_SEPARATOR]).values

        config = json.loads(self.tokenizer.to_str())
        self._wordwise = (
            encodes_words_independently(config) and len(self._separator) == 1
        )
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            list(set(string.punctuation.encode()).difference(b"'", *added_tokens))
        ] = True

        self._spelling = None
        if self._wordwise and _splits_lower_case_words(config):
            letters = re.findall(
                f"[{_LATIN_LETTERS}]", bytes(range(256)).decode("latin-1")
            )
            pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = [
                pre_tokenize(c)[0][0] if c in letters else c
                for c in map(chr, range(256))
            ]
            self._not_latin = "|".join(
                [_NOT_LATIN, *(re.escape(t.decode()) for t in added_tokens)]
            )

    def encode_plainly(self, texts: list[str]) -> Ragged:
        """Encode texts directly with the underlying tokenizer, bypassing the word cache."""
        token_ids = [
            enc.ids
            for enc in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return self._packed(token_ids)

    def _packed(self, token_ids: list[list[int]]) -> Ragged:
        offsets = lengths_to_offsets(
            np.fromiter(map(len, token_ids), np.int64, len(token_ids))
        )
        return Ragged(
            np.fromiter(chain.from_iterable(token_ids), self.dtype, offsets[-1]),
            offsets,
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a byte mask marking the space before each word."""
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = (data[:-1] == ord(" ")) & self._begins_word.take(data[1:])
        return is_start

    def _encode_spaced(self, words: list[str]) -> Ragged:
        """Encode space-prefixed words as a single text, which is faster than one by one."""
        ids = self.encode_plainly([_SEPARATOR.join(words) + _SEPARATOR]).values
        is_separator = ids == self._separator[0]
        if np.count_nonzero(is_separator) != len(words):
            return self.encode_plainly(words)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return Ragged(ids[~is_separator], np.append(0, ends))

    def _encode_latin(self, words: list[str]) -> Ragged:
        """Encode Latin words directly with the tokenizer model to avoid costly offset tracking."""
        pre_tokenized = " ".join(_LATIN_SPLIT.findall("\0".join(words).lower()))
        byte_text = pre_tokenized.translate(self._spelling)
        tokenize = self.tokenizer.model.tokenize
        token_ids = [
            [token.id for pre_token in word.split() for token in tokenize(pre_token)]
            for word in byte_text.split("\0")
        ]
        return self._packed(token_ids)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode a non-empty array of uncached words into packed token ids."""
        content = Ragged.from_bytes(words)
        has_prefix_space = self.word_starts(content.values)[content.offsets[:-1]] & (
            content.lengths > 1
        )
        needs_fallback = np.ones(len(words), bool)
        if self._spelling:
            needs_fallback = np.asarray(
                pc.match_substring_regex(words.view(pa.string()), self._not_latin)
            )
        strategies = (
            (~needs_fallback, self._encode_latin),
            (needs_fallback & has_prefix_space, self._encode_spaced),
            (needs_fallback & ~has_prefix_space, self.encode_plainly),
        )
        encoded = []
        for mask, encode in strategies:
            selected = words.filter(mask).view(pa.string())
            for start in range(0, len(selected), WORDS_PER_CALL):
                batch = selected.slice(start, WORDS_PER_CALL).to_numpy(
                    zero_copy_only=False
                )
                encoded.append(encode(batch.tolist()).to_bytes())
        input_indices = np.concatenate([np.flatnonzero(mask) for mask, _ in strategies])
        return pa.concat_arrays(encoded).take(np.argsort(input_indices, kind="stable"))

    def _encode_distinct(self, distinct_words: pa.Array) -> Ragged:
        ids = self._remembered.recall(distinct_words)
        if ids.null_count:
            uncached_words = distinct_words.filter(ids.is_null())
            new_ids = self._encode_new(uncached_words)
            self._remembered.learn(uncached_words, new_ids)
            ids = pc.replace_with_mask(ids, ids.is_null(), new_ids)
        return Ragged.from_bytes(ids, self.dtype)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode UTF-8 texts into token ids."""
        if not self._wordwise:
            return self.encode_plainly(texts.to_bytes().view(pa.string()).to_pylist())
        data = texts.values
        is_boundary = np.append(self.word_starts(data), True)
        is_boundary[1:-1] |= between(data[:-1] | 32, "a", "z") & self._ends_word.take(
            data[1:]
        )
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = Ragged(data, bounds).to_bytes().dictionary_encode()
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        return Ragged(ids.values, ids.offsets[np.searchsorted(bounds, texts.offsets)])


@resident
def encoder_for(definition: str) -> Encoder:
    """Return this process's shared encoder, whose word cache is reused across tasks."""
    return Encoder(definition)
