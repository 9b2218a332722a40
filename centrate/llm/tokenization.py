"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from centrate.llm.arrays import binary_slices, flatten_bytes, split_batches
from centrate.llm.corpus import TEXT

TOKEN_DTYPE = np.dtype("<u4")

_BYTES_PER_BATCH = 4 << 20
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 500_000

# The first bytes of all characters that may be white space, in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file. It is sent to the executors, which need not see the file."""

    name: str
    definition: str

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Read a file from the folder, by default the one that ``TOKENIZER_DIR`` names."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name and a digest, so that counts of two different vocabularies are never added up."""
        return f"{self.name}@{sha256(self.definition.encode()).hexdigest()[:12]}"


def map_tokens(
    rows: DataFrame,
    vocabulary: Vocabulary,
    work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Give ``work`` batches of rows with the ids of all their texts, and the bounds of each text's ids.

    A null text has no ids, and no special tokens are added.
    """
    definition = rows.sparkSession.sparkContext.broadcast(vocabulary.definition)
    rule = _WordRule.of(vocabulary)

    def encode_and_work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, _BYTES_PER_BATCH):
            encoder = encoder or _Encoder(definition.value, rule)
            yield work(batch, *encoder.encode(batch[TEXT]))

    return rows.mapInArrow(encode_and_work, schema)


@dataclass(frozen=True)
class _WordRule:
    """Where a byte-level vocabulary is sure to start a new token, and how many bytes each of its tokens stands for."""

    may_start_word: np.ndarray
    token_bytes: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_WordRule | None":
        """None unless a text's ids are those of its words, each taken with the space before it."""
        parts = json.loads(vocabulary.definition)
        model = parts["model"]
        splitter = parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens", [])
        is_plain = (
            (model.get("type"), splitter.get("type")) == ("BPE", "ByteLevel")
            and splitter.get("use_regex", True)
            and not (splitter.get("add_prefix_space") or parts.get("normalizer"))
            and not any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in added
            )
            and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        )
        if not is_plain:
            return None
        sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
        sizes |= {token["id"]: len(token["content"].encode()) for token in added}
        leads = [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added),
        ]
        token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int16
        )
        return cls(~np.isin(np.arange(256), leads), token_bytes)

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """The positions of the spaces in UTF-8 text at which a new token is sure to start."""
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return spaces[self.may_start_word[data[spaces + 1]]]


class _Encoder:
    """Encodes each distinct word of a task once, where the vocabulary allows that, and whole texts otherwise."""

    def __init__(self, definition: str, rule: _WordRule | None):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._rule = rule
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = flatten_bytes(texts)
        if self._rule is None:
            return self._ids_of(data, text_bounds)
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[self._rule.word_starts(data)] = is_bound[text_bounds] = True
        word_bounds = np.flatnonzero(is_bound)
        ids, id_bounds = flatten_bytes(
            self._looked_up(binary_slices(data, word_bounds))
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_bounds[word_bounds.searchsorted(text_bounds)] // TOKEN_DTYPE.itemsize,
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Numbering the remembered words first leaves the new ones at the dictionary's end."""
        n_known = min(len(self._words), _MAX_CACHED_WORDS)
        numbered = pa.concat_arrays([self._words[:n_known], words]).dictionary_encode()
        self._words = numbered.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:n_known], self._encoded(self._words[n_known:])]
        )
        return self._ids.take(numbered.indices[n_known:])

    def _encoded(self, words: pa.Array) -> pa.Array:
        """A call costs as much as a word does, so words are joined, and their ids parted by their sizes in bytes."""
        data, bounds = flatten_bytes(words)
        may_follow = np.isin(bounds[:-1], self._rule.word_starts(data)) & (
            np.diff(bounds) > 1
        )
        may_follow[::_WORDS_PER_CALL] = False
        ids, _ = self._ids_of(data, np.append(bounds[:-1][~may_follow], len(data)))
        return binary_slices(
            ids,
            np.append(0, np.cumsum(self._rule.token_bytes[ids])).searchsorted(bounds),
        )

    def _ids_of(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.empty(0, TOKEN_DTYPE)]
        for start, end in pairwise(bounds):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [str(data[start:end], "utf-8")], add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, TOKEN_DTYPE))
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])
