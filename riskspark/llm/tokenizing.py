"""Token ids of texts inside a task, from a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskspark.llm.arrays import concatenate_lists, lookup_word_ids, sizes_to_offsets

CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 256

# Steps of a tokenizer that never look across white space.
_WORD_LEVEL_NORMALISERS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "StripAccents",
    "BertNormalizer",
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# First splits that drop all white space.
_WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes texts without special tokens.

    If the tokenizer drops white space, a text's ids are those of its words in a row. Each distinct word is then
    encoded once and remembered, which is several times faster. The memory is bounded by ``CACHE_BYTES``.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _supports_per_word_encoding(json.loads(definition))
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each non-null text."""
        if not self.by_word:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = words.values.dictionary_encode()
        ids = lookup_word_ids(coded.dictionary, self._known, self._learn)
        return concatenate_lists(ids.take(coded.indices), words.offsets)

    def _learn(self, new: pa.Array) -> pa.ListArray:
        """Frequent words are met early, so a full memory simply takes no more."""
        calls = (
            self._encode_words(new[at : at + WORDS_PER_CALL])
            for at in range(0, len(new) + 1, WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(calls)
        if self._known.nbytes < CACHE_BYTES and len(new):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new, "ids": ids})]
            )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.array(encoding.ids, np.int32)
        )


def _supports_per_word_encoding(definition: dict) -> bool:
    normaliser = definition.get("normalizer")
    splitter = definition.get("pre_tokenizer")
    if not splitter:
        return False
    normalisers = normaliser.get("normalizers", [normaliser]) if normaliser else []
    first_split, *later_splits = splitter.get("pretokenizers", [splitter])
    return (
        all(
            step["type"] in _WORD_LEVEL_NORMALISERS or step == _COLLAPSE_WHITESPACE
            for step in normalisers
        )
        and (
            first_split["type"] in _WHITESPACE_PRE_TOKENIZERS
            or first_split == _WORD_SPLIT
        )
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in later_splits
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )
