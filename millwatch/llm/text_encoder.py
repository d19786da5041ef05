"""Batch text encoding that produces the same token IDs as the `tokenizers` library."""

import json
import re
from collections.abc import Sequence
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millwatch.llm.arrays import Ragged, lengths_to_offsets
from millwatch.llm.words import WordCache, utf8_bytes, dictionary_encode_words

# Tokenizer steps that never cross whitespace boundaries. The pre-tokenizers also drop whitespace.
_WORD_LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase", "StripAccents")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LETTER_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_PRE_TOKENIZERS = [
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    _LETTER_SPLIT_PRE_TOKENIZER,
]

# Common trailing punctuation.
_PUNCTUATION = ".,;:!?"

# Words are encoded in batches, with this uncommon separator after each word.
_SEPARATOR = "~"
_WORDS_PER_CALL = 64


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    first, *rest = _get_component_steps(config["pre_tokenizer"], "pretokenizers") or [
        None
    ]
    return (
        all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and first in _WHITESPACE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def supports_per_stem_encoding(config: dict) -> bool:
    """Return whether words can be encoded as lowercase stems plus trailing punctuation.

    The tokenizer must support per-word encoding, ignore case, encode trailing punctuation
    separately and use an end-of-word suffix.
    """
    return (
        supports_per_word_encoding(config)
        and {"type": "Lowercase"}
        in _get_component_steps(config["normalizer"], "normalizers")
        and _get_component_steps(config["pre_tokenizer"], "pretokenizers")[0]
        == _LETTER_SPLIT_PRE_TOKENIZER
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            re.fullmatch("<.*>", token["content"]) for token in config["added_tokens"]
        )
    )


def _split_stems(words: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split words into stems and trailing punctuation, e.g. `Word,` into `word` and `,`.

    Returns the distinct parts and each word's indices into them. Only ASCII letters are lowercased
    or split from punctuation, because normalisation may expand other characters into several.
    """
    data, offsets = utf8_bytes(words)
    last_idx = offsets[1:] - 1
    after_letter = (np.diff(offsets) > 1) & (
        (data[last_idx - 1] | 0x20) - np.uint8(ord("a")) < 26
    )
    should_split = after_letter & np.isin(data[last_idx], list(_PUNCTUATION.encode()))
    boundaries = np.insert(
        offsets, np.flatnonzero(should_split) + 1, last_idx[should_split]
    )
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = pc.if_else(
        pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts
    ).dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(1 + should_split)
    )


def _concat_part_ids(ids_by_part: Ragged, parts: Ragged) -> Ragged:
    """Concatenate the token IDs of the parts in each row."""
    ids = ids_by_part.take(parts.values)
    return Ragged(ids.values, ids.offsets[parts.offsets])


def _concat_ragged(arrays: list[Ragged]) -> Ragged:
    lengths = np.concatenate([ids.lengths for ids in arrays])
    return Ragged(
        np.concatenate([ids.values for ids in arrays]), lengths_to_offsets(lengths)
    )


class TextEncoder:
    """Encodes texts without added special tokens, truncation or padding.

    If the tokenizer supports it, each distinct word is tokenized once and cached.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        self._separator = self._each([_SEPARATOR]).values
        self._by_stem = supports_per_stem_encoding(config)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if self._by_stem:
            suffix = config["model"]["end_of_word_suffix"]
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        by_word = supports_per_word_encoding(config) and len(self._separator) == 1
        self._memo = WordCache(self._words) if by_word else None

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text. Null texts produce no tokens."""
        if self._memo is None:
            return self._each(texts.fill_null("").to_pylist())
        words, codes = dictionary_encode_words(texts)
        if self._by_stem:
            stems, parts = _split_stems(words)
            ids_by_word = _concat_part_ids(Ragged.from_arrow(self._memo(stems)), parts)
        else:
            ids_by_word = Ragged.from_arrow(self._memo(words))
        ids = _concat_part_ids(ids_by_word, codes)
        return Ragged(ids.values.astype(np.uint32), ids.offsets)

    def _each(self, texts: Sequence[str]) -> Ragged:
        ids = [self._ids(text) for text in texts]
        lengths = np.fromiter(map(len, ids), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(lengths),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _words(self, words: list[str]) -> pa.Array:
        """Encode words in batches, which is much cheaper than one tokenizer call per word."""
        is_alpha_stem = (
            np.fromiter(map(str.isalpha, words), bool, len(words)) & self._by_stem
        )
        batches = [self._each([])]
        for mask, encode in (
            (~is_alpha_stem, self._separated),
            (is_alpha_stem, self._plain),
        ):
            batches += map(
                encode, batched(compress(words, mask.tolist()), _WORDS_PER_CALL)
            )
        ids = _concat_ragged(batches).take(
            np.argsort(np.argsort(is_alpha_stem, kind="stable"))
        )
        return Ragged(ids.values.astype(self._id_type), ids.offsets).to_arrow()

    def _plain(self, words: Sequence[str]) -> Ragged:
        """Encode alphabetic words without a separator, or individually if normalisation splits any."""
        ids = np.array(self._ids(" ".join(words)), np.uint32)
        stops = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            Ragged(ids, np.append(0, stops))
            if len(stops) == len(words)
            else self._each(words)
        )

    def _separated(self, words: Sequence[str]) -> Ragged:
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        is_separator = ids == self._separator
        separator_idx = np.flatnonzero(is_separator)
        if len(separator_idx) != len(words):
            return self._each(words)
        return Ragged(
            ids[~is_separator], np.append(0, separator_idx - np.arange(len(words)))
        )
