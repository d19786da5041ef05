"""Exact token counts for a byte-level BPE vocabulary, without encoding most of the text.

BPE only merges within pre-tokens, and most pre-tokens in natural text are vocabulary entries. An
entry is not guaranteed to merge into a single token, so `find_single_token_entries` checks each
one once. Pre-tokens matching a verified entry count as one token, and BPE runs only on the rest.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwatch.llm.arrays import Ragged
from millwatch.llm.corpus import prepare_for_udf, cache_per_worker
from millwatch.llm.words import WordCache, map_chunks, utf8_bytes


def _require_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model["type"] != "BPE"
        or model["dropout"]
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
        or any(re.search(r"\s", token["content"]) for token in config["added_tokens"])
    ):
        raise ValueError(
            "Token counts need a plain byte-level BPE tokenizer without a normalizer"
        )


def find_single_token_entries(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that BPE encodes as exactly one token."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    tokenize = tokenizer.model.tokenize
    return frozenset(entry for entry in vocabulary if len(tokenize(entry)) == 1)


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where ASCII whitespace follows a visible character, which no pre-token spans.

    Returns the pieces and each text's offset into them. In UTF-8, all non-ASCII whitespace
    starts with one of the bytes C2, E1, E2 and E3.
    """
    data, offsets = utf8_bytes(texts)
    space_idx = np.flatnonzero((data == 0x20) | (data - np.uint8(0x09) <= 4))
    prev1, prev2, prev3 = (data[np.maximum(space_idx - lag, 0)] for lag in (1, 2, 3))
    after_visible = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 > 0xC2) & (prev2 < 0xE0)
        | (prev3 == 0xE0)
        | (prev3 > 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[after_visible]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


class TokenCounter:
    """Counts tokens exactly as `tokenizers` would. A special token in the text counts as one."""

    def __init__(self, tokenizer_json: str, single_token_entries: frozenset[str]):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._around_added = re.compile("|".join(longest_first) or "(?!)").split
        self._pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole_tokens = single_token_entries
        self._memo = WordCache(
            lambda pieces: pa.array(map(self._count_piece, pieces), pa.int64())
        )

    def count(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = _split_at_whitespace(texts)
        encoded = pieces.dictionary_encode()
        counts = self._memo(encoded.dictionary).to_numpy()[encoded.indices.to_numpy()]
        return pa.array(Ragged(counts, offsets).sums())

    def _count_piece(self, piece: str) -> int:
        parts = self._around_added(piece)
        count = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._pre_tokens(part):
                count += (
                    1
                    if pre_token in self._whole_tokens
                    else len(self._merge(pre_token))
                )
        return count


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its full `text`.

    `tokenizer_path` points to a byte-level BPE definition for the `tokenizers` library. No special
    tokens, truncation or padding are applied. Rows are counted independently, even if they share
    an ID. Null or empty text has zero bytes and zero tokens. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(tokenizer_json))
    single_token_entries = find_single_token_entries(Tokenizer.from_str(tokenizer_json))
    get_counter = cache_per_worker(
        documents.sparkSession, TokenCounter, tokenizer_json, single_token_entries
    )

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(get_counter().count, texts)

    return prepare_for_udf(documents.select("doc_id", "text")).select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        count_tokens_udf(F.make_valid_utf8("text")).alias("n_tokens"),
    )
