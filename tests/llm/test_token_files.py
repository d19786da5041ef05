import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwatch.llm import queries, stream_vbyte
from millwatch.llm.corpus import get_tokenizer_path
from millwatch.llm.text_encoder import TextEncoder
from millwatch.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, frame, read_texts

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")


def reference_token_ids(texts, tokenizer_path=WORD_BPE):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = st.sampled_from(
        [*"".join(EDGE_CASE_TEXTS[1:12]), "<|endoftext|>"]
    ) | st.text(max_size=3)

    @settings(max_examples=200)
    @given(st.lists(st.lists(fragments).map("".join)))
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
            == expected
        )

    assert_token_ids_match()


def test_encoder_matches_reference_for_mixed_case_and_trailing_punctuation():
    stems = [
        "word",
        "Word",
        "WORD",
        "it's",
        "IT'S",
        "Ärger",
        "İ",
        "İx",
        "J\u030c",
        "ΟΔΟΣ",
        "x1",
        "",
    ]
    stems += [
        "~",
        "a~",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|endoftext|>a",
        "a</w>",
        "@",
        "[",
        "z",
    ]
    texts = [
        stem + suffix
        for stem in stems
        for suffix in ["", ".", ",", "?!", ".\u0301", "'s."]
    ]
    texts.append(" ".join(texts))
    encoder = TextEncoder(Path(WORD_BPE).read_text())
    for _ in range(2):
        assert encoder.encode(
            pa.array(texts)
        ).to_arrow().to_pylist() == reference_token_ids(texts)


def test_writes_all_rows_in_order_and_ranks_token_ids_by_frequency(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *[(20, "a repeated row")] * 30,
        (None, "no id"),
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        frame(spark, rows[::-1]), str(output_dir), WORD_BPE, end_id=2, shard_bytes=1000
    )
    (output_dir / "shards" / "000000-of-a-lost-attempt.svb").write_bytes(b"SVB1")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [[*ids, 2] for ids in reference_token_ids(text for _, text in rows)]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.token_ids for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    counts = Counter(token for ids in expected for token in ids)
    ranked_ids = sorted(counts, key=lambda token: (-counts[token], token))
    assert np.fromfile(output_dir / "ranks.u32", "<u4").tolist() == ranked_ids


def test_empty_input_writes_no_documents_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(frame(spark, []), str(tmp_path), WORD_BPE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, []), str(tmp_path), WORD_BPE, end_id=2)


def test_query_checksums_match_reference_token_ids(spark, capture):
    texts = dict(sorted(read_texts(capture).items()))
    start = 0
    expected = {}
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        expected[doc_id] = start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4"))
        start += len(ids) + 1
    result_df = queries.token_file_contents(spark, capture)
    assert collect_by_id(result_df, "start", "n_tokens", "ids_crc32") == expected
