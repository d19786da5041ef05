import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from millwatch.llm.words import hash_strings, word_hashes
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(st.sampled_from("ab \t\n\x0b\r\x00\x08\x0e\x1c\xa0é")))
)
@example(list(EDGE_CASE_TEXTS))
@example(["first", "extraordinarily long " * 20_000, None, "last"])
def test_texts_are_hashed_word_by_word(texts):
    words = [pa.array(split_words(text), pa.string()) for text in texts]
    actual = word_hashes(pa.array(["sliced off", *texts], pa.string())[1:])
    assert actual.to_arrow().to_pylist() == [
        hash_strings(row).tolist() for row in words
    ]
