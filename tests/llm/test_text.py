import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.frames import iter_chunks, select_text_columns
from farelake.llm.text import Words, window_hashes
from tests.llm.support import split_words
from tests.support import collect_sorted_rows

PIECES = st.sampled_from(
    [" ", "\t", "\n", "\x0b", "\r", "\x1c", "\xa0", "\0", "é", "a", "b" * 31]
)
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [words.excerpt(n).decode() for n in range(len(expected))] == expected
    hashes = words.hashes.tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_windows_are_order_sensitive_and_do_not_cross_text_boundaries():
    words = Words(pa.array(["a b a b", "", "b a"]))
    starts = words.window_starts(2)
    first, second, third, fourth = window_hashes(words.hashes, 2)[starts]
    assert starts.tolist() == [0, 1, 2, 4]
    assert first == third != second == fourth
    assert len(words.window_starts(9)) == len(window_hashes(words.hashes, 9)) == 0


def test_chunks_are_bounded_and_do_not_split_texts():
    texts = ["a" * 5000, *["b" * 100] * 20, ""]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], max_bytes=1000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 4


def test_invalid_utf8_is_replaced(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(select_text_columns(invalid_df)) == [(1, "a\ufffdb")]
