import unicodedata
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.batches import slice_text_batches, with_computed_column
from martwright.llm.words import tokenize_alphanumeric, tokenize_whitespace, word_hashes
from tests.helpers import collect_tuples


def group_words_by_text(words):
    return [
        words.strings[start:end].to_pylist() for start, end in pairwise(words.offsets)
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aÉ .\n 漢")))
def test_tokenizers_match_python_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    lowercased = pc.utf8_lower(array).fill_null("").to_pylist()
    assert group_words_by_text(tokenize_whitespace(array)) == [
        text.split() for text in lowercased
    ]
    runs_by_text = [
        groupby(text, lambda char: unicodedata.category(char)[0] in "LMN")
        for text in lowercased
    ]
    expected = [
        ["".join(run) for is_word, run in runs if is_word] for runs in runs_by_text
    ]
    assert group_words_by_text(tokenize_alphanumeric(array)) == expected


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = [
        "a",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefgh12345678",
        "12345678abcdefgh",
        "a",
    ]
    hashes = word_hashes(pa.array(words)).tolist()
    assert len(set(hashes)) == 6 and hashes[0] == hashes[-1]


def test_shingles_do_not_cross_document_boundaries():
    hashes, offsets = tokenize_whitespace(
        pa.array(["a b c d", None, "b", "B c d", "b"])
    ).shingles(3)
    assert offsets.tolist() == [0, 2, 2, 3, 4, 5]
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes)) == 3


def test_batch_slicing_keeps_rows_intact():
    texts = ["a" * 6, None, "b" * 3, "c" * 50, "", "d"]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], size=10))
    assert len(slices) > 1
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


def test_invalid_utf8_is_passed_to_python_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    lengths = with_computed_column(
        invalid_utf8_df, ["text"], lambda texts: pc.utf8_length(texts), "chars int"
    )
    assert collect_tuples(lengths) == [("a�b", 3)]
