"""Byte-level BPE against the tiktoken library with the same ranks."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hitflow.llm.byte_bpe import PATTERN, Vocabulary, encoded

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANK_FILE, "rb") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


TEXTS = ["", "a", "it's  \n x", "\x1c a\x1f\x85b᠎ c d", "ab\r\n\t" * 4, "é" * 50, "x" * 3000,
         "abcab" * 5000, " " * 300, "<|endoftext|>", "1234567 ١٢٣ 汉字汉字 👩‍👩‍👧"]


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_the_reference_library(vocabulary, reference, text):
    ids = vocabulary.encode(text)
    assert ids == reference.encode_ordinary(text)
    assert vocabulary.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab 's\t\n\x1c\x85éß汉1٣.,​　\xa0", max_size=40))
def test_any_text_equals_the_reference_library(vocabulary, reference, text):
    assert vocabulary.encode(text) == reference.encode_ordinary(text)


def test_column_keeps_rows_and_treats_null_as_empty(spark):
    rows = [(1, None), (2, ""), (3, "token by token"), (3, "token by token")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = docs.select("doc_id", encoded(docs["text"], RANK_FILE).alias("x")).select("doc_id", "x.*").collect()
    assert [(r["doc_id"], bytes(r["decoded"])) for r in out] == [(i, (t or "").encode()) for i, t in rows]
    assert out[0]["ids"] == [] and len(out[2]["ids"]) == 3
