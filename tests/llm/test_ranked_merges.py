"""Folded merges against the tiktoken library, and the way back."""

import hashlib
import os

import pytest
import tiktoken

from punctus.llm import ranked_merges
from tests.llm.rows import ODD_TEXTS, documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Endings, joined marks, runs of one character, a long word without blanks, bytes that are no character alone.
TEXTS = ODD_TEXTS + ["I'll  we've'd it's 'so' ''s", " a\n\n b \t c  ", "3.14 №5 ½ ²", "é   x​", "a" * 3_001, "=" * 999,
                     "abc" * 1_000, "in " * 5_000, "Zürich Straße año 東京 \U0001f600\U0001f469‍\U0001f52c", "\x00\x01\x7f"]


@pytest.mark.parametrize("most_words", [0, 3, 1 << 19])
def test_ids_and_bytes_equal_the_library(spark, most_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranked_merges.read_ranks(path), special_tokens={})
    encoded = ranked_merges.encode(documents(spark, TEXTS, ids="clash", word="kept"), path, most_words=most_words)
    assert encoded.columns == ["doc_id", "text", "lang", "source", "n_chars", "word", "ids"]
    rows = ranked_merges.decode(encoded, path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == library.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode()


def test_words_used_once_in_a_text_are_merged_once_for_all(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    original, held = ranked_merges.word_table, []
    monkeypatch.setattr(ranked_merges, "word_table", lambda words: held.append(words.count()) or original(words))
    ranked_merges.encode(documents(spark, ["every word differs here"]), path)
    assert held == [4]


def test_report_and_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    row = ranked_merges.encoding_report(documents(spark, [None]), path).first()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (0, 0, empty, empty)
    assert ranked_merges.encoding_report(documents(spark, []), path).count() == 0


def test_ranks_without_merges_are_refused():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256}
    with pytest.raises(ValueError):
        ranked_merges.merged_pairs(ranks)
