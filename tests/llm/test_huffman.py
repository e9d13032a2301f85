"""Compressed token files: code lengths, and the ids as read back."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from punctus.llm import huffman
from tests.llm.rows import ODD_TEXTS, documents


def test_code_lengths_are_complete_limited_and_optimal():
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4]), 8)) == [1, 2, 3, 3]
    lengths = huffman.code_lengths(2 ** np.arange(30), 6)
    assert lengths.max() == 6 and (0.5 ** lengths).sum() == 1
    assert huffman.code_lengths(np.array([5]), 6).tolist() == [1]
    with pytest.raises(ValueError):
        huffman.code_lengths(np.ones(9), 3)


def test_files_give_back_all_ids_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = ODD_TEXTS + ["a <|endoftext|> b", "long text " * 4_000]
    huffman.write_ids(documents(spark, texts, ids="clash").orderBy("n_chars"), str(tmp_path / "ids"), path)
    rows = {r.doc_id: r for r in huffman.read_ids(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        assert zlib.crc32(rows[i].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert huffman.token_files_report(documents(spark, []), str(tmp_path / "ids"), path).count() == 0
