import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm.huffman import Codec, code_lengths
from reelstats.llm.token_files import read_token_files, write_token_files
from tests.llm.tables import ODD_TEXTS, documents


@pytest.mark.parametrize("counts", [[5], [0, 3, 0], [1, 1], [0, *[2 ** k for k in range(40)]], range(1, 3000)])
def test_codes_round_trip_and_fit_the_limit(counts):
    counts = np.array(counts)
    lengths = code_lengths(counts)
    assert (lengths[counts > 0] > 0).all() and lengths.max() <= 16
    assert (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 5000)
    codec = Codec(lengths)
    for n in (0, 1, 511, 512, 513, 5000):
        assert (codec.decode(*codec.encode(ids[:n]), n) == ids[:n]).all()


def test_files_hold_the_tokenizer_s_ids_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + ["It's <|endoftext|> <|ENDOFTEXT|> a\x1cb\u0085c", "İ ΑΣ ﬁ é 12345", "x　y"]
    ids = list(range(len(texts)))[::-1]
    df = documents(spark, texts, ids=ids)
    write_token_files(df, str(tmp_path / "f"), path)
    rows = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "f")).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in read_token_files(spark, str(tmp_path / "f"), summary=True).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(zip(ids, texts)):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[doc_id].start, rows[doc_id].ids) == (start, expected)
        assert sums[doc_id] == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_empty_table_and_repeated_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents(spark, []), str(tmp_path / "e"), path)
    assert read_token_files(spark, str(tmp_path / "e")).count() == 0
    write_token_files(documents(spark, ["a", "b", None], ids=[None, 3, 3]), str(tmp_path / "r"), path)
    assert sorted(r.start for r in read_token_files(spark, str(tmp_path / "r")).collect()) == [0, 2, 3]
