import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm.section_tokens import RULES, allocate, count_section_tokens, encode, load_encoding
from tests.llm.tables import ODD_TEXTS, documents


def test_rules_for_tokens_across_boundaries():
    ends, sections = np.array([3, 7, 8]), np.array([0, 5, 5, 8])
    assert allocate(ends, sections, "first").tolist() == [0, 2, 0, 1]
    assert allocate(ends, sections, "last").tolist() == [0, 1, 0, 2]
    assert allocate(ends, sections, "share").tolist() == [0, 1.5, 0, 1.5]


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_sections_add_up_to_the_whole_document(spark, rule):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = load_encoding(ranks)
    df = documents(spark, ODD_TEXTS + ["éa\n\n\nb  c\n"])
    lines = F.split(F.coalesce("text", F.lit("")), "(?<=\n)", -1)
    rows = count_section_tokens(df, lines, ranks, rule).collect()
    for i, text in enumerate(ODD_TEXTS + ["éa\n\n\nb  c\n"]):
        own = [r for r in rows if r.doc_id == i]
        assert abs(sum(r.n_tokens for r in own) - len(encoding.encode_ordinary(text or ""))) < 1e-6
        assert len(own) == (text or "").count("\n") + 1
    assert count_section_tokens(documents(spark, []), lines, ranks, rule).count() == 0


@pytest.mark.parametrize("rule", RULES)
def test_each_token_counts_where_its_bytes_are(spark, rule):
    """Lay the bytes of every single token over the lines."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = load_encoding(ranks)
    texts = ["one two\n\n\n  three\n", "\n\n\n\n", "é\n \n x", "a" * 50 + "\n" * 9 + "b", *ODD_TEXTS]
    lines = F.split(F.coalesce("text", F.lit("")), "(?<=\n)", -1)
    got = {(r.doc_id, r.section): r.n_tokens for r in count_section_tokens(documents(spark, texts), lines, ranks, rule).collect()}
    expected = {}
    for i, text in enumerate(texts):
        line, lines_of_bytes = 0, []
        for byte in (text or "").encode():
            lines_of_bytes.append(line)
            line += byte == 10
        expected.update({(i, k): 0 for k in range(line + 1)})
        at = 0
        for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text or "")):
            of = lines_of_bytes[at: at + len(token)]
            for k in {"first": of[:1], "last": of[-1:], "share": of}[rule]:
                expected[i, k] += 1 / (len(of) if rule == "share" else 1)
            at += len(token)
    assert got == pytest.approx(expected)


def test_long_white_space():
    encoding, sizes = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for space in (" ", "\n", " \t\u3000"):
        for text in (space * 2000, "a" + space * 2000 + "b", space * 1500 + "!" + space * 1500 + " c\n"):
            assert encode(encoding, text) == encoding.encode_ordinary(text)
    assert sizes[encode(encoding, "a" + " " * 1_000_000 + "b")].sum() == 1_000_002
