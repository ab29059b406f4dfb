import random
import time
from collections import Counter

from reelstats.llm import line_runs
from tests.llm.tables import ODD_TEXTS, documents


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(line_runs.SPACE))


def expected(texts, least):
    split = [(t or "").split("\n") for t in texts]
    held = Counter(k for lines in split for k in {key(x) for x in lines} if k)
    return [(len(x), [y for y in x if held[key(y)] < least or not key(y)]) for x in split]


def test_common_lines_go_everywhere(spark):
    rng = random.Random(2)
    lines = [f"Line {i} É" for i in range(60)] + ["", "  ", "\t"]
    texts = ["\n".join(rng.choices(lines, range(1, 64), k=rng.randint(0, 12))).replace("Line", rng.choice(["line", " LINE"]))
             for _ in range(200)] + ODD_TEXTS
    got = {r.doc_id: r for r in line_runs.drop_common_lines(documents(spark, texts)).collect()}
    for i, (n, stay) in enumerate(expected(texts, 10)):
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (n, n - len(stay), "\n".join(stay))
    assert any(r.n_dropped for r in got.values())


def test_repeated_rows_and_empty_table(spark):
    assert line_runs.drop_common_lines(documents(spark, [])).count() == 0
    rows = line_runs.drop_common_lines(documents(spark, ["same\nrow"] * 12, ids=[None] * 12)).collect()
    assert len(rows) == 12 and {(r.text, r.n_dropped) for r in rows} == {("", 2)}


def test_other_columns_stay(spark):
    df = documents(spark, ["a\nb"] * 12).selectExpr("*", "1 AS _id", "2 AS _hash", "3 AS _cells", "4 AS _stay", "5 AS _row", "6 AS _lines")
    row = line_runs.drop_common_lines(df).first()
    assert (row._id, row._hash, row._cells, row._stay, row._row, row._lines, row.text, row.n_dropped) == (1, 2, 3, 4, 5, 6, "", 2)


def test_documents_of_many_common_lines(spark):
    text = "\n".join(f"line {i}" for i in range(50_000))
    began = time.time()
    rows = line_runs.drop_common_lines(documents(spark, [text + f"\nown {i}" for i in range(12)])).collect()
    assert {(r.n_dropped, r.text) for r in rows} == {(50_000, f"own {i}") for i in range(12)}
    assert time.time() - began < 120
