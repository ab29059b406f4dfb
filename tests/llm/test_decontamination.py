import random

from reelstats.llm.decontamination import find_items
from tests.llm.tables import ODD_TEXTS, documents, sentence


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k:k + rng.randint(0, 1)] = rng.choice([[], ["edit" + str(rng.random())]]) if len(words) > 3 else [words[k]]
    return words


def distance(item, words):
    """Least edit distance of the item to any run of the words."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_items_are_found_with_edits_and_others_are_not(spark):
    rng = random.Random(12)
    items = [sentence(rng, n).split() for n in (3, 9, 14, 25, 40, 60) for _ in range(4)]
    texts = []
    for item in items:
        for share in (0, 0.1, 0.2):
            texts.append(" ".join(sentence(rng, 90).split() + edited(rng, item, int(share * len(item)))
                                  + sentence(rng, 70).split()).upper())
    texts += [sentence(rng, 300) for _ in range(30)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, " "), (92, "")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in find_items(documents(spark, texts), benchmark).collect()}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            least = distance(item, text.lower().split())
            assert got.get((d, i)) == (least if least <= int(len(item) * 0.25) else None), (d, i, least)


def test_short_items_are_found_with_all_allowed_edits(spark):
    rng = random.Random(5)
    items = [sentence(rng, n).split() for n in range(1, 20) for _ in range(30)]
    texts = []
    for item in items:
        words = list(item)
        for k in rng.sample(range(len(item)), len(item) // 4):
            words[k] = f"other{k}"
        texts.append(" ".join(sentence(rng, 20).split() + words + sentence(rng, 20).split()))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_items(documents(spark, texts), benchmark).collect()}
    assert [len(items[i]) for i in range(len(items)) if (i, i) not in got] == []


def test_odd_tables(spark):
    items = documents(spark, ["a b c d", "one two three four"]).selectExpr("doc_id AS item_id", "text")
    assert [(r.doc_id, r.item_id) for r in find_items(documents(spark, ODD_TEXTS), items).collect()] == [(9, 1)]
    assert find_items(documents(spark, []), items).count() == 0
    assert find_items(documents(spark, ["a"]), items.where("false")).count() == 0
