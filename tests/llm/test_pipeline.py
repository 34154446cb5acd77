"""The corpus pipeline on rows that share an id or have none."""

import numpy as np

from corpus_pipeline import STAGES

# The texts and the address below are made up for this test.


def test_rows_that_share_or_lack_an_id(spark, scratch):
    rng = np.random.default_rng(8)
    text = lambda words: " ".join("".join(rng.choice(["ba", "do", "mi", "ru", "ta"], rng.integers(2, 5))) for _ in range(words))
    passage = text(20)
    own = [text(60) for _ in range(8)]
    rows = [*enumerate(own), (0, own[0]), (0, own[0]), (None, own[1]), (7, "mail me at a.b@c.de " + text(60))]
    rows += [(None, f"{text(40)} {passage}"), (None, f"{text(60)} a.b@c.de"), (None, orphan := text(60)), (None, orphan)]
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "aa", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    ids = {}
    for name, stage in STAGES:
        docs = stage(spark, docs, scratch).checkpoint()
        ids[name] = sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))
        if name == "personal data":
            assert sum("[email]" in r.text for r in docs.collect()) == 2 and docs.where("text like '%@%'").count() == 0
    once = [*range(8), 7]
    assert ids["language"] == [0, 0, 0, *range(1, 8), 7, *[None] * 5]
    assert ids["near duplicates"] == [*once, *[None] * 3]
    assert ids["benchmark passages"] == ids["personal data"] == ids["packing"] == [*once, *[None] * 2]
