"""The stages one after the other, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import lines, near_copies

SCHEMA = "doc_id bigint, text string, n_chars bigint, n_lines int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(words))


def test_near_copies_go_by_row(spark):
    rng = random.Random(2)
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(1, one), (1, one), (2, one + " end"), (3, two), (3, one), (4, None), (4, None), (None, three), (None, "x"), (5, "")]
    left = near_copies(spark, spark.createDataFrame([(i, t, 0, 7) for i, t in rows], SCHEMA), "").collect()
    texts = [r.text for r in left]
    assert sum(bool(t) and t.startswith(one) for t in texts) == 1
    assert sorted(t for t in texts if t is not None and not t.startswith(one)) == sorted([two, three, "x", ""])
    assert texts.count(None) == 1 and {r.n_lines for r in left} == {7}


def test_lines_keep_other_columns(spark):
    rng = random.Random(3)
    shared, own = prose(rng, 12), prose(rng, 12)
    rows = [(1, shared, 0, 7), (2, f"{own}\n{shared}.", 0, 8), (3, shared, 0, 9), (4, None, 0, 1)]
    left = {r.doc_id: tuple(r) for r in lines(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert left == {1: (1, shared, len(shared), 7), 2: (2, own, len(own), 8), 4: (4, None, None, 1)}


def test_all_stages(spark, tmp_path):
    rng = random.Random(4)
    texts = [prose(rng, 80) for _ in range(12)]
    leaked = prose(rng, 40)
    texts += [texts[0], texts[1] + " more", f"{prose(rng, 30)} {leaked} {prose(rng, 30)}", "again " * 90, None, ""]
    for name, rows, schema in (("documents", [(i, t, 0, 1) for i, t in enumerate(texts)], SCHEMA), ("benchmark", [(1, leaked)], "item_id int, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in packed}
    assert set(range(2, 12)) <= kept and not kept & {14, 15} and len(kept & {0, 12}) == 1 == len(kept & {1, 13})
