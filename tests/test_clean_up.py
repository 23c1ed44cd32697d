"""Clean-up jobs: written tables keep every row and need no second run."""

from __future__ import annotations

from collections import Counter

from shelfmark.operators.clean_up import (
    _similar_short_sets, merge_duplicate_bibs, merged_tables, similar_bibs, similar_word_sets, unified_tables, unify_headings)
from shelfmark.sources.tables import LibraryTables
from tests.builders import tables


def test_merged_tables_keep_all_items_and_leave_nothing_to_merge(spark, sf001, tmp_path):
    t, out = LibraryTables(spark, sf001), str(tmp_path / "merged")
    merges = {r.bibliographic_record_id: r for r in merge_duplicate_bibs(t, out).collect()}
    after = merged_tables(t, out)
    bibs = {r[0] for r in t.bib_records.select("bibliographic_record_id").collect()}
    gone = {b for b, r in merges.items() if r.kept_bib_id != b}
    assert gone and {r[0] for r in after.bib_records.select("bibliographic_record_id").collect()} == bibs - gone
    expected, moved = [], Counter()
    for item in t.item_records.collect():
        bib = item.associated_bib_record_id
        moved[bib] += bib in gone
        expected.append(item.asDict() | {"associated_bib_record_id": merges[bib].kept_bib_id if bib in gone else bib})
    key = lambda r: r["item_record_id"]
    assert sorted((r.asDict() for r in after.item_records.collect()), key=key) == sorted(expected, key=key)
    assert all(r.items_moved == moved[b] for b, r in merges.items())
    assert merge_duplicate_bibs(after, out).count() == 0


def test_unified_headings_change_only_spellings(spark, sf001, tmp_path):
    t, out = LibraryTables(spark, sf001), str(tmp_path / "headings")
    changes = unify_headings(t, out).collect()
    after = unified_tables(t, out)
    rows = lambda x: Counter(tuple(r) for r in x.bib_subfields.collect())
    before, now = rows(t), rows(after)
    assert before.total() == now.total()
    assert changes and (before - now).total() == sum(r.rows_changed for r in changes) == (now - before).total()
    assert unify_headings(after, out).count() == 0


def test_headings_compare_without_case_spacing_and_final_periods(spark, tmp_path):
    forms = ["Sea stories.", " sea  STORIES", "Sea stories.", "Séa stories", "..", None, "Sea stories . "]
    t = tables(spark, bib_tags=[{"bibliographic_tag_id": i, "tag_number": 655 if i < 9 else 650} for i in range(10)],
               bib_subfields=[{"bibliographic_tag_id": i, "subfield": "a", "data": d} for i, d in enumerate(forms)]
               + [{"bibliographic_tag_id": 0, "subfield": "b", "data": "SEA STORIES"}, {"bibliographic_tag_id": 9, "subfield": "a", "data": "sea stories"}])
    found = {tuple(r) for r in unify_headings(t, str(tmp_path / "h")).collect()}
    assert found == {("genre", " sea  STORIES", "Sea stories.", 1), ("genre", "Sea stories . ", "Sea stories.", 1)}


def test_similar_word_sets_equal_comparing_all(spark):
    import random
    rng = random.Random(6)
    sets = {tuple(sorted(rng.sample("abcdefghijkl", rng.randint(1, 11)))) for _ in range(250)}
    found = similar_word_sets(spark.createDataFrame([(list(s),) for s in sets], "words array<string>")).collect()
    expected = {(a, b, len(set(a) & set(b)) / len(set(a) | set(b))) for a in sets for b in sets
                if a < b and 10 * len(set(a) & set(b)) >= 8 * len(set(a) | set(b))}
    assert {(tuple(r.words_1), tuple(r.words_2), r.similarity) for r in found} == expected and len(found) == len(expected)


def test_short_titles_of_frequent_words_meet_only_similar_ones(spark):
    sets = [("of", "the", a, b) for a in "abcdefghij" for b in "klmnopqrst"] + [("of", "the", "a", "k", "x")]
    df = spark.createDataFrame([(sorted(s),) for s in sets], "words array<string>")
    compared = _similar_short_sets(df, 80).collect()
    assert [set(r.words_1) | set(r.words_2) for r in compared] == [{"of", "the", "a", "k", "x"}]


def test_similar_bibs_need_matching_authors_and_no_common_isbn(spark):
    titles = [(1, "The Sea, the Wind", "Low, Ann"), (2, "Wind: the sea", None), (3, "the wind sea", "Ann Low"), (4, "The sea wind", "Roe, Ann"),
              (5, "!!", None), (6, None, None), (7, "the wind sea", "Ann Low")]
    t = tables(spark, bib_records=[{"bibliographic_record_id": i, "browse_title": a, "browse_author": b} for i, a, b in titles],
               bib_tags=[{"bibliographic_tag_id": i, "bibliographic_record_id": i, "tag_number": 20} for i in (1, 7)],
               bib_subfields=[{"bibliographic_tag_id": i, "subfield": "a", "data": d} for i, d in ((1, "12x (pbk.)"), (7, "\t12X"))])
    assert {tuple(r) for r in similar_bibs(t).collect()} == {
        (a, b, 1.0) for a, b in ((1, 2), (1, 3), (2, 3), (2, 4), (2, 7), (3, 7))}
