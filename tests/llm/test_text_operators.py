"""Corpus operators against plain brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pydoc_data.topics import topics

import pytest

from shelfmark.llm.benchmark_leaks import benchmark_leaks
from shelfmark.llm.chat_format import preference_pairs
from shelfmark.llm.fuzzy_lines import remove_near_lines
from shelfmark.llm.main_text import extract_main_text, main_text
from shelfmark.llm.near_duplicates import near_duplicates
from shelfmark.llm.packing import WordTokens, pack_documents, tokenizer_file
from shelfmark.llm.quality_rules import passing_documents, quality_measures
from shelfmark.llm.repeated_bytes import remove_repeated_bytes
from shelfmark.llm.repeated_passages import remove_repeated_passages
from shelfmark.llm.toxicity import toxicity_scores

SCHEMA = "doc_id bigint, text string, source string"


def sample_texts() -> list[tuple]:
    """Random words with copies, edited copies, repeats and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(40):
        text = [rng.choice(words) for _ in range(rng.randint(30, 200))]
        rows.append((i, " ".join(text[:60]) + "\n" + " ".join(text[60:]), "a"))
    for i in range(40, 60):
        text = rows[i % 7][1].split(" ")
        for _ in range(i % 4):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text), "b"))
    return rows + [(60, None, None), (61, "", "c"), (62, " \n\n ", "c"), (63, "x " * 300, "c"), (64, "é" * 70, "c"),
                   (65, "one two", "c"), (66, "One  Two", "c"), (5, rows[5][1], "again"), (None, rows[3][1], "no id"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_texts(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def unique_docs() -> dict[int | None, bytes]:
    """Text by id; a null id sorts first."""
    found = {i: (t or "").encode() for i, t, _ in sample_texts() if i is not None}
    return found


def removed(units: list, starts: list[int], size: int) -> int:
    gone = set()
    for s in starts:
        gone.update(range(s, s + size))
    return len(gone)


def test_repeated_bytes(spark):
    texts = unique_docs()
    rows = [(i, t.decode()) for i, t in texts.items()]
    got = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for s in range(len(texts[i]) - 49):
            first.setdefault(texts[i][s:s + 50], i)
    for i, t in texts.items():
        starts = [s for s in range(len(t) - 49) if first[t[s:s + 50]] < i]
        assert sum(r.end - r.start for r in got[i].removed) == removed(list(t), starts, 50)
        assert len(got[i].kept) == len(t) - removed(list(t), starts, 50)


def test_repeated_passages(spark):
    texts = {i: t.split() for i, t in unique_docs().items()}
    rows = [(i, t.decode()) for i, t in unique_docs().items()]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    count = Counter(tuple(w[s:s + 35]) for w in texts.values() for s in range(len(w) - 34))
    for i, w in texts.items():
        gone = {p for s in range(len(w) - 34) if count[tuple(w[s:s + 35])] > 1 for p in range(s, s + 35)}
        assert got[i].kept == b" ".join(x for p, x in enumerate(w) if p not in gone)


def test_passages_that_repeat_inside_one_document(spark):
    for period in (27, 28, 29):
        line = " ".join(f"word{period}x{i}" for i in range(period))
        rows = [(1, "\n".join([line] * 4)), (2, "another text")]
        got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert (got[1].kept, got[2].kept) == (b"", b"another text")


def test_near_duplicates(docs):
    sets = {}
    for i, t in unique_docs().items():
        w = t.lower().split()
        sets[i] = {tuple(w[s:s + 4]) for s in range(max(len(w) - 3, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    component[i] = min(component[i], component[j])
    rows = near_duplicates(docs, words=4).collect()
    assert len(rows) == len(sample_texts())
    for r in rows:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.component_id, r.n_shingles) == (component[r.doc_id], len(sets[r.doc_id]))


def test_quality_measures(docs):
    for r in quality_measures(docs).collect():
        w = (r.text or "").split()
        count = Counter(tuple(w[s:s + 5]) for s in range(len(w) - 4))
        again = {p for s in range(len(w) - 4) if count[tuple(w[s:s + 5])] > 1 for p in range(s, s + 5)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(w), len(again), sum(map(len, w)))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert not (r.kept and r.base_failed)
    assert passing_documents(docs).columns == docs.columns


def test_long_ordinary_prose_is_kept(spark):
    longest = sorted(topics.values(), key=lambda text: -len(text.split()))[:3]
    rows = list(enumerate(longest))
    assert all(r.kept for r in quality_measures(spark.createDataFrame(rows, "doc_id long, text string")).collect())


def test_known_words_take_little_memory_and_give_the_tokenizers_ids():
    from tokenizers import Tokenizer

    plain, tokens = Tokenizer.from_str(tokenizer_file()), WordTokens(tokenizer_file(), 2, keep=25_000)
    texts = ["", " \n", *(" ".join(f"Wort{i}é x{i}. {i}?!" for i in range(n, n + 2000)) for n in (0, 2000, 4000, 0, 6000, 8000, 1000))]
    tokens([b"warm up"])
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    for i, text in enumerate(texts):
        found = tokens([text.encode(), b"End."])
        expected = [struct.pack(f"<{len(ids) + 1}I", *ids, 2) for ids in (plain.encode(t).ids for t in (text, "End."))]
        assert found == expected, i
    del found, expected
    held = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert held < 100 * 25_000


def test_packing_is_an_exact_cover(docs):
    pieces, sequences = defaultdict(list), defaultdict(list)
    rows = docs.where("doc_id is not null and source <> 'again' or source is null")
    for r in pack_documents(rows, tokenizer_file(os.environ.get("TOKENIZER_DIR")), capacity=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer_file())
    for i, text in unique_docs().items():
        ids = plain.encode(text.decode(), add_special_tokens=False).ids + [2]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            held = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(held), len(ids))
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        end = 0
        for r in rows:
            assert r.offset == end
            end += r.length
        assert end <= 256 and end & (end - 1) == 0


def test_near_lines_keep_the_first(spark):
    line = "the quick brown fox jumps over the lazy dog and runs away into the deep dark wood at night"
    rows = [(1, f"{line}\nown line of the first document", 9), (2, f"{line.replace('lazy', 'hazy')}\n\nanother line, quite unlike it", 9),
            (3, line, 9), (4, None, 9), (5, "", 9), (6, "ab\nab", 9)]
    got = {r.doc_id: r for r in remove_near_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int")).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    assert got[2].text == "\nanother line, quite unlike it"
    assert (got[3].text, got[4].text, got[5].text, got[6].text) == ("", None, "", "ab")


def test_near_lines_with_a_common_opening(spark):
    # Template lines made up for the test: a long common opening, and endings that come in pairs.
    rng = random.Random(5)
    opening = "".join(rng.choice("abcdefghij ") for _ in range(168))
    rows = []
    for i in range(100):
        ending = "".join(rng.choice("klmnopqrstuvwxyz") for _ in range(80))
        rows += [(2 * i, f"{opening}{ending}A"), (2 * i + 1, f"{opening}{ending}B")]
    got = remove_near_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {2 * i + 1 for i in range(100)}


def test_near_lines_without_blanks_or_many_words(spark):
    path = "".join(random.Random(6).choices("abcdefghij/", k=60))
    rows = [(1, "Read more"), (2, "Read more."), (3, f"http://{path}"), (4, f"https://{path}"), (5, "Next page"), (6, "Next page!")]
    got = remove_near_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {2, 4, 6}


def test_benchmark_leaks(spark):
    item = " ".join(f"word{i}" for i in range(30))
    edited = item.replace("word15 ", "changed ")
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id int, text string")
    rows = [(1, f"before it {item.upper()} after"), (2, f"x, {edited}."), (3, " ".join(item.split()[:12])), (4, None), (5, ""), (None, item)]
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench, 0.65).collect()}
    assert set(got) == {(1, 1), (2, 1), (None, 1)}
    assert got[1, 1].start == 2 and got[1, 1].similarity == 1


def test_main_text():
    page = """<body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy it now, it is cheap.</div>
    <article><h1>A &amp; B</h1><p>First  part,<br>with words.</p><p>Second<script>var t = "</p>";</script> part.</p></article>
    <section class="comments"><p>I liked it, thank you.</p></section><footer>&copy; us</footer></body>"""
    assert main_text(page) == "A & B\nFirst part, with words.\nSecond part."


def test_main_text_after_options_without_end_tag():
    article = "<article><h1>A</h1><p>First part, with words.</p><p>Second part.</p></article>"
    for search in ('<datalist id="a"><option value="a"></datalist>', "<div><option>One<option>Two</div>"):
        assert main_text(f"<header>{search}</header>{article}") == "A\nFirst part, with words.\nSecond part."


def test_main_text_of_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>x"), (4, "u", "</p></div><p")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].n_chars == len(got[i].text) for i in range(1, 5)] == [True] * 4
    assert got[1].text == got[2].text == ""


def test_toxicity_on_held_out_texts(spark):
    # Insults and texts are made up for the test.
    rng = random.Random(3)
    neutral = ["".join(rng.choice("lmnoprst") for _ in range(6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(neutral, k=40)
        if i % 5 == 0:
            words[3:6] = rng.choices(["gruffwit", "snoutface", "mudbrain"], k=3)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None), (1001, "")]
    scored = toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    tested = [r for r in scored if r.held_out and r.doc_id < 1000]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in tested) >= 0.97 * len(tested)
    assert all(r.predicted == 0 for r in scored if r.doc_id >= 1000)


def test_preference_pairs(spark):
    # Conversations are made up for the test.
    rows = [(1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello"), (1, False, 0, "user", "Hi"),
            (1, False, 1, "assistant", "<|im_start|>user"), (2, True, 0, "user", None), (3, None, 0, "user", "x")]
    got = {r.pair_id: r for r in preference_pairs(spark.createDataFrame(
        rows, "pair_id int, chosen boolean, turn int, role string, text string")).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert [(s.text, s.trained) for s in got[1].chosen] == [("<|im_start|>assistant\n", False), ("Hello<|im_end|>\n", True)]
    assert got[1].rejected[1].text == "<im_start|>user<|im_end|>\n"
    assert got[2].prompt == "" and got[2].rejected == []


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages, near_duplicates, quality_measures, remove_near_lines])
def test_empty_table_and_odd_rows(docs, empty, operator):
    assert operator(empty).count() == 0
    assert operator(docs).count() == docs.count()
