"""Catalogue clean-up: merging duplicate titles, one spelling per heading, and
titles catalogued twice without a common ISBN.

Merges and headings are written as a new version of the tables they change,
under the given folder.  Readers see a version once all its tables are complete,
so items never point at a title that the same version lacks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.plans.catalog import isbn_entries, items_per_bib
from shelfmark.plans.components import shared_key_components
from shelfmark.sources.storage import current_load, finish_load, shared_dir
from shelfmark.sources.tables import LibraryTables

# --------------------------------------------------------------------------
# Merging duplicate titles.


def duplicate_bib_merges(t: LibraryTables) -> DataFrame:
    """``(bibliographic_record_id, kept_bib_id, items_moved)`` for every bib
    that shares an ISBN with another, directly or through a chain of them.

    The bib with the most items stays, of equals the one with the smallest id.
    """
    bibs = t.bib_records.select("bibliographic_record_id").distinct()
    entries = isbn_entries(t).join(bibs, "bibliographic_record_id", "left_semi").distinct()
    groups = (shared_key_components(entries.select(F.col("isbn").alias("key"), F.col("bibliographic_record_id").alias("node")))
              .withColumnRenamed("node", "bibliographic_record_id"))
    members = groups.join(items_per_bib(t), "bibliographic_record_id", "left").fillna(0, "item_count")
    bib = F.col("bibliographic_record_id")
    kept = members.groupBy("component").agg(F.max_by(bib, F.struct("item_count", -bib)).alias("kept_bib_id"))
    moved = F.when(bib == F.col("kept_bib_id"), 0).otherwise(F.col("item_count"))
    return members.join(kept, "component").select(bib, "kept_bib_id", moved.cast("bigint").alias("items_moved"))


def merge_duplicate_bibs(t: LibraryTables, out_root: str) -> DataFrame:
    """Write the bib table without the merged bibs and the item table with the
    kept bibs' ids, and return what was merged; see ``merged_tables``."""
    spark, load = t.spark, uuid.uuid4().hex
    folder = f"{out_root}/{load}"
    merges = duplicate_bib_merges(t)
    merges.write.parquet(f"{folder}/merges")
    merges = spark.read.schema(merges.schema).parquet(f"{folder}/merges")
    gone = merges.where(F.col("kept_bib_id") != F.col("bibliographic_record_id"))
    (t.bib_records.join(gone, "bibliographic_record_id", "left_anti").select(*t.bib_records.columns)
     .write.parquet(f"{folder}/bib_records"))
    items = t.item_records
    target = gone.select(F.col("bibliographic_record_id").alias("associated_bib_record_id"), "kept_bib_id")
    (items.join(target, "associated_bib_record_id", "left")
     .withColumn("associated_bib_record_id", F.coalesce("kept_bib_id", "associated_bib_record_id")).select(*items.columns)
     .write.parquet(f"{folder}/item_records"))
    finish_load(spark, out_root, load)
    return merges


def merged_tables(t: LibraryTables, out_root: str) -> LibraryTables:
    """``t`` with the bibs and items of the latest complete merge."""
    folder = current_load(t.spark, out_root)
    return t.with_tables(**{name: t.spark.read.schema(t.table(name).schema).parquet(f"{folder}/{name}")
                            for name in ("bib_records", "item_records")})


def run_merge_duplicate_bibs(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_bibs(LibraryTables(spark, root), shared_dir(spark, "merged_bibs"))


MERGE_DUPLICATE_BIBS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT DISTINCT upper(regexp_extract(s.data, '\S+')) AS isbn, t.bibliographic_record_id AS bib
  FROM bib_tags t JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
  WHERE t.tag_number = 20 AND s.subfield = 'a' AND regexp_matches(s.data, '\S')
    AND t.bibliographic_record_id IN (SELECT bibliographic_record_id FROM bib_records)
), pairs AS (
  SELECT DISTINCT a.bib AS x, b.bib AS y FROM e a JOIN e b ON a.isbn = b.isbn
), reach(x, y) AS (
  SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y
), items AS (
  SELECT associated_bib_record_id AS bib, COUNT(*) AS n FROM item_records GROUP BY 1
), kept AS (
  SELECT r.x, first(r.y ORDER BY coalesce(i.n, 0) DESC, r.y) AS kept_bib_id
  FROM reach r LEFT JOIN items i ON i.bib = r.y GROUP BY r.x HAVING COUNT(*) > 1
)
SELECT k.x AS bibliographic_record_id, k.kept_bib_id,
       CASE WHEN k.x = k.kept_bib_id THEN 0 ELSE coalesce(i.n, 0) END AS items_moved
FROM kept k LEFT JOIN items i ON i.bib = k.x
"""

# --------------------------------------------------------------------------
# One spelling per heading.


HEADING_KINDS = {100: "name", 700: "name", 650: "subject", 655: "genre"}


def heading_key(data: Column | str) -> Column:
    """What spellings of one heading have in common: lower case, single blanks,
    nothing but text at the start, no white space or periods at the end."""
    text = F.regexp_replace(F.regexp_replace(F.lower(data), r"^\s+|[\s.]+$", ""), r"\s+", " ")
    return F.nullif(text, F.lit(""))


def _headings(t: LibraryTables) -> DataFrame:
    """Subfields ``a`` with the kind of heading they hold, null for others."""
    tag = F.col("tag_number")
    kinds = t.bib_tags.where(tag.isin(list(HEADING_KINDS))).groupBy("bibliographic_tag_id").agg(
        F.min(F.create_map(*[F.lit(x) for pair in HEADING_KINDS.items() for x in pair])[tag]).alias("kind"))
    return t.bib_subfields.where(F.col("subfield") == "a").join(kinds, "bibliographic_tag_id", "left")


def heading_changes(t: LibraryTables) -> DataFrame:
    """``(kind, heading, preferred_heading, rows_changed)`` for every stored
    spelling that is not the most used one of its heading; of equally used ones
    the smallest by code points is preferred."""
    forms = (_headings(t).where(F.col("kind").isNotNull()).groupBy("kind", F.col("data").alias("heading"))
             .agg(F.count(F.lit(1)).alias("rows_changed"))
             .withColumn("key", heading_key("heading")).where(F.col("key").isNotNull()))
    preferred = forms.groupBy("kind", "key").agg(
        F.min(F.struct(-F.col("rows_changed"), F.col("heading").alias("preferred"))).alias("best"))
    return (forms.join(preferred, ["kind", "key"]).where(F.col("heading") != F.col("best.preferred"))
            .select("kind", "heading", F.col("best.preferred").alias("preferred_heading"), "rows_changed"))


def unify_headings(t: LibraryTables, out_root: str) -> DataFrame:
    """Write the subfield table with preferred headings and return the changes;
    see ``unified_tables``.  Only rows that can hold a heading are joined."""
    spark, load = t.spark, uuid.uuid4().hex
    folder = f"{out_root}/{load}"
    found = heading_changes(t)
    found.write.parquet(f"{folder}/changes")
    found = spark.read.schema(found.schema).parquet(f"{folder}/changes")
    columns = t.bib_subfields.columns
    renamed = (_headings(t).join(found.select("kind", F.col("heading").alias("data"), "preferred_heading"), ["kind", "data"], "left")
               .withColumn("data", F.coalesce("preferred_heading", "data")).select(*columns))
    others = t.bib_subfields.where(~F.col("subfield").eqNullSafe("a"))
    others.unionByName(renamed).write.parquet(f"{folder}/bib_subfields")
    finish_load(spark, out_root, load)
    return found


def unified_tables(t: LibraryTables, out_root: str) -> LibraryTables:
    """``t`` with the subfields of the latest complete unification."""
    stored = f"{current_load(t.spark, out_root)}/bib_subfields"
    return t.with_tables(bib_subfields=t.spark.read.schema(t.bib_subfields.schema).parquet(stored))


def run_unify_headings(spark: SparkSession, root: str) -> DataFrame:
    return unify_headings(LibraryTables(spark, root), shared_dir(spark, "unified_headings"))


UNIFY_HEADINGS_SQL = r"""
WITH forms AS (
  SELECT CASE t.tag_number WHEN 650 THEN 'subject' WHEN 655 THEN 'genre' ELSE 'name' END AS kind, s.data AS heading,
         COUNT(*) AS n
  FROM bib_tags t JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
  WHERE t.tag_number IN (100, 700, 650, 655) AND s.subfield = 'a' AND s.data IS NOT NULL GROUP BY 1, 2
), keyed AS (
  SELECT *, regexp_replace(regexp_replace(lower(heading), '^\s+|[\s.]+$', '', 'g'), '\s+', ' ', 'g') AS k FROM forms
), best AS (
  SELECT kind, heading, n, first_value(heading) OVER (PARTITION BY kind, k ORDER BY n DESC, heading) AS preferred
  FROM keyed WHERE k <> ''
)
SELECT kind, heading, preferred AS preferred_heading, n AS rows_changed FROM best WHERE heading <> preferred
"""

# --------------------------------------------------------------------------
# Titles catalogued twice without a common ISBN.


def _words(text: str) -> Column:
    """Distinct lower-case runs of letters and digits, in order."""
    found = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
    return F.coalesce(found, F.array().cast("array<string>"))


def _without_one_word(sets: DataFrame) -> DataFrame:
    """``(core, words)``: what is left of each set without each of its words."""
    return sets.select("words", F.explode("words").alias("word")).select(
        F.array_remove("words", F.col("word")).alias("core"), "words")


def _similar_short_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``(words_1, words_2)`` of similar sets that can lack one word of their
    common words at most: one set is the other without a word, or both are the
    same set without a word each."""
    size = F.size("words")
    smaller = sets.where(size * 100 >= (size + 1) * percent).select(F.col("words").alias("core"), F.col("words").alias("words_1"))
    cores = _without_one_word(sets.where((size - 1) * 100 >= size * percent))
    inside = smaller.join(cores.withColumnRenamed("words", "words_2"), "core")
    swapped = _without_one_word(sets.where((size - 1) * 100 >= (size + 1) * percent))
    one, two = (swapped.withColumnRenamed("words", f"words_{i}") for i in (1, 2))
    beside = one.join(two, "core").where(F.col("words_1") < F.col("words_2"))
    return inside.unionByName(beside).select(F.least("words_1", "words_2").alias("words_1"),
                                             F.greatest("words_1", "words_2").alias("words_2"))


def _similar_long_sets(sets: DataFrame, percent: int, longer_than: int) -> DataFrame:
    """``(words_1, words_2)`` of sets that may be similar, one of them at least
    with more words than ``longer_than``.

    Each set is listed under its rarest words only: two sets that similar must
    share one of them.
    """
    words = (sets.where(F.size("words") * 100 >= (longer_than + 1) * percent)
             .select("words", F.explode("words").alias("word")))
    # Ties go by the word itself, so all sets follow one order.
    ranked = words.join(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word").groupBy("words").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("rare"))
    size = F.size("rare")
    listed = size - F.ceil(size * percent / 100).cast("int") + 1
    index = ranked.select("words", size.alias("size"), F.explode(F.slice("rare", F.lit(1), listed)).alias("entry"))
    left, right = (index.select(F.col("entry.word").alias("word"), F.col("words").alias(f"words_{i}"), F.col("size").alias(f"size_{i}"))
                   for i in (1, 2))
    near = (F.col("size_1") * 100 >= F.col("size_2") * percent) & (F.col("size_2") * 100 >= F.col("size_1") * percent)
    long = F.greatest("size_1", "size_2") > longer_than
    return (left.join(right, "word").where((F.col("words_1") < F.col("words_2")) & near & long)
            .select("words_1", "words_2").distinct())


def similar_word_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``(words_1, words_2, similarity)`` of different word sets, ``words_1``
    first in order, whose common words are at least ``percent`` of all words in
    either.

    Most titles have so few words that a similar one differs by a word; these
    are found by equal sets, however frequent their words are.  Only longer ones
    are looked up by their rarest words.
    """
    short = 199 // (100 - percent) if percent < 100 else 0
    pairs = _similar_short_sets(sets.where(F.size("words") <= short), percent).unionByName(
        _similar_long_sets(sets, percent, short))
    common, either = F.size(F.array_intersect("words_1", "words_2")), F.size(F.array_union("words_1", "words_2"))
    return pairs.where(common * 100 >= either * percent).withColumn("similarity", common / either)


def similar_bibs(t: LibraryTables, percent: int = 80) -> DataFrame:
    """``(bib_id_1, bib_id_2, similarity)``: pairs of bibs with nearly equal
    titles, matching authors and no common ISBN.

    Titles match by their words, in any order, case and punctuation; authors
    match when they have the same words or one bib names none.  Equal titles are
    compared with others once, whatever the number of bibs that carry them.
    """
    isbns = isbn_entries(t).groupBy("bibliographic_record_id").agg(F.collect_set("isbn").alias("isbns"))
    bibs = (t.bib_records.select("bibliographic_record_id", _words("browse_title").alias("words"), _words("browse_author").alias("author"))
            .where(F.size("words") > 0).join(isbns, "bibliographic_record_id", "left"))
    titles = bibs.select("words").distinct()
    similar = similar_word_sets(titles, percent).unionByName(
        titles.select(F.col("words").alias("words_1"), F.col("words").alias("words_2"), F.lit(1.0).alias("similarity")))
    one, two = (bibs.select(F.col("words").alias(f"words_{i}"), F.col("author").alias(f"author_{i}"), F.col("isbns").alias(f"isbns_{i}"),
                            F.col("bibliographic_record_id").alias(f"id_{i}")) for i in (1, 2))
    authors = (F.col("author_1") == F.col("author_2")) | (F.size("author_1") == 0) | (F.size("author_2") == 0)
    apart = ~F.coalesce(F.arrays_overlap("isbns_1", "isbns_2"), F.lit(False))
    once = (F.col("words_1") != F.col("words_2")) | (F.col("id_1") < F.col("id_2"))
    return (similar.join(one, "words_1").join(two, "words_2").where(authors & apart & once & (F.col("id_1") != F.col("id_2")))
            .select(F.least("id_1", "id_2").alias("bib_id_1"), F.greatest("id_1", "id_2").alias("bib_id_2"), "similarity"))


def run_similar_bibs(spark: SparkSession, root: str) -> DataFrame:
    return similar_bibs(LibraryTables(spark, root))


SIMILAR_BIBS_SQL = r"""
WITH b AS (
  SELECT bibliographic_record_id AS id, list_distinct(regexp_extract_all(lower(browse_title), '[\pL\pN]+')) AS title,
         list_sort(list_distinct(regexp_extract_all(lower(coalesce(browse_author, '')), '[\pL\pN]+'))) AS author
  FROM bib_records
), isbns AS (
  SELECT DISTINCT t.bibliographic_record_id AS id, upper(regexp_extract(s.data, '\S+')) AS isbn
  FROM bib_tags t JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
  WHERE t.tag_number = 20 AND s.subfield = 'a' AND regexp_matches(s.data, '\S')
), pairs AS (
  SELECT x.id AS bib_id_1, y.id AS bib_id_2, len(list_intersect(x.title, y.title)) AS common,
         len(x.title) + len(y.title) - len(list_intersect(x.title, y.title)) AS either
  FROM b x JOIN b y ON x.id < y.id AND (x.author = y.author OR len(x.author) = 0 OR len(y.author) = 0)
)
SELECT bib_id_1, bib_id_2, common / either AS similarity FROM pairs
WHERE common > 0 AND 100 * common >= 80 * either
  AND NOT EXISTS (SELECT 1 FROM isbns i JOIN isbns j USING (isbn) WHERE i.id = bib_id_1 AND j.id = bib_id_2)
"""
