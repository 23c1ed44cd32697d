"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder of tables)`` and returns a DataFrame;
``run`` writes every stage as Parquet before the next one reads it.  Stages
accept empty tables, null ids and texts, repeated rows and further columns, which
they hand on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.benchmark_leaks import without_leaks
from shelfmark.llm.fuzzy_lines import remove_near_lines
from shelfmark.llm.near_duplicates import near_duplicates
from shelfmark.llm.packing import pack_documents, tokenizer_file
from shelfmark.llm.quality_rules import passing_documents
from shelfmark.llm.steps import rows_with, rows_without, stored
from shelfmark.session import checkpoint_dir


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return passing_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one, and the documents that
    consist of nothing else.  ``n_chars`` follows the shorter text."""
    # Rows travel as a whole, so columns named like the operator's own stay as they are.
    left = remove_near_lines(docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns]).alias("row")))
    left = left.where(~((F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(row.alias("row")).select("row.*")


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, exact copies included.

    Rows are told apart by id and text, so a repeated id loses only the rows
    whose text another row has.  Rows without a text stay, but for exact copies.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    rows = stored(found.groupBy(F.col("doc_id").alias("_row")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")), "rows")
    repeated = rows.where("kept and n > 1")
    once = rows_without(keyed, "_row", rows.where("not kept or n > 1"))
    return once.unionByName(rows_with(keyed, "_row", repeated).join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and pack into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicate removal", near_copies),
          ("benchmark decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of one folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
