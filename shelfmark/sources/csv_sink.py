"""CSV output in the dialect the exported reports use.

UTF-8, comma-separated, a header line, CRLF line ends, text quoted only when
it needs to be with embedded quotes doubled, NULL and empty text both written
as nothing, timestamps as ``yyyy-MM-dd HH:mm:ss``.  Leading and trailing
blanks are kept, as Spark's writer would otherwise trim them.

Output is a folder of part files written by the executors; ``single_file``
coalesces to one part and is meant only for small, bounded reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.storage import write_counted

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV to the folder ``path``, replacing what was there, and
    return the number of rows."""
    out = df.coalesce(1) if single_file else df
    return write_counted(out, lambda writer: writer.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read an exported report back (text columns unless a schema is given)."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
