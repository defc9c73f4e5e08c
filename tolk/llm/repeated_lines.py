"""Lines that many documents share, dropped from all of them, with built-in functions only.

Lines are compared without white space at their ends and without regard to the case of A-Z. Each
document's distinct lines are hashed and counted, partly before the shuffle, so a line that stands in a
third of all documents is no hot spot. What is then known about each document are the places of its
repeated lines; the rest is joined again in order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored
from tolk.operators.snapshot import bounded_broadcast

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What a line is compared by: stripped at both ends, A-Z lower-cased, all else as it is."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(stripped) == F.length(stripped)  # then the faster function does the same
    return F.when(ascii_only, F.lower(stripped)).otherwise(
        F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))


def _hashes(key: Column) -> list[Column]:
    """Two hashes of a key, 96 bits together, so that different lines practically never meet."""
    return [F.xxhash64(key).alias("h"), F.hash(key).alias("g")]


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_documents: int = 10,
                        least_length: int = 1) -> DataFrame:
    """The id column, ``text`` without its repeated lines, ``n_lines`` and ``n_dropped`` for every row.

    A line goes if its key has ``least_length`` characters or more and stands in ``least_documents`` rows or
    more, however often in each. Lines end at line feeds. ``text`` is null if no line is left, and
    ``n_lines`` counts the lines before dropping. A null or empty text is one empty line. Ids may be null or
    repeat: every row is a document of its own. Other columns are not looked at.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    lines = F.split("text", "\n")
    long_enough = F.length("key") >= least_length

    distinct = F.explode(F.array_distinct(F.transform(lines, line_key)))
    repeated = stored(texts.select(distinct.alias("key")).where(long_enough).select(*_hashes(F.col("key")))
                      .groupBy("h", "g").count().where(F.col("count") >= least_documents).select("h", "g"))

    # A document is found again by its id and text: rows that are equal in both lose the same lines.
    document = [F.col("id"), F.xxhash64("text").alias("a"), F.hash("text").alias("b")]
    placed = (texts.select(*document, F.posexplode(lines).alias("place", "line"))
              .select("id", "a", "b", "place", line_key(F.col("line")).alias("key")).where(long_enough)
              .select("id", "a", "b", "place", *_hashes(F.col("key"))))
    dropped = (placed.join(bounded_broadcast(repeated), ["h", "g"], "left_semi")
               .groupBy("id", "a", "b").agg(F.collect_set("place").alias("gone")))

    whole = texts.select(*document, "text").alias("d")
    same = F.expr("d.id <=> r.id AND d.a = r.a AND d.b = r.b")
    n_lines = F.size(lines)
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("text")).when(
        F.size("gone") < n_lines, F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return (whole.join(dropped.alias("r"), same, "left").select("d.id", "text", "gone")
            .select(F.col("id").alias(id_column), kept.alias("text"), n_lines.cast("long").alias("n_lines"),
                    F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped")))


def document_lines(spark: SparkSession, location: str) -> DataFrame:
    """What is left of all ``documents`` without lines that ten or more of them share, as a digest."""
    rows = drop_repeated_lines(read_table(spark, location, "documents"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
