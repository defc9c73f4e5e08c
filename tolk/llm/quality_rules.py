"""Quality rules: a table of thresholds, compiled into one Spark projection.

The statistics are Spark expressions over the text and each rule bounds one of them, or a ratio of
two. No user function takes part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import let, read_table

# Frequent short words of the languages the corpus is to hold.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "der", "die", "und", "das", "ist", "den",
              "von", "zu", "mit", "le", "la", "les", "de", "des", "et", "un", "une", "que", "en", "el", "los", "las", "y", "por")
# name, numerator, denominator (None: the number itself), least, most. Null bounds don't apply.
RULES = (
    ("word length", "word_chars", "n_words", 2.0, 20.0),
    ("symbols per word", "n_symbols", "n_words", None, 0.25),
    ("stop words per word", "n_stop_words", "n_words", 0.02, None),
    ("repeated lines", "n_dup_lines", "n_lines", None, 0.3),
)
_SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more.

    Windows are sorted with their places, so equal ones stand side by side; each repeated window then
    covers its three places, less those that the repeated window before it covers.
    """
    def windows(w: Column) -> Column:
        hashed = F.transform(w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.sort_array(F.slice(hashed, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))))

    def repeated(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        return F.aggregate(places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))["n"]

    return let(let(windows(words), repeated), covered)


def text_statistics(text: Column) -> dict[str, Column]:
    """What the rules look at, as expressions over a text that isn't null."""
    words = _words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, _SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "n_repeat_words": let(words, _repeated_words),
    }


def passes(rules: Sequence[tuple]) -> Column:
    """True if every rule's value is within its bounds."""
    ok = F.lit(True)
    for _, over, under, least, most in rules:
        value = F.col(over) if under is None else F.try_divide(F.col(over), F.col(under))
        for bound, within in ((least, value >= F.lit(least)), (most, value <= F.lit(most))):
            ok = ok & (F.coalesce(within, F.lit(False)) if bound is not None else F.lit(True))
    return ok


def apply_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[tuple] = RULES,
                least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The id column, the statistics, ``base_failed`` and ``kept`` for every row.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` % of them repeated.
    ``kept``: not that, and all ``rules`` hold. Null texts count as empty. Ids may be null or repeat.
    """
    rows = docs.select(F.col(id_column).alias(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    rows = rows.select(id_column, *[c.alias(name) for name, c in text_statistics(F.col("_text")).items()])
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))


def document_rules(spark: SparkSession, location: str) -> DataFrame:
    """Quality rules over all ``documents``."""
    return apply_rules(read_table(spark, location, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words")
