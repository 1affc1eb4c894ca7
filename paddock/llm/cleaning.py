"""Line-first text cleaning with built-in functions only.

Every line is judged on its own: by its punctuation, as navigation, as a list of
links and as boilerplate. Failing lines are removed, and a text that loses too much is rejected.
Whole texts with too few or too many repeated words are rejected outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.readers import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words
MAX_LOST = 50  # percent of characters
_SPACE = "[\\x20\\x09-\\x0D]+"
_SYMBOLS = "[#*$%&|<>]"
LIST_WORDS = 40  # from here on, a line without any punctuation is a list of keywords

#: Wording of notices that surround a page's own text.
BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "use cookies", "enable javascript", "subscribe to our newsletter", "click here", "lorem ipsum",
               "sign up for", "follow us on")

#: Lines that only lead elsewhere.
MENU_LINES = ("home", "menu", "search", "log in", "login", "sign in", "sign up", "register", "read more", "learn more",
              "show more", "next", "previous", "next page", "previous page", "back to top", "skip to content",
              "skip to main content", "share", "print", "contact us", "about us", "site map", "sitemap")


def _n_words(line: Column) -> Column:
    return F.size(F.split(F.trim(line), _SPACE))


def punctuation_fails(line: Column) -> Column:
    """Many symbols or doubled marks for the line's words, or very many words without any punctuation."""
    marks = F.regexp_count(line, F.lit("[#*$%&<>]+|[!?]{2,}"))
    return (marks * 3 > _n_words(line)) | ((_n_words(line) >= LIST_WORDS) & ~line.rlike("\\p{Punct}|\\p{IsPunctuation}"))


def navigation_fails(line: Column) -> Column:
    """A menu's label, or entries and table cells: separators or wide gaps between nearly every few words."""
    bars = F.regexp_count(line, F.lit("[|»›·•]|\\x20>\\x20|(?<=[^\\x20\\t])(\\t|\\x20{3,})(?=[^\\x20\\t])"))
    return ((bars >= 2) & (bars * 5 > _n_words(line))) | F.lower(F.trim(line)).isin(*MENU_LINES)


def links_fail(line: Column) -> Column:
    """Web addresses make up more than half of the line."""
    rest = F.regexp_replace(line, "(https?://|www\\.)[^\\x20\\x09-\\x0D]+", "")
    return F.char_length(rest) * 2 < F.char_length(line)


def boilerplate_fails(line: Column) -> Column:
    """A short line around a notice's wording; long lines merely mention it."""
    return (F.char_length(line) < 200) & F.lower(line).rlike("|".join(BOILERPLATE))


def clean_lines(text: Column) -> Column:
    """The text's lines that pass every rule, in order."""
    return F.filter(F.split(text, "\n"), lambda line: ~(
        punctuation_fails(line) | navigation_fails(line) | links_fail(line) | boilerplate_fails(line)))


def _pair_up(hashes: str, distance: int) -> Column:
    """Hash of each element with the one ``distance`` further on."""
    return F.zip_with(hashes, F.slice(hashes, distance + 1, F.greatest(F.size(hashes), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict for every row, plus ``clean_text``, the lines that passed.

    ``n_repeat_words`` counts the words inside eight-word windows that occur twice or
    more in the text, every occurrence included. All rows keep their own task: windows
    are compared inside the row. A null text counts as empty and is not kept.
    """
    step = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    step = step.select("*", F.array_remove(F.split("text", _SPACE), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
                       F.array_join(clean_lines(F.col("text")), "\n").alias("clean_text"))
    step = step.select(
        id_column, "clean_text", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.char_length("text").alias("chars"), F.transform("words", lambda w: F.xxhash64(w)).alias("h1"))
    # Eight words in three doublings; the last seven positions start no whole window.
    step = step.withColumn("h2", _pair_up("h1", 1)).drop("h1")
    step = step.withColumn("h4", _pair_up("h2", 2)).drop("h2")
    step = step.withColumn("h8", F.slice(_pair_up("h4", 4), 1, F.greatest(F.col("n_words").cast("int") - (WINDOW - 1),
                                                                          F.lit(0)))).drop("h4")
    step = step.withColumn("sorted", F.when(
        F.size(F.array_distinct("h8")) < F.size("h8"),
        F.array_sort(F.transform("h8", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("h8")
    step = step.withColumn("found", F.array_sort(F.transform(
        F.filter("sorted", lambda s, k: (s["h"] == F.get("sorted", k - 1)["h"]).eqNullSafe(True)
                 | (s["h"] == F.get("sorted", k + 1)["h"]).eqNullSafe(True)), lambda s: s["i"]))).drop("sorted")
    covered = F.aggregate(
        F.zip_with("found", F.slice("found", 2, F.greatest(F.size("found"), F.lit(1))),
                   lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    step = step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    lost = (F.col("chars") - F.char_length("clean_text")) * 100 > MAX_LOST * F.col("chars")
    return step.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & ~lost).alias("kept"), "clean_text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality(read_table(spark, tables_dir, "documents")).drop("clean_text")
