"""Quality rules: thresholds on text statistics, compiled into one projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.text import let, words_of
from trafficlens.tables import table_path

SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the",
              "this", "to", "was", "with",
              "auf", "das", "dem", "den", "der", "des", "die", "ein", "ist", "mit", "sich", "und", "von", "zu",
              "au", "dans", "du", "est", "et", "il", "les", "pour", "que", "qui", "un", "une",
              "con", "de", "del", "el", "en", "la", "las", "los", "para", "por", "se", "su", "y")

#: Lowest and highest value of each ratio (None: no bound) that a kept text may have.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2.0, 15.0),
    "symbols_per_word": (None, 0.3),
    "stop_word_ratio": (0.02, None),
    "dup_line_ratio": (None, 0.3),
}
REPEAT_WINDOW = 8


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of words that occurs twice or more in the text.

    Windows are compared by 64-bit hash, built by joining the hashes of ever
    longer runs of words.  Only texts in which a hash repeats are sorted; the
    covered words follow from the gaps between the starts.
    """
    def starts_of_repeats(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return let(ordered, lambda o: F.array_sort(F.array_distinct(F.flatten(F.filter(
            F.zip_with(o, F.slice(o, 2, F.size(o)),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"]))),
            lambda pair: pair.isNotNull())))))

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                          lambda a, b: F.coalesce(F.least(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    def of_words(w: Column) -> Column:
        hashes, length = F.transform(w, lambda word: F.xxhash64(word)), 1
        while length < window:
            step = min(length, window - length)
            hashes = joined(hashes, step)
            length += step
        whole = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))))
        return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                   .otherwise(let(starts_of_repeats(h), covered)))

    return let(words, of_words).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document with the counts that the rules use; a null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    stop_words = [form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())]
    return counted.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).cast("long")
        .alias("n_stop_words"))


def within_thresholds(thresholds: dict[str, tuple[float | None, float | None]] = THRESHOLDS) -> Column:
    """The threshold table as one boolean expression over the counts of a text."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    rules = [ratios[name] >= low for name, (low, _) in thresholds.items() if low is not None]
    rules += [ratios[name] <= high for name, (_, high) in thresholds.items() if high is not None]
    return reduce(Column.__and__, rules, F.lit(True))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` (too short or too repetitive) and ``kept`` for each document.

    Null, empty and blank texts fail; equal rows get equal verdicts; columns
    of ``docs`` other than ``doc_id`` and ``text`` are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_statistics(docs).select("*", failed.alias("base_failed"), (~failed & within_thresholds()).alias("kept"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return apply_rules(spark.read.parquet(table_path(tables_dir, "documents")))
