"""Text counts and ratios as Spark column expressions. They require no shuffle or word list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthfold.functions.arrays import let
from monthfold.llm.documents import WHITE_SPACE

# Java regexes recognize only ASCII whitespace by default.
WORD_PATTERN = r"\S+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# Words this short are mostly stop words, which are rare in keyword lists.
SHORT_WORD_LENGTH = 3

# Numerator and denominator of each ratio. Unlike the fraction of distinct words, none drifts with text length:
# a rule learned from short, low-quality documents must not reject long prose.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of counts computed over the full text, which must not be null.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_stutters`` counts words equal to the previous word.
    ``n_repeat_words`` counts words covered by 5-grams that occur more than once in the text, including the first
    occurrence. N-grams are compared by a 64-bit hash.
    """

    def build_counts(
        words: Column, lines: Column, chars: Column, non_letters: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(chars),
            "n_symbols": _count_characters(non_letters, SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_non_letters": F.length(non_letters),
            "n_digits": _count_characters(non_letters, r"\p{Nd}"),
            "n_capitals": _count_characters(chars, r"\p{Lu}"),
            "n_short_words": F.size(
                F.filter(words, lambda word: F.length(word) <= SHORT_WORD_LENGTH)
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def with_characters(words: Column, lines: Column) -> Column:
        def with_non_letters(chars: Column) -> Column:
            return let(
                F.regexp_replace(chars, r"\p{L}+", ""),
                lambda non_letters: build_counts(words, lines, chars, non_letters),
            )

        return let(F.concat_ws("", words), with_non_letters)

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
        ).alias("lines"),
    )
    return let(
        parts, lambda tokenized: with_characters(tokenized["words"], tokenized["lines"])
    )


def text_features(counts: Column) -> dict[str, Column]:
    """Return the features for quality rules by name: the word count and the ``RATIOS``, treating 0 / 0 as 0."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double")} | ratios


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    def hash_window(word: Column, start: Column) -> Column:
        return F.xxhash64(
            word, *(words[start + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, index - 1)["window"],
                F.get(sorted_windows, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping_words),
            F.lit(0),
            lambda acc, count: acc + count,
        )

    def count_repeats(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        repeated_word_count = let(
            let(F.sort_array(indexed_windows), find_repeated_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), repeated_word_count
        ).otherwise(0)

    windows = F.transform(
        F.slice(words, 1, F.size(words) - REPEAT_WINDOW + 1), hash_window
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(windows, count_repeats)).otherwise(
        0
    )
