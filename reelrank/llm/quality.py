"""Threshold-based quality rules, compiled into a single projection of DataFrame functions.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A. Each text is evaluated
independently, so there is no shuffle, and the cost is O(n log n) in the text length.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import SPACE, WORD, let, named, text_or_empty, split_words

WINDOW_WORDS = 5
SYMBOL = "[#*$%&|<>]"
BULLET_LINE = f"^[{SPACE}]*+[-*•‣◦▪]"
ELLIPSIS_LINE = rf"(\.\.\.|…)[{SPACE}]*+\z"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this have not".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
    *"de la le et les en un du une que est pour qui dans par sur pas avec".split(),
    *"el y los las se del por con no una su para es al lo como".split(),
)


class Threshold(NamedTuple):
    """A rule bounding `measure` by `low` and `high` in texts of at least `min_words` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: F.try_divide(counts[numerator], counts[denominator])


MEASURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "lettered_word_share": _ratio("n_lettered_words", "n_words"),
    "capital_word_share": _ratio("n_capital_words", "n_words"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}
# Language-independent rules that reject texts that are too short or too repetitive.
BASIC_RULES = (Threshold("words", low=10), Threshold("repeated_word_share", high=0.2))
PROSE_RULES = (
    *BASIC_RULES,
    Threshold("mean_word_length", low=2, high=15),
    Threshold("symbols_per_word", high=0.1),
    Threshold("stop_word_share", low=0.02, min_words=50),
    Threshold("lettered_word_share", low=0.6),
    Threshold("capital_word_share", high=0.5),
    Threshold("duplicate_line_share", high=0.5),
    Threshold("bullet_line_share", high=0.9, min_words=50),
    Threshold("ellipsis_line_share", high=0.3, min_words=50),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Threshold] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts used by `MEASURES`, measures violating `rules` (`failed`) and a `kept` flag.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted.
    `n_dup_lines` counts lines identical to an earlier line. `n_repeat_words` counts words covered
    by 5-grams that occur more than once in the text. For other languages, pass lowercase
    `stop_words`.

    A null text is treated as empty: all its counts are 0, and a ratio with a zero denominator
    violates no rule. Bounds are inclusive. Long texts are not truncated, and duplicate rows get the
    same result. Existing columns with the same names as the output columns are replaced; others are
    preserved. Empty input produces an empty result.
    """
    if unknown := {rule.measure for rule in rules} - MEASURES.keys():
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {sorted(MEASURES)}."
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = (
            F.when(_violates_rule(rule, counts), rule.measure) for rule in rules
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed", failed).withField("kept", F.size(failed) == 0)

    # Emit the columns from a generator so they are computed once, regardless of downstream filters.
    quality_columns = F.inline(
        F.array(let(_compute_text_counts(text_or_empty(), stop_words), evaluate_rules))
    )
    passthrough_columns = documents.drop(
        *documents.select(quality_columns).columns
    ).columns
    return documents.select(*map(named, passthrough_columns), quality_columns)


def _violates_rule(rule: Threshold, counts: Column) -> Column:
    value = MEASURES[rule.measure](counts)
    out_of_bounds = (value < F.lit(rule.low)) | (value > F.lit(rule.high))
    return (counts["n_words"] >= rule.min_words) & out_of_bounds


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def build_counts(parsed_text: Column) -> Column:
        words = parsed_text["words"]
        lines = parsed_text["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_stop_words": count_matching(
                words, lambda word: F.lower(word).isin(*stop_words)
            ),
            "n_lettered_words": count_matching(
                words, lambda word: word.rlike(r"\p{L}")
            ),
            "n_capital_words": count_matching(
                words, lambda word: word.rlike(r"^\p{Lu}{2}\P{Ll}*+\z")
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.rlike(BULLET_LINE)
            ),
            "n_ellipsis_lines": count_matching(
                lines, lambda line: line.rlike(ELLIPSIS_LINE)
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the `words` covered by an n-gram that occurs more than once."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda total, n: total + n
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, index: F.struct(ngram.alias("window"), index.alias("start")),
        )
        repeated_word_count = let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(F.size(F.array_distinct(ngrams)) == F.size(ngrams), 0).otherwise(
            repeated_word_count
        )

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), build_ngram
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(ngrams, count_from_ngrams)
    ).otherwise(0)
