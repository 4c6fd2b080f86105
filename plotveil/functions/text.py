"""Tokenization, trimming and fingerprinting of text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind

# ASCII whitespace, which is also what `\s` matches in Spark's regular expressions.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_white_space(text: Column | str) -> Column:
    """Strip ASCII whitespace from both ends; Spark's `trim` strips only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def replace(text: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of a literal string."""
    return F.replace(text, F.lit(old), F.lit(new))


def strip_nul(text: Column | str) -> Column:
    """Remove NUL characters (U+0000), which many data stores and text tools don't support."""
    return replace(text, "\0", "")


def words(text: Column | str) -> Column:
    """Split on ASCII whitespace and drop empty strings; punctuation stays attached."""
    return F.array_remove(F.split(text, r"\s"), "")


def tokenize_text(text: Column | str) -> Column:
    """Lowercase the text and split it into `words`."""
    return words(F.lower(text))


def has_tokens(text: Column | str) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return trim_white_space(text) != ""


def term_frequencies(text: Column | str) -> Column:
    """Count each distinct token without a shuffle, returning structs of `term` and `n`."""

    def count_runs(sorted_tokens: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_tokens,
                lambda token, idx: F.when(
                    ~F.equal_null(token, F.get(sorted_tokens, idx + 1)), idx
                ),
            )
        )
        return bind(run_ends, lambda ends: build_term_counts(sorted_tokens, ends))

    def build_term_counts(sorted_tokens: Column, run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, idx: F.struct(
                F.get(sorted_tokens, end).alias("term"),
                (end - F.coalesce(F.get(run_ends, idx - 1), F.lit(-1))).alias("n"),
            ),
        )

    return bind(F.sort_array(tokenize_text(text)), count_runs)


def fingerprint(text: Column | str) -> Column:
    """Return the MD5 hex digest used to identify a text in reports."""
    return F.md5(text)
