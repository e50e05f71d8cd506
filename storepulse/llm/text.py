"""Column expressions for texts and their words. White space means the six ASCII blanks."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(column, F.lit(""))


def utf8_bytes(column: Column | str = "text") -> Column:
    """The text's bytes, with null read as empty."""
    return text_or_empty(column).cast("binary")


def words(text: Column) -> Column:
    """The runs of characters between white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def collapse_whitespace(text: Column) -> Column:
    """The text with one space for each run of white space."""
    # Lone spaces, which are nearly all of the runs, are not matched and so not copied one by one.
    return F.regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))", " "
    )


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    An expression that is used inside an array function is otherwise computed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
