"""Text cleaning: MO code tokens, code-list lines, addresses, names and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The white-space characters of Java's regex class \s: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Leading and trailing white space removed (no regular expression per row)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for a string that is empty or only white space; NULL stays NULL."""
    return F.length(strip_white_space(c)) == 0


def mo_tokens(c: Column | str) -> Column:
    """MO codes of a report: pieces split at runs of white space, empty pieces dropped.

    NULL gives NULL (no tokens when exploded).
    """
    return F.array_remove(F.split(_col(c), r"\s+"), "")


def mo_pieces(c: Column | str) -> Column:
    """MO codes split at every single space, keeping empty pieces and repeats."""
    return F.split(_col(c), " ")


def code_of_line(c: Column | str) -> Column:
    """Code of a code-list line: the text before its first space, the whole line if none."""
    return F.get(F.split(_col(c), " ", 2), 0)


def description_of_line(c: Column | str) -> Column:
    """Everything after the first space, verbatim; NULL when the line has no space."""
    return F.get(F.split(_col(c), " ", 2), 1)


def collapse_spaces(c: Column | str) -> Column:
    """Leading and trailing white space removed, inner runs replaced by one space; case kept."""
    return F.regexp_replace(strip_white_space(c), r"\s+", " ")


def canonical_name(c: Column | str) -> Column:
    """Leading and trailing white space removed, then Unicode upper case."""
    return F.upper(strip_white_space(c))


def parse_money(c: Column | str) -> Column:
    """Amount of a money text such as ``$54,321``: '$' and ',' removed, surrounding white
    space ignored; anything that is then not digits with at most one decimal point and a sign
    (``-``, ``N/A``, ``250000+``, ``NaN``) is NULL."""
    cleaned = strip_white_space(F.translate(_col(c), "$,", ""))
    return F.when(cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), cleaned.try_cast("double"))
