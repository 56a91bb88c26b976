"""Text normalisation that matches Python's ``str`` semantics on Spark columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts, as a regex class that
# both Java regex and RE2 understand.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same characters as a plain string, for btrim (no regex needed).
WHITESPACE_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A letter that starts the text or follows a non-letter: where title case
# puts a capital.
_WORD_START_SPLIT = r"(?<=\P{L})(?=\p{L})"

# ASCII letters, and what makes a letter after it a capital but is no space. Both are written out sign by sign:
# Java looks those up in a table, but tries the ranges of a negated class one by one.
_LETTERS = f"[{string.ascii_letters}]"
_MARKS = "[" + "".join(rf"\x{code:02x}" for code in range(128) if chr(code) not in string.ascii_letters + " ") + "]"

# Stands between a mark and the letter after it, so that initcap sees a new word. ASCII text can't hold it.
_WORD_BREAK = "\ufdd0 "

# A text of signs up to U+00FF whose small letter and capital are one sign each and lead to each other. Sharp s, the micro
# sign and y with two dots have other capitals.
_COMMON_SIGNS = r"^[\x00-\xb4\xb6-\xde\xe0-\xfe]*\z"

# Begins a key that is a title already.
_IS_TITLE = "\ufdd0"


def strip_whitespace(col: Column) -> Column:
    """Remove white space (tabs and Unicode spaces included) at both ends."""
    # btrim looks every end up in the whole list, which most texts don't need: they begin and end with a visible ASCII sign.
    # Texts are compared byte by byte, and the last byte of any other sign is no visible ASCII sign.
    last = F.substring(col.cast("binary"), -1, 1)
    bare = (col >= "!") & (col < "\x7f") & last.between(bytearray(b"!"), bytearray(b"~"))
    return F.when(bare, col).otherwise(F.btrim(col, F.lit(WHITESPACE_CHARS)))


def title_case(col: Column) -> Column:
    """Lower-case the text, then upper-case every letter that starts it or follows a non-letter.

    ``initcap`` only capitalises after a space; this also capitalises after
    hyphens, apostrophes and digits (``t-light`` -> ``T-Light``,
    ``3d`` -> ``3D``), as Python's ``str.title`` does.
    """
    broken = F.regexp_replace(col, f"{_MARKS}(?={_LETTERS})", "$0" + _WORD_BREAK)
    ascii_title = F.replace(F.initcap(broken), F.lit(_WORD_BREAK), F.lit(""))
    # Beyond ASCII, initcap capitalises some letters, such as a leading sharp s, in another way.
    return F.when(F.octet_length(col) == F.length(col), ascii_title).otherwise(_title_by_pieces(col))


def title_key(col: Column) -> Column:
    """A text that is the same for all texts with the same title, and for no others.

    It takes less time than the title, which :func:`title_of_key` makes of it.
    """

    def is_common(text: Column) -> Column:
        return (F.octet_length(text) == F.length(text)) | text.rlike(_COMMON_SIGNS)

    title = _title_by_pieces(col)
    small = F.lower(title)
    # Dotless i, for one, has the capital of a common letter, so a text with rare signs can share its title with a common one.
    shared = is_common(small) & (title_case(small) == title)
    rare = F.when(shared, small).otherwise(F.concat(F.lit(_IS_TITLE), title))
    return F.when(is_common(col), F.lower(col)).otherwise(rare)


def title_of_key(key: Column) -> Column:
    """The title of the texts that have this :func:`title_key`."""
    return F.when(key.startswith(_IS_TITLE), F.substring(key, 2, 2**31 - 1)).otherwise(title_case(key))


def _title_by_pieces(col: Column) -> Column:
    pieces = F.split(F.lower(col), _WORD_START_SPLIT)

    def capitalise(piece: Column) -> Column:
        head = piece.substr(F.lit(1), F.lit(1))
        rest = piece.substr(F.lit(2), F.length(piece))
        return F.when(head.rlike(r"^\p{L}"), F.concat(F.upper(head), rest)).otherwise(piece)

    return F.array_join(F.transform(pieces, capitalise), "")


def zero_pad(col: Column, width: int = 5) -> Column:
    """Left-pad with zeros up to ``width``; longer values are kept whole (``lpad`` would cut them)."""
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)
