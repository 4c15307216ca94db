"""Text column expressions used by the cleaning steps.

All helpers take and return `Column`s and stay inside the JVM, so they run in
whole-stage code generation (the higher-order ones are interpreted but still
JVM-side). White space follows Python's `str.isspace`: Java's Unicode `\\s`
plus the four separator controls 0x1C-0x1F, so no-break spaces and tabs count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character as Python's str.isspace sees it: Java's Unicode
# \s plus the separators 0x1C-0x1F. Use it inside (?U) patterns.
WS = r"[\s\x{1c}-\x{1f}]"

# A quoted Python string literal, either quote, with backslash escapes. The
# loops are possessive and unrolled so long lists do not recurse per character.
# A line break counts only as white space between strings, never inside one.
_QUOTED = r"(?s)'[^'\\\n\r]*+(?:\\.[^'\\\n\r]*+)*+'" + r'|"[^"\\\n\r]*+(?:\\.[^"\\\n\r]*+)*+"'
# Stand-in for one string literal while checking the list's punctuation.
_ITEM = "\u0001"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Python `str.strip()`)."""
    return F.regexp_replace(_c(col), rf"(?U)^{WS}+|{WS}+\z", "")


def collapse_ws(col: Column | str) -> Column:
    """Turn every run of white space into one plain space."""
    return F.regexp_replace(_c(col), rf"(?U){WS}+", " ")


def title_case(col: Column | str) -> Column:
    """Python `str.title()`: a capital after every non-letter, the rest lower.

    `initcap` only capitalises after a space (`Leave-on`); here the text is
    cut into letter and non-letter runs and each letter run is capitalised
    (`Leave-On`).
    """
    runs = F.regexp_extract_all(_c(col), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_c(col).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def nan_to_null(col: Column | str) -> Column:
    """The text `nan` (a spreadsheet export of a missing cell) becomes null."""
    c = _c(col)
    return F.when(c == "nan", F.lit(None).cast("string")).otherwise(c)


def _json_escapes(text: Column) -> Column:
    """Rewrite the backslash escapes of Python strings as those of JSON. An escape
    that Python doesn't know keeps its backslash; a backslash at the end of a line
    joins it to the next."""
    # first the escaped backslashes, so that every other backslash begins an escape
    text = F.replace(text, F.lit("\\\\"), F.lit("\\u005c"))
    text = F.regexp_replace(text, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    octal = r"\\([0-7]{1,3})"
    codes = F.transform(
        F.regexp_extract_all(text, F.lit(octal), F.lit(1)),
        lambda digits: F.concat(F.lit("\\u"), F.lpad(F.conv(digits, 8, 16), 4, "0")),
    )
    pieces = F.zip_with(F.split(text, octal, -1), codes, lambda piece, code: F.concat(piece, F.coalesce(code, F.lit(""))))
    text = F.array_join(pieces, "")
    for escape, meaning in (("\\a", "\\u0007"), ("\\v", "\\u000b"), ("\\\r\n", ""), ("\\\n", "")):
        text = F.replace(text, F.lit(escape), F.lit(meaning))
    return F.regexp_replace(text, r"""\\([^'"bfnrtuxUN])""", r"\\u005c$1")


def parse_list_literal(col: Column | str) -> Column:
    """Read the text of a Python list literal of strings as `array<string>`.

    Either quote and backslash escapes are accepted, `\\xNN` included, and one
    trailing comma. Anything that is not a list of string literals (plain
    comma text, a tuple, numbers, `None`, a string broken over lines) gives null.
    """
    c = _c(col)
    fixed = F.when(c.contains("\\"), _json_escapes(c)).otherwise(c)
    # Replace each string by a stand-in, drop white space and "item," pairs:
    # a list of strings leaves exactly "[]" or "[item]".
    skeleton = F.regexp_replace(F.regexp_replace(fixed, _QUOTED, _ITEM), rf"(?U){WS}+", "")
    skeleton = F.replace(skeleton, F.lit(_ITEM + ","), F.lit(""))
    parsed = F.from_json(
        F.regexp_replace(fixed, rf"(?U),{WS}*\]{WS}*$", "]"),
        "array<string>",
        {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"},
    )
    return F.when(skeleton.isin("[]", "[" + _ITEM + "]"), parsed)


def normalize_inci(col: Column | str) -> Column:
    """Retail token normaliser: upper-case, drop each shortest `(...)`, keep only
    A-Z and white space, collapse white space and strip. Empty results stay."""
    c = F.upper(_c(col))
    # The shortest "(...)" on one line, as Python's non-greedy "\(.*?\)".
    c = F.regexp_replace(c, r"\([^)\n]*+\)", "")
    c = F.regexp_replace(c, rf"(?U)[^A-Z\s\x{{1c}}-\x{{1f}}]", "")
    # After collapsing, the only white space left is single plain spaces.
    return F.trim(collapse_ws(c))


def fold_key(col: Column | str) -> Column:
    """The text under a case- and accent-insensitive collation, for grouping,
    joining, ordering and matching where spellings such as `Crème Co` and
    `CREME CO` must compare equal."""
    return F.collate(_c(col), "UNICODE_CI_AI")
