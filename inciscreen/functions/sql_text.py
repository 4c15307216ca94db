"""Text-expression builders for reference SQL in DuckDB's dialect.

The library's reference SQL states, independently of Spark, what some jobs
return; these helpers spell the same white-space, strip and title-case rules
as `functions.text` in DuckDB's RE2 regular expressions, whose `\\s` does not
cover the no-break space.
"""

from __future__ import annotations

# One white-space character as Python's str.isspace sees it.
WS = (
    r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(expr: str) -> str:
    return f"regexp_replace({expr}, '{WS}+', ' ', 'g')"


def nan_null(expr: str) -> str:
    return f"(CASE WHEN {expr} = 'nan' THEN NULL ELSE {expr} END)"


def title(expr: str) -> str:
    """Python's str.title(): a capital after every non-letter."""
    runs = f"regexp_extract_all({expr}, '(\\pL+|\\PL+)')"
    cased = (
        f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\pL') "
        f"THEN upper(r[1]) || lower(r[2:]) ELSE r END)"
    )
    return f"(CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string({cased}, '') END)"


def fold(expr: str) -> str:
    """Case- and accent-insensitive key."""
    return f"strip_accents(lower({expr}))"


def mean_half_even_binary(total: str, n: str) -> str:
    """Mean `total` / `n` (total an exact DECIMAL(28,10) sum), taken to the
    nearest double and rounded to 2 decimals half to even on that binary
    value, in exact integer arithmetic.

    Only an exact tie x.xx5 needs the binary value: the mean is then q / 200
    for an odd q, and whether the nearest double lies below or above it
    follows from the remainder of q * 2^(52 - e) / 200, e being its binary
    exponent.
    """
    si = f"(({total}) * 10000000000)::HUGEINT"
    den = f"(({n})::HUGEINT * 10000000000)"
    q = f"(({si} * 200) // {den})"
    tie = f"(({si} * 200) % {den} = 0 AND {q} % 2 = 1)"
    e = f"floor(log2({q}::DOUBLE / 200))::INTEGER"
    r = f"(({q} * (1::HUGEINT << (52 - {e}))) % 200)"
    lower = f"(({q} - 1) // 2)"
    upper = f"(({q} + 1) // 2)"
    exact_even = f"CASE WHEN {lower} % 2 = 0 THEN {lower} ELSE {upper} END"
    tie_value = f"(CASE WHEN {r} = 0 THEN {exact_even} WHEN 2 * {r} < 200 THEN {lower} ELSE {upper} END)::DOUBLE / 100"
    plain = f"round(({total})::DECIMAL(38,10) / ({n}), 2)::DOUBLE"
    return f"(CASE WHEN ({n}) = 0 THEN NULL WHEN {tie} THEN {tie_value} ELSE {plain} END)"
