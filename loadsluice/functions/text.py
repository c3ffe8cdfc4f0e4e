"""String expressions for whitespace trimming, blank checks and numeric parsing."""

from __future__ import annotations

from loadsluice.functions.sql import literal

# Characters with the Unicode White_Space property. Spark's default trim only removes spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
# Exclude a NaN's sign from the capture group, since Spark's cast would reject it.
_NUMBER_PATTERN = rf"(?i)\A{_PADDING}(?:[+-](?=nan))?([+-]?(?:{_DECIMAL}|inf|infinity|nan)){_PADDING}\z"

_LOWER = "abcdefghijklmnopqrstuvwxyz"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from `text`."""
    is_trimmed = f"{_starts_with_visible_char(text)} AND {_starts_with_visible_char(f'substring({text}, -1)')}"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or only whitespace. The result is never null."""
    is_empty = f"trim(LEADING {literal(WHITE_SPACE)} FROM {text}) = ''"
    return f"({text} IS NULL OR (NOT {_starts_with_visible_char(text)} AND {is_empty}))"


def number(text: str) -> str:
    """Parse `text` as a double, including NaN and infinities. Non-numeric input gives null.

    A plain cast is too permissive: it accepts `1.0d`, `1f` and `0x1p3`. It is several times faster
    than the regex, though, so it serves as a fast path for strings that can't have those forms. A
    failed cast is far slower than either, so strings that start with a letter, like keys, skip it.
    """
    has_decimal_prefix = (
        f"{text} >= '0' AND {text} < ':' AND ({text} >= '1' OR {text} < '0:')"
    )
    is_safe_to_cast = (
        f"{has_decimal_prefix} AND substring({text}, -1) BETWEEN '0' AND '9'"
    )
    cast_expr = f"try_cast(if({is_safe_to_cast}, {text}, NULL) AS double)"
    regex_expr = f"try_cast(replace(regexp_extract({text}, {literal(_NUMBER_PATTERN)}), '_') AS double)"
    return f"coalesce({cast_expr}, {regex_expr})"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches the regex `pattern`."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def ascii_upper(text: str) -> str:
    """Uppercase the ASCII letters in `text`, leaving other characters unchanged."""
    return f"translate({text}, '{_LOWER}', '{_LOWER.upper()}')"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    return f"translate({text}, '{_LOWER.upper()}', '{_LOWER}')"


def _starts_with_visible_char(text: str) -> str:
    """Build a cheap precheck that lets nearly all strings skip the whitespace scan."""
    return f"({text} >= '!' AND {text} <= '~')"
