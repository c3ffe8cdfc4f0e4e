"""String format patterns for data profiling, at three levels of detail."""

from __future__ import annotations

from loadsluice.functions.sql import literal


def masked(text: str) -> str:
    """Replace every digit with 9, so `TX-0042` becomes `TX-9999`."""
    return f"translate({text}, '012345678', '999999999')"


def shape(text: str) -> str:
    """Collapse runs of uppercase letters, other letters and digits to A, a and 9, e.g. `A-9`."""
    for pattern, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{L}&&\P{Lu}]+", "a"),
        ("[0-9]+", "9"),
    ):
        text = f"regexp_replace({text}, {literal(pattern)}, '{symbol}')"
    return text


def outline(text_shape: str) -> str:
    """Summarize a `shape` by its first character and which of A, a, 9 and space it contains."""
    class_flags = (
        f"if(contains({text_shape}, '{symbol}'), '{symbol}', '')" for symbol in "Aa9 "
    )
    return f"concat(left({text_shape}, 1), ':', {', '.join(class_flags)})"
