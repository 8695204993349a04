"""Pure-Python reference implementations of text cleaning, numeral conversion, literal parsing and word segmentation."""

import ast
import re
import string
import unicodedata
import warnings
from fractions import Fraction

WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
CHINESE_DIGITS = "零一二三四五六七八九"


def half_width(text: str) -> str:
    return "".join(
        chr(ord(char) - 0xFEE0) if "！" <= char <= "～" else char
        for char in text.replace("\u3000", " ")
    )


def unbracketed(text: str, brackets: str = "()") -> str:
    def remove_bracketed_span(line: str) -> str:
        first = line.find(brackets[0])
        last = line.rfind(brackets[1])
        return line[:first] + line[last + 1 :] if 0 <= first < last else line

    return "\n".join(map(remove_bracketed_span, text.split("\n")))


def _has_unicode_category(char: str, categories: str) -> bool:
    return unicodedata.category(char)[0] in categories


def stripped(text: str) -> str:
    word_chars = (
        char for char in text if _has_unicode_category(char, "LN") or char == "_"
    )
    return "".join(
        char for char in word_chars if char not in string.ascii_letters + string.digits
    )


def clean_name(name: str | None) -> str | None:
    return stripped(unbracketed(unbracketed(half_width(name or "")), "【】")) or None


def _spell_digits(digits: str) -> str:
    return "".join(CHINESE_DIGITS[int(digit)] for digit in digits)


def spell_integer(digits: str) -> str:
    if len(digits) > 12:
        return _spell_digits(digits)
    number = int(digits)
    spelled = ""
    after_zero = False
    for place in range(11, -1, -1):
        digit = number // 10**place % 10
        if digit:
            spelled += (
                "零" * after_zero
                + CHINESE_DIGITS[digit]
                + ["", "十", "百", "千"][place % 4]
            )
        after_zero = not digit and bool(spelled)
        if place in (4, 8) and number // 10**place % 10_000:
            spelled += "萬" if place == 4 else "億"
    return (spelled[1:] if spelled.startswith("一十") else spelled) or "零"


def spell_numbers(text: str) -> str:
    def spell_match(match: re.Match) -> str:
        numerator, denominator, integer, decimals, percent = match.groups()
        if numerator:
            return f"{spell_integer(denominator)}分之{spell_integer(numerator)}"
        fraction = f"點{_spell_digits(decimals)}" if decimals else ""
        return ("百分之" if percent else "") + spell_integer(integer) + fraction

    return re.sub(r"([0-9]+)/([0-9]+)|([0-9]+)(?:\.([0-9]+))?(%)?", spell_match, text)


_NUMERALS = {spell_integer(str(number)): number for number in range(1000)}


def _parse_integer(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]+", text) else _NUMERALS.get(text)


def _parse_fraction(text: str) -> tuple | None:
    """Parse a number as (numerator, denominator), or return None if the text is not numeric."""
    if re.fullmatch(r"[0-9]+\.[0-9]+", text):
        return float(text), 1
    if re.fullmatch("[0-9]+/[0-9]+", text):
        return tuple(map(int, text.split("/")))
    if "分之" in text:
        ratio = tuple(map(_parse_integer, reversed(text.split("分之", 1))))
    else:
        ratio = {"半": (1, 2), "兩": (2, 1)}.get(text, (_parse_integer(text), 1))
    return None if None in ratio else ratio


def parse_amount(amount: str | None) -> tuple[float | None, str | None]:
    text = "".join(
        char
        for char in unbracketed(half_width(amount or ""))
        if char not in WHITE_SPACE
    )
    text = text.strip(
        "".join(
            char
            for char in text
            if not _has_unicode_category(char, "LN") and char != "."
        )
    )
    for end in range(len(text), 0, -1):
        if ratio := _parse_fraction(text[:end]):
            is_valid = ratio[1] != 0 and all(
                _has_unicode_category(char, "L") for char in text[end:]
            )
            return (
                (ratio[0] / ratio[1], text[end:].lower()) if is_valid else (None, None)
            )
    return None, None


def _parse_literal(
    text: str | None, node_type: type, get_children
) -> list | dict | None:
    try:
        with warnings.catch_warnings(action="ignore"):
            node = ast.parse((text or "").strip(), mode="eval").body
    except (SyntaxError, ValueError):
        return None
    if not isinstance(node, node_type):
        return None
    only_strings = all(
        isinstance(child, ast.Constant) and isinstance(child.value, str)
        for child in get_children(node)
    )
    return ast.literal_eval(node) if only_strings else None


def decode_list(text: str | None) -> list[str] | None:
    return _parse_literal(text, ast.List, lambda node: node.elts)


def decode_dictionary(text: str | None) -> dict[str, str] | None:
    return _parse_literal(text, ast.Dict, lambda node: node.keys + node.values)


class ReferenceSegmenter:
    """Maximum-probability word segmenter that uses exact fractions so rounding cannot affect ties."""

    def __init__(self, word_lists: list[dict]):
        self.stop_words = {
            row["word"] for row in word_lists if row["list_name"] == "stop"
        }
        entries = [
            row
            for row in word_lists
            if row["list_name"] == "dictionary" and row["word"] and row["freq"]
        ]
        self.frequencies = {
            row["word"]: row["freq"]
            for row in sorted(entries, key=lambda row: row["freq"])
        }
        self.frequencies = {
            word: frequency
            for word, frequency in self.frequencies.items()
            if frequency > 0
        }
        self.total = sum(self.frequencies.values()) or 1
        self.longest = max(map(len, self.frequencies), default=1)

    def pieces(self, text: str) -> list[str]:
        # Normalize by the best probability at each position to keep numerators and denominators small.
        suffix_probs, lengths = [Fraction(1)], [1] * len(text)
        for start in reversed(range(len(text))):
            candidates = [
                (
                    prob
                    * self.frequencies.get(
                        text[start : start + length], int(length == 1)
                    )
                    / self.total,
                    length,
                )
                for length, prob in enumerate(suffix_probs, 1)
            ]
            best_prob, lengths[start] = max(candidates)
            suffix_probs = [Fraction(1), *(prob / best_prob for prob in suffix_probs)][
                : self.longest
            ]
        segments, start = [], 0
        while start < len(text):
            segments.append(text[start : start + lengths[start]])
            start += lengths[start]
        return segments

    def tokens(self, text: str) -> list[str]:
        return [
            segment
            for segment in self.pieces(stripped(text))
            if segment not in self.stop_words
        ]

    def terms(self, text: str) -> list[str]:
        return [token.lower() for token in self.tokens(text) if len(token) > 1]
