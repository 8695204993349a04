"""Decode one layer of encoding while tracking the source offsets of each decoded character."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

Span = tuple[int, int]


class Decoded(NamedTuple):
    """A decoded segment of text or bytes. `to_source` maps a span of `content` to its span in the source."""

    encoding: str | None
    content: str | bytes
    to_source: Callable[[int, int], Span]


def _unescape(escape: str) -> str:
    return escape[1] if len(escape) == 2 else chr(min(int(escape[2:], 16), 0x10FFFF))


# Non-printing characters: NUL (as found in UTF-16), the soft hyphen, zero-width marks and the byte-order mark.
_INVISIBLE_CHARACTERS = "\x00\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Character-level encodings, as (name, pattern, replacement function).
_ESCAPES = (
    ("url", re.compile(r"%[0-9A-Fa-f]{2}"), lambda escape: chr(int(escape[1:], 16))),
    (
        "unicode",
        re.compile(
            r"""\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|["'/\\])"""
        ),
        _unescape,
    ),
    (
        "unicode",
        re.compile("[\uff01-\uff5e\u3000\u00a0]"),
        partial(unicodedata.normalize, "NFKC"),
    ),
    ("unicode", re.compile(f"[{_INVISIBLE_CHARACTERS}]"), lambda _: ""),
    (
        "utf8",
        re.compile("[\xe2\xe3\xef][\x80-\xbf]{2}"),
        lambda raw: raw.encode("latin-1").decode(errors="replace"),
    ),
    (
        "html",
        re.compile(
            r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|nbsp|equals|colon);"
        ),
        html.unescape,
    ),
)

# Secrets are at least 14 characters long, or 19 in base64. Long lines may be wrapped.
_BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{19}(?:[A-Za-z0-9+/_-]{41,}\r?\n)*[A-Za-z0-9+/_-]*"
)
_HEX = re.compile(r"[0-9A-Fa-f]{28,}")
_PRINTABLE_RUN = re.compile(rb"(?:[\x00\t-\r -~]|[\xe2\xe3\xef][\x80-\xbf]{2}){14,}+")

# The magic bytes and decompressor for each compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(31),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
}

# Text that matches none of these patterns has nothing to decode.
TEXT_PATTERNS = [_BASE64, *[pattern for _, pattern, _ in _ESCAPES]]


def _replace_escapes(
    text: str, line_start: int, line_end: int, pattern: re.Pattern, replace: Callable
) -> tuple[str, Callable]:
    # The output alternates between copied and replaced segments. Track each one's source and output start offsets.
    segments = []
    src_offsets = [line_start]
    dst_offsets = [0]
    for escape in pattern.finditer(text, line_start, line_end):
        for segment, end in (
            (text[src_offsets[-1] : escape.start()], escape.start()),
            (replace(escape[0]), escape.end()),
        ):
            segments.append(segment)
            src_offsets.append(end)
            dst_offsets.append(dst_offsets[-1] + len(segment))

    def to_source_span(position: int) -> Span:
        index = bisect_right(dst_offsets, position) - 1
        src_position = src_offsets[index] + position - dst_offsets[index]
        return (
            (src_offsets[index], src_offsets[index + 1])
            if index % 2
            else (src_position, src_position + 1)
        )

    return "".join(segments) + text[src_offsets[-1] : line_end], lambda start, end: (
        to_source_span(start)[0],
        to_source_span(end - 1)[1],
    )


def _decode_escaped_lines(text: str) -> Iterator[Decoded]:
    for encoding, pattern, replace in _ESCAPES:
        line_end = 0
        while escape := pattern.search(text, line_end):
            line_start = text.rfind("\n", 0, escape.start()) + 1
            line_end = text.find("\n", escape.end())
            line_end = len(text) if line_end < 0 else line_end
            yield Decoded(
                encoding,
                *_replace_escapes(text, line_start, line_end, pattern, replace),
            )


def _to_encoded_span(
    places: range | list[int], bits: int, start: int, end: int
) -> Span:
    """Map a decoded byte range to its source span, given the digit offsets (`places`) and `bits` per digit."""
    return places[8 * start // bits], places[(8 * end - 1) // bits] + 1


def _decode_base64_and_hex(text: str) -> Iterator[Decoded]:
    """Decode base64 and hex at every alignment, since a match may start with characters outside the encoded data."""
    for match in _BASE64.finditer(text):
        digits, positions = match[0], range(*match.span())
        if "\n" in digits:
            digits, positions = "".join(digits.split()), [
                pos for pos in positions if text[pos] not in "\r\n"
            ]
        for offset in range(4):
            aligned = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
            data = base64.urlsafe_b64decode(aligned + "==")
            if _PRINTABLE_RUN.search(data) or _COMPRESSION_MAGIC.search(data):
                yield Decoded(
                    "base64", data, partial(_to_encoded_span, positions[offset:], 6)
                )
        for hex_match in _HEX.finditer(digits):
            for offset in (hex_match.start(), hex_match.start() + 1):
                data = bytes.fromhex(
                    digits[offset : hex_match.end() - (hex_match.end() - offset) % 2]
                )
                yield Decoded(
                    "hex",
                    data,
                    partial(_to_encoded_span, positions[offset : hex_match.end()], 4),
                )


def _decompress_streams(data: bytes, max_bytes: int) -> Iterator[Decoded]:
    """Decompress streams found anywhere in `data`, truncating each output to `max_bytes`.

    Every span of the decompressed content maps back to the entire compressed stream.
    """
    end = 0
    while header := _COMPRESSION_MAGIC.search(data, end):
        decompressor = _DECOMPRESSORS[header.lastgroup]()
        end = header.end()
        try:
            content = decompressor.decompress(
                memoryview(data)[header.start() :], max_bytes
            )
        except (zlib.error, lzma.LZMAError, OSError):
            continue
        span = header.start(), len(data) - len(decompressor.unused_data)
        end = span[1] if decompressor.eof else end
        yield Decoded(header.lastgroup, content, lambda *_, span=span: span)


def decode_once(content: str | bytes, max_bytes: int) -> Iterator[Decoded]:
    """Decode one layer of every decodable segment in `content`. Runs of printable bytes are yielded as text."""
    if isinstance(content, str):
        for line in _decode_escaped_lines(content):
            yield line
            if _COMPRESSION_MAGIC.search(
                raw := line.content.encode("latin-1", "replace")
            ):
                yield line._replace(content=raw)
        yield from _decode_base64_and_hex(content)
    else:
        for match in _PRINTABLE_RUN.finditer(content):
            yield Decoded(
                None,
                match[0].decode("latin-1"),
                partial(_to_encoded_span, range(*match.span()), 8),
            )
        yield from _decompress_streams(content, max_bytes)
