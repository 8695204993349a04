"""Detect credentials in text, including inside nested URL, Unicode, base64 and compressed encodings."""

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    col,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    substr,
    when,
)

from wokflow.llm.decoding import TEXT_PATTERNS, Decoded, Span, decode_once
from wokflow.llm.text import text_or_empty

# Secret kind -> (pattern, minimum length of the last capture group, or of the whole match if there are no groups).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            re.A,
        ),
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 32),
}

# Finding kind for a span that exceeds the decoding budget. It is reported because it may still contain secrets.
UNSCANNED = "unscanned"
_KIND_ORDER = {kind: rank for rank, kind in enumerate([*SECRET_PATTERNS, UNSCANNED])}

# The decoding budget across all layers of a text is _MAX_EXPANSION_RATIO * len(text) + MAX_DECODED_BYTES.
_MAX_EXPANSION_RATIO = 16
MAX_DECODED_BYTES = 32 << 20

_FINDINGS_SCHEMA = (
    "array<struct<kind string, start long, end long, layers array<string>>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "layers": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A secret's span in the document (in code points, end exclusive) and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: list[str]


class _Layer(NamedTuple):
    decoded: Decoded
    parent: "_Layer | None"

    def outwards(self) -> Iterator[Decoded]:
        layer = self
        while layer is not None:
            yield layer.decoded
            layer = layer.parent

    def in_document(self, start: int, end: int) -> Span:
        for decoded in self.outwards():
            start, end = decoded.to_source(start, end)
        return start, end

    def finding(self, kind: str, start: int, end: int) -> Finding:
        encodings = [
            decoded.encoding for decoded in self.outwards() if decoded.encoding
        ]
        return Finding(kind, *self.in_document(start, end), encodings[::-1])

    def secrets(self) -> Iterator[Finding]:
        if isinstance(self.decoded.content, str):
            for kind, (pattern, min_length) in SECRET_PATTERNS.items():
                for match in pattern.finditer(self.decoded.content):
                    if len(match[pattern.groups]) >= min_length:
                        yield self.finding(kind, *match.span())

    def identity(self) -> tuple:
        """Return a deduplication key that is equal for layers with the same content and document span."""
        content = self.decoded.content
        data = (
            content
            if isinstance(content, bytes)
            else content.encode(errors="surrogatepass")
        )
        return (
            type(content),
            hashlib.sha256(data).digest(),
            self.in_document(0, len(content)),
        )


def scan_text(text: str, max_decoded_bytes: int = MAX_DECODED_BYTES) -> list[Finding]:
    """Scan `text` for secrets, decoding nested layers breadth-first until no new content is found."""
    budget = max_decoded_bytes + _MAX_EXPANSION_RATIO * len(text)
    worklist, seen, findings = (
        deque([_Layer(Decoded(None, text, lambda *span: span), None)]),
        set(),
        [],
    )
    while worklist:
        layer = worklist.popleft()
        findings += layer.secrets()
        for decoded in decode_once(layer.decoded.content, budget + 1):
            child = _Layer(decoded, layer)
            size = len(decoded.content)
            if size > budget:
                findings.append(child.finding(UNSCANNED, 0, size))
            elif size and (dedup_key := child.identity()) not in seen:
                seen.add(dedup_key)
                worklist.append(child)
                budget -= size
    # Deduplicate by kind and span. Outer layers were scanned first, so the finding with the fewest encodings is kept.
    distinct = {finding[:3]: finding for finding in reversed(findings)}
    return sorted(
        distinct.values(),
        key=lambda finding: (finding.start, _KIND_ORDER[finding.kind], finding.end),
    )


def scan_text_column(
    text: Column, max_decoded_bytes: int = MAX_DECODED_BYTES
) -> Column:
    """Return the array of findings for a non-null text column, sorted by start offset and then by kind."""
    patterns = [*[pattern for pattern, _ in SECRET_PATTERNS.values()], *TEXT_PATTERNS]
    combined_pattern = "|".join(pattern.pattern for pattern in patterns)

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with one combined regex so that most texts are never converted to Python strings.
        has_match = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        findings = [
            scan_text(text.as_py(), max_decoded_bytes) if flag else []
            for text, flag in zip(texts, has_match)
        ]
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    return scan(make_valid_utf8(text))


def find_secrets(
    docs: DataFrame, max_decoded_bytes: int = MAX_DECODED_BYTES
) -> DataFrame:
    """Return each row's `doc_id` and `findings` (`kind`, `start`, `end`, `layers`), without a shuffle.

    Null or empty texts have no findings, and long texts are scanned in full. A span that decodes beyond
    `max_decoded_bytes` is reported with kind `unscanned`. Ids are passed through, so rows with null ids and
    duplicate rows are preserved. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", scan_text_column(text_or_empty(), max_decoded_bytes).alias("findings")
    )


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Return all rows of `docs`, replacing each span of `text` reported by `find_secrets` with `mask`."""
    text = col("row.text")

    def merge_finding(acc: Column, finding: Column) -> Column:
        gap = substr(text, acc["end"] + 1, finding["start"] - acc["end"])
        gaps = when(
            finding["start"] >= acc["end"], array_append(acc["gaps"], gap)
        ).otherwise(acc["gaps"])
        return struct(
            gaps.alias("gaps"), greatest(acc["end"], finding["end"]).alias("end")
        )

    def join_gaps(acc: Column) -> Column:
        return array_join(array_append(acc["gaps"], substr(text, acc["end"] + 1)), mask)

    initial_acc = struct(array(), lit(0)).cast("struct<gaps array<string>, end long>")
    redacted = when(
        text.isNotNull(), aggregate("findings", initial_acc, merge_finding, join_gaps)
    )
    scanned_docs = docs.select(
        struct("*").alias("row"), scan_text_column(text_or_empty()).alias("findings")
    )
    return scanned_docs.select(
        col("row").withField("text", redacted).alias("row")
    ).select("row.*")
