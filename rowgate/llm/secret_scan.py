"""Search for secrets in texts, confirming encoded candidates by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_HEX_DATA = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
#: Where base64 of a tagged sequence or of the OpenSSH layout may start, also after a written-out line end.
_KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-I][A-Za-z0-9+/]{10}|b3BlbnNzaC1rZXktdjEA)")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/]+")
_LINE_END = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements that fill ``data`` exactly, or None if the lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 127:
            n, length = length - 128, int.from_bytes(data[at:at + length - 128], "big")
            if not 1 <= n <= 4:
                return None
            at += n
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: nested tagged elements, or the OpenSSH layout."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # the names of the cipher and of the key derivation, its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 8 <= len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags[:3] == [0x02, 0x30, 0x04] and len(inner[0][1]) == 1:  # version, algorithm, key
        algorithm = _elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags[:9] == [0x02] * 9 or tags[:2] == [0x02, 0x04] and inner[0][1] == b"\x01"


def _base64_bytes(text: str, at: int, n_bytes: int) -> tuple[bytes, int] | None:
    """The first ``n_bytes`` of the base64 at a place, over line ends, and where they end in the text."""
    parts, left = [], -(-n_bytes * 4 // 3)
    while line := _BASE64_LINE.match(text, at, at + left):
        parts.append(line[0])
        left, at = left - len(line[0]), line.end()
        if not left:
            joined = "".join(parts)
            return base64.b64decode(joined + "A" * (-len(joined) % 4))[:n_bytes], at
        gap = _LINE_END.match(text, at)
        at = gap.end() if gap else at
    return None


def _key_length(text: str, at: int) -> int | None:
    """How many bytes the private key has whose base64 starts at a place, as its own lengths say."""
    if text.startswith("b3Bl", at):
        length = 15
        for part in range(6):  # cipher, key derivation, its options, how many keys (always 1), public key, private part
            if not (read := _base64_bytes(text, at, length + 4)):
                return None
            number = int.from_bytes(read[0][length:], "big")
            if part == 3 and number != 1:
                return None
            length += 4 + (number if part != 3 else 0)
        return length
    head = base64.b64decode(text[at:at + 12])
    n = max(0, head[1] - 128)
    if n > 4 or head[2 + n:4 + n] != b"\x02\x01":  # a private key starts with its version
        return None
    return 2 + n + (int.from_bytes(head[2:2 + n], "big") if n else head[1])


def base64_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of the private keys written in base64, whatever text follows them."""
    found = []
    for start in _KEY_START.finditer(text):
        length = _key_length(text, start.start())
        read = length and _base64_bytes(text, start.start(), length)
        if read and not _BASE64_LINE.match(text, read[1]) and is_private_key(read[0]):
            end = read[1]
            while end - read[1] < -length % 3 and text.startswith("=", end):
                end += 1
            found.append((start.start(), end))
    return found


def _decoded(text: str) -> bytes:
    text = re.sub(r"[\r\n=]", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None)
    except binascii.Error:
        return b""


def is_token_header(text: str) -> bool:
    """Whether the text decodes to the header of a signed token: a JSON object with ``alg``."""
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each finding, in code points, by start and then by order of ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    found += [(m.start(), "private_key", m.end()) for m in _HEX_DATA.finditer(text)
              if is_private_key(bytes.fromhex(m[0]))]
    found += [(start, "private_key", end) for start, end in base64_keys(text)]
    if "eyJ" in text:
        found += [(m.start(), "signed_token", m.end()) for m in _TOKEN.finditer(text) if is_token_header(m[1])]
    return sorted(set(found), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) over each whole text.

    Assignments, access keys and long hex strings are found by pattern.  Runs of base64 or hex are
    decoded and reported when they parse as a private key, and dotted tokens when their header
    does.  Offsets are code points, the end exclusive.  One row for each input row, null and repeated
    ids included; a null or empty text has no secrets; other columns are not read.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": kind, "start": start, "end": end} for start, kind, end in secret_spans(text or "")]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "secrets"])

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                         F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")
