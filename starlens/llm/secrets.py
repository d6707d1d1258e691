"""Secrets in texts: patterns, and keys and tokens confirmed by their structure.

Patterns find assignments of secrets, access key ids and long hex strings. Keys
and signed tokens are reported only if they decode and parse: a private key must
be one whole, exactly nested encoding, a token must have a header that names its
signing algorithm. Random strings of the same alphabet do not pass.
"""

from __future__ import annotations

import binascii
import bisect
import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.corpus import read_table


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text, in code points."""

    start: int
    end: int
    kind: str


#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Base64 of an ASN.1 sequence starts with M, of the OpenSSH mark with b3Bl. An
#: escaped line end or tab may stand before it.
BASE64_KEY = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-Za-z0-9]|b3Bl)[A-Za-z0-9+/]{28,}"
)
#: Encodings may be wrapped into lines, which may be indented, and their ends escaped.
BASE64_LINE = re.compile(r"([A-Za-z0-9+/]+)(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n)(?:[ \t]|\\+t)*)?")
PADDING = re.compile("={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{40,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])e[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

OPENSSH_MARK = b"openssh-key-v1\0"
SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04


def _element(data: memoryview, at: int) -> tuple[int, int, int] | None:
    """Tag, content start and end of the ASN.1 element at ``at``, if it fits in ``data``."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        more = size & 0x7F
        if not 1 <= more <= 4 or start + more > len(data):
            return None
        size, start = int.from_bytes(data[start : start + more]), start + more
    return (tag, start, start + size) if start + size <= len(data) else None


def _asn1_key_size(data: memoryview) -> int | None:
    """Bytes of the private key that ``data`` starts with.

    A private key is a sequence of a small version number and elements that
    fill the sequence exactly; certificates and public keys start otherwise.
    """
    outer = _element(data, 0)
    if outer is None or outer[0] != SEQUENCE:
        return None
    _, at, end = outer
    tags = []
    while at < end:
        inner = _element(data, at)
        if inner is None or inner[2] > end:
            return None
        if not tags and (inner[0] != INTEGER or data[inner[1] : inner[2]] not in (b"\0", b"\1")):
            return None
        tags.append(inner[0])
        at = inner[2]
    # RSA and DSA keys are integers; the other forms hold the key as octets.
    return end if len(tags) > 2 and tags[1] == INTEGER or OCTETS in tags[1:3] else None


def _openssh_key_size(data: memoryview) -> int | None:
    """Bytes of the OpenSSH private key at the start of ``data``: strings with length prefixes."""
    if data[: len(OPENSSH_MARK)] != OPENSSH_MARK:
        return None
    at = len(OPENSSH_MARK)
    for field in range(6):  # cipher, derivation, its options, count of keys, public, private
        if at + 4 > len(data):
            return None
        size = int.from_bytes(data[at : at + 4])
        at += 4 if field == 3 else 4 + size
    return at if at <= len(data) else None


def _key_size(data: memoryview) -> int | None:
    return _asn1_key_size(data) or _openssh_key_size(data)


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in base64.

    Lines that follow each other are joined and decoded once for each of the
    four ways to group their characters; each line may start a key.
    """
    at = 0
    while found := BASE64_KEY.search(text, at):
        at = found.start()
        places, firsts, lines, size = [], [], [], 0
        while line := BASE64_LINE.match(text, at):
            places.append(at)
            firsts.append(size)
            lines.append(line[1])
            size += len(line[1])
            at = line.end()
        code, decoded, done = "".join(lines), {}, 0
        for place, first in zip(places, firsts):
            if first < done or not BASE64_KEY.match(text, place):
                continue
            shift = first % 4
            if shift not in decoded:
                # A single character over stands for no byte.
                whole = code[shift : size - ((size - shift) % 4 == 1)]
                decoded[shift] = memoryview(binascii.a2b_base64(whole + "=" * (-len(whole) % 4)))
            n_bytes = _key_size(decoded[shift][first // 4 * 3 :])
            if n_bytes is None:
                continue
            done = first - (-n_bytes * 4 // 3)
            last = bisect.bisect_left(firsts, done) - 1
            yield place, PADDING.match(text, places[last] + done - firsts[last]).end()


def _hex_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in hex digits."""
    for found in HEX_KEY.finditer(text):
        n_bytes = _key_size(memoryview(binascii.unhexlify(found[0][: len(found[0]) // 2 * 2])))
        if n_bytes is not None:
            yield found.start(), found.start() + 2 * n_bytes


def _is_signed_token(text: str) -> bool:
    header = text.split(".", 1)[0]
    try:
        parsed = json.loads(binascii.a2b_base64(header.replace("-", "+").replace("_", "/") + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def find_secrets(text: str) -> list[Span]:
    """All secrets of ``text``, by start and then by kind."""
    spans = [Span(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [Span(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    spans += [Span(*place, "private_key") for keys in (_base64_keys, _hex_keys) for place in keys(text)]
    spans += [
        Span(m.start(), m.end(), "signed_token") for m in TOKEN.finditer(text) if _is_signed_token(m[0])
    ]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(t.as_py() or "") for t in batch.column(1)]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        spans = pa.array([[s._asdict() for s in spans] for spans in found], kind)
        yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["id", "spans"])


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``spans``, an array of (start, end, kind).

    A null text counts as empty and has no spans; null and repeated ids stay.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_scan, f"id {kind}, spans array<struct<start: long, end: long, kind: string>>")
    return found.withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the pattern matches for every text of ``documents``."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    by_pattern = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
