"""Credentials in text, with structural confirmation of encoded ones.

Plain patterns find values assigned to names like ``password``, cloud access keys and long
hexadecimal strings.  Beyond them, every long base64 or hexadecimal string is a candidate
that is reported only if it decodes to a key or signed token: a token needs a JSON header
that names its algorithm; a DER key needs nested lengths that add up to exactly the decoded
bytes, with the version number that private keys begin with; an OpenSSH key needs its magic
word and length-prefixed fields.  Random-looking text that decodes to nothing isn't reported.

Spans count code points, end exclusive.  NULL and empty texts have no spans.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from footfall.llm.text_arrays import runs, text_bytes

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "der_key", "openssh_key", "pem_key")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# a match can only begin where a run of its characters begins, so long runs are read once
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,}+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s]+)-----END \1-----")

_LONG = 20
_TOKEN_BYTES = np.zeros(256, bool)
_TOKEN_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")] = True


def decoded(value: str) -> Iterator[bytes]:
    """The bytes that a string stands for, read as hexadecimal and as either base64."""
    if len(value) % 2 == 0:
        try:
            yield bytes.fromhex(value)
        except ValueError:
            pass
    plain = value.rstrip("=").replace("-", "+").replace("_", "/")
    if len(plain) % 4 != 1:
        try:
            yield base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
        except binascii.Error:
            pass


def _der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None."""
    values, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        values.append((tag, data[at:at + size]))
        at += size
    return values


def key_kind(data: bytes) -> str | None:
    """The kind of private key that ``data`` encodes, if any."""
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19], "big")
        return "openssh_key" if len(data) >= 19 + size and data[19:19 + size].isascii() else None
    outer = _der_values(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return None
    inner = _der_values(outer[0][1])
    # a version number, then at least one key field
    return "der_key" if inner and len(inner) >= 2 and inner[0][0] == 0x02 and inner[0][1] in (b"\0", b"\1") else None


def is_signed_token(header: str) -> bool:
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except ValueError:
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_secrets(text: str, has_long: bool = True) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret.  Without ``has_long`` the text is known to have
    no string of token characters that reaches 20."""
    found = set()
    low = text.lower()
    if any(name in low for name in _NAMES):
        found.update((m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    if has_long:
        found.update((m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20)
        found.update((m.start(), "hex", m.end()) for m in _HEX.finditer(text))
        found.update((m.start(), "token", m.end()) for m in _SIGNED.finditer(text) if is_signed_token(m[1]))
        found.update((m.start(), "pem_key", m.end()) for m in _PEM.finditer(text)
                     if any(key_kind(data) for data in decoded("".join(m[2].split()))))
        for m in _ENCODED.finditer(text):
            for data in decoded(m[0]):
                if kind := key_kind(data):
                    found.add((m.start(), kind, m.end()))
                    break
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))


@F.arrow_udf(ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())))
def _spans(texts: pa.Array) -> pa.Array:
    data, rows = text_bytes(texts)
    starts, ends = runs(_TOKEN_BYTES[data], rows)
    long = np.unique(np.searchsorted(rows, starts[ends - starts >= _LONG], side="right") - 1)
    has_long = np.zeros(len(texts), bool)
    has_long[long] = True
    found = [[{"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text or "", one)]
             for text, one in zip(texts.to_pylist(), has_long)]
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def secret_spans(text: Column) -> Column:
    """All secrets of a text, as an array of ``(kind, start, end)`` in the order of their starts."""
    return _spans(text.cast("string"))
