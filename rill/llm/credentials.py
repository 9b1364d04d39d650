"""Secrets in text: known written forms, and encoded keys and tokens confirmed by decoding.

A long base64 or hexadecimal string is reported only if its bytes are what they should be: a
private key whose nested lengths add up, an OpenSSH key, a text block that holds such a key,
or a signed token whose header names its algorithm. Random strings, hashes and images of the
same look are left alone, unless one of the plain forms matches them. Keys may be wrapped
over several lines, with real line breaks or, as in JSON and source code, written-out ones.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those with equal starts are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
SPANS = "array<struct<start: int, rank: int, end: int>>"


def _any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_any_case, ("password", "passwd", "secret", "token", "api_?key")))
_ASSIGN = re.compile(rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PEM = re.compile(r"""-----BEGIN ([A-Z0-9 ]{0,40})PRIVATE KEY-----([A-Za-z0-9+/=\s\\"'`,;]*)-----END \1PRIVATE KEY-----""")
#: The older encrypted form names its cipher and start value before the encrypted bytes.
_OLD_PEM = re.compile(
    r"""-----BEGIN ([A-Z0-9 ]{0,40})PRIVATE KEY-----[\s\\"'`,;nr]*Proc-Type: ?4,ENCRYPTED[\s\\"'`,;nr]*DEK-Info: ?[A-Z0-9-]+,([0-9A-Fa-f]+)"""
    r"""(?![0-9A-Fa-f])([A-Za-z0-9+/=\s\\"'`,;]*)-----END \1PRIVATE KEY-----"""
)
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{56,}={0,2}")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){40,}(?![0-9A-Fa-f])")
#: What may stand between the lines of a key: white space, escapes, and the signs that join strings.
_BREAK = re.compile(r"""(?:\\+(?:[nrt]|u003d)|[\s"'`,;\\]|(?<=[\s"'`])\+(?=[\s"'`]))+""")
#: How encoded keys begin: a DER sequence, an OpenSSH key, or a text block; then their alphabet.
_KEY_BASE64 = re.compile(r"M[A-P][A-Za-z0-9+/_-]{14}|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi"), re.compile(r"[A-Za-z0-9+/_-]+")
_KEY_HEX = re.compile(r"30[0-9A-Fa-f]{22}|6[Ff]70656[Ee]7373682[Dd]|(?:2[Dd]){5}424547494[Ee]"), re.compile(r"[0-9A-Fa-f]+")


def find_secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, kind's place in KINDS, end)`` of each finding, kind by kind."""
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                yield m.start(), 1, m.end()
    for m in _HEX.finditer(text):
        yield m.start(), 2, m.end()
    taken = []
    if "PRIVATE KEY-----" in text:
        for m in _PEM.finditer(text):
            if is_private_key(_from_base64(_BREAK.sub("", m[2])), encrypted="ENCRYPTED" in m[1]):
                taken.append((m.start(), m.end()))
        for m in _OLD_PEM.finditer(text):
            data = _from_base64(_BREAK.sub("", m[3]))
            if len(m[2]) in (16, 32) and len(data) >= 64 and len(data) % (len(m[2]) // 2) == 0:
                taken.append((m.start(), m.end()))
    for (begins, line), bits in ((_KEY_BASE64, 6), (_KEY_HEX, 4)):
        for m in begins.finditer(text):
            at = m.start()
            inside = line.match(text[at - 1 : at]) and not re.fullmatch(r"\\[nrt]", text[max(0, at - 2) : at])
            if not inside and not any(a <= at < b for a, b in taken) and (end := _wrapped_key_end(text, at, m[0], line, bits)):
                taken.append((at, end))
    for pattern, decode in ((_BASE64, _from_base64), (_LONG_HEX, bytes.fromhex)):
        for m in pattern.finditer(text):
            if not any(a <= m.start() < b for a, b in taken) and is_private_key(decode(m[0])):
                taken.append((m.start(), m.end()))
    yield from ((a, 3, b) for a, b in taken)
    if "eyJ" in text:
        for m in _TOKEN.finditer(text):
            if is_signed_token(m[1], m[2]):
                yield m.start(), 4, m.end()


def _from_base64(text: str) -> bytes:
    """The bytes of base64 text of either alphabet, or none if it is not base64."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _decoded(text: str, bits: int) -> bytes:
    """The bytes of base64 (6 bits a sign) or hexadecimal text (4), without a last sign that is too few."""
    if bits == 4:
        return bytes.fromhex(text[: len(text) // 2 * 2])
    return _from_base64(text[: len(text) - (len(text) % 4 == 1)])


def _wrapped_key_end(text: str, at: int, head: str, line: re.Pattern, bits: int) -> int:
    """Where the private key that begins at ``at`` ends, or 0 if there is none.

    Lines are joined until the key is as long as it says, so text that follows does no harm.
    """
    first = _decoded(head, bits)
    sized = first[:1] == b"\x30"
    need = -(-8 * _key_size(first) // bits) if sized else len(text) - at
    if need > len(text) - at:
        return 0
    lines, ends, size = [], [], 0
    while size < need and (m := line.match(text, at)):
        lines.append(m[0])
        size += len(m[0])
        ends.append((size, m.end()))
        gap = _BREAK.match(text, m.end())
        if not gap:
            break
        at = gap.end()
    data = _decoded("".join(lines), bits)
    length = _key_size(data)
    need = -(-8 * length // bits)
    whole = data.startswith(b"-----BEGIN ")  # other text may follow the key in its block
    end = next((e for n, e in ends if n == need or whole and n > need), 0)
    if not length or not end or not is_private_key(data[:length]):
        return 0
    return end + len(text[end : end + 2]) - len(text[end : end + 2].lstrip("="))


def _key_size(data: bytes) -> int:
    """How many bytes a key at the start of ``data`` takes by its own account, or 0 if none starts there."""
    if data[:1] == b"\x30" and len(data) > 8:
        more = max(0, data[1] - 0x80)
        length = int.from_bytes(data[2 : 2 + more]) if more else data[1]
        return 2 + more + length if more <= 4 and data[2 + more : 4 + more] == b"\x02\x01" else 0
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):
            at += 4 + int.from_bytes(data[at : at + 4])
        public, at = int.from_bytes(data[at : at + 4]), at + 4
        for _ in range(min(public, 16) + 1):  # the public keys, and the private ones together
            at += 4 + int.from_bytes(data[at : at + 4])
        return at
    end = re.search(rb"-----END [A-Z0-9 ]{0,40}PRIVATE KEY-----\s*", data)
    return end.end() if end else 0


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that make up ``data`` in DER, or None if lengths don't fit."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            more = length & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            length, at = int.from_bytes(data[at : at + more]), at + more
        if at + length > len(data):
            return None
        out.append((tag, data[at : at + length]))
        at += length
    return out


def is_private_key(data: bytes, encrypted: bool = False) -> bool:
    """Whether ``data`` is a private key: PKCS#1, PKCS#8, SEC 1 or OpenSSH, or text of one."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each with its length
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4]) <= 16
    if data.startswith(b"-----BEGIN "):
        return any(kind == 3 for _, kind, _ in find_secrets(data.decode("latin-1")))
    if data[:1] != b"\x30":
        return False
    outer = _elements(data)
    parts = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if encrypted:
        return tags == [0x30, 0x04]
    if tags[0] != 0x02 or parts[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [0x30, 0x04]:  # algorithm, then the key
        algorithm = _elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags[1:2] == [0x04]:  # elliptic curve
        return len(parts[1][1]) in (24, 28, 32, 48, 66)
    return len(parts) >= 6 and all(tag == 0x02 for tag in tags[:6])  # RSA or DSA numbers


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the first two parts of a token are JSON objects and the first names an algorithm."""
    try:
        first, second = json.loads(_from_base64(header)), json.loads(_from_base64(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def secret_spans(text: Column) -> Column:
    """The findings of each text as an array of (start, rank, end), in that order.

    Positions count code points; ``rank`` is the kind's place in ``KINDS``. A null or empty
    text has none.
    """

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("start", "rank", "end"), s)) for s in sorted(find_secrets(t))])

    return found.asNondeterministic()(F.coalesce(text, F.lit("")))  # evaluated once per row


def without_secrets(text: Column, mark: str = "[secret]") -> Column:
    """Each text with every finding replaced by ``mark``; overlapping ones by a single mark."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else _masked(t, mark))

    return cleaned(text)


def _masked(text: str, mark: str) -> str:
    out, at, end = [], 0, 0
    for start, _, stop in sorted(find_secrets(text)):
        if start >= end:
            out += [text[at:start], mark]
        end = at = max(end, stop)
    return "".join([*out, text[at:]])
