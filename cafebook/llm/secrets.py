"""Finding secrets in texts, with confirmation by structure.

Patterns report assigned passwords and tokens, cloud access key ids and long
hex strings. Beyond these, runs of base64 or hex are decoded and reported only
if what they hold parses: the nested elements of a private key in DER, an SSH
private key, or the JSON header of a signed token. Public keys are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts, read_documents
from .spans import SPAN, count_kind, spans_text

#: Patterns by kind: the expression, its group that must be long enough, and how long.
PATTERNS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Candidates for structural confirmation.
ENCODED = {
    # A token starts where a run of its characters does, so a long run is read once.
    "token": r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+",
    "key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"
           r"|[A-Za-z0-9+/_-]{48,}={0,2}",
}
KINDS = [*PATTERNS, *ENCODED]
#: Quick tests that any text with a match passes; others are not searched further.
QUICK = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""", "access": "AKIA",
    "hex": "[0-9a-f]{32}", "token": r"eyJ[A-Za-z0-9_-]+\.",
    "key": r"PRIVATE KEY-----|[A-Za-z0-9+/_-]{48}",
}


#: Tags of DER elements.
INTEGER, OCTETS, IDENTIFIER, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: How the data of an OpenSSH private key starts.
SSH_PRIVATE = b"openssh-key-v1\0"


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of DER elements that fill `data` exactly, else None."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 128:
            more = length & 127
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            length, at = int.from_bytes(data[at:at + more]), at + more
        if at + length > len(data):
            return None
        parts.append((tag, data[at:at + length]))
        at += length
    return parts


def is_private_der(data: bytes) -> bool:
    """One sequence with the elements of a private key: a version and key numbers
    (RSA has eight, DSA five, an elliptic curve one octet string), or an
    algorithm and the octet string of the wrapped or encrypted key. Public keys
    have fewer numbers or a bit string instead."""
    outer = der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = der_parts(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if len(tags) >= 6 and set(tags[:6]) == {INTEGER}:
        return inner[0][1] in (b"\0", b"\1")
    if tags[:2] == [INTEGER, OCTETS]:
        return True
    algorithm = inner[tags.index(SEQUENCE)][1] if tags[:3] == [INTEGER, SEQUENCE, OCTETS] or tags == [
        SEQUENCE, OCTETS] else b""
    return (der_parts(algorithm) or [(0,)])[0][0] == IDENTIFIER


def decode(text: str) -> list[bytes]:
    """What a candidate holds, as hex and as base64 of either alphabet."""
    body = re.sub(r"-----[^-]+-----|\s", "", text)
    found = []
    if len(body) % 2 == 0 and re.fullmatch(r"[0-9A-Fa-f]+", body):
        found.append(bytes.fromhex(body))
    plain = body.rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        found.append(base64.b64decode(plain + "=" * (-len(plain) % 4)))
    except binascii.Error:
        pass
    return found


def is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a JSON header that names an algorithm."""
    try:
        header = json.loads(decode(text.split(".")[0])[-1])
    except (ValueError, IndexError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def confirmed(kind: str, text: str) -> bool:
    if kind == "token":
        return is_signed_token(text)
    return any(is_private_der(d) or d.startswith(SSH_PRIVATE) for d in decode(text))


def find_spans(kind: str, pattern: re.Pattern, text: str) -> list[dict]:
    rank, found = KINDS.index(kind), []
    for m in pattern.finditer(text):
        if kind in PATTERNS:
            keep = len(m[PATTERNS[kind][1]]) >= PATTERNS[kind][2]
        else:
            keep = confirmed(kind, m[0])
        if keep:
            found.append({"start": m.start(), "rank": rank, "kind": kind, "end": m.end()})
    return found


def find_secrets(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Add secrets, an array of spans, to the `carry` columns: those that match
    a pattern and those confirmed by structure. Null and empty texts have none."""
    def start():
        patterns = {k: re.compile(p[0]) for k, p in PATTERNS.items()} | {
            k: re.compile(p) for k, p in ENCODED.items()}
        kind_type = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()),
                                        ("kind", pa.string()), ("end", pa.int32())]))

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column("text")
            found: list[list] = [[] for _ in range(len(texts))]
            for kind, pattern in patterns.items():
                maybe = pc.fill_null(pc.match_substring_regex(texts, QUICK[kind]), False)
                for row in np.flatnonzero(maybe.to_numpy(zero_copy_only=False)).tolist():
                    found[row] += find_spans(kind, pattern, texts[row].as_py())
            return [pa.array(found, kind_type)]
        return work

    return map_texts(docs, start, f"secrets array<{SPAN}>", carry)


def secrets_table(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    found = find_secrets(read_documents(spark, root), ["doc_id"])
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda s: s["rank"] < len(PATTERNS))
    return found.select("doc_id", *[count_kind(secrets, k).alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(secrets).alias("spans"))
