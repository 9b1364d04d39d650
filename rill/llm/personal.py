"""Personal data in text: plain forms, and identifiers found by the company they keep.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Their
contexts then teach patterns: the words around a known entity. A graph links every
identifier-like string to the patterns it occurs in. Patterns score by the share and the
number of known entities among their strings, strings by the patterns that vouch for them,
and well-vouched strings count as known in the next round. So a phone number in an unusual
form is found after "reach me on", once enough ordinary ones were seen there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.session import materialize, prepare_workers

#: Kinds of findings, in the order in which those with equal starts are listed. The last
#: four are the discovered ones.
KINDS = ("email", "ip", "card", "phone", "like_email", "like_ip", "like_card", "like_phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: What may be an identifier: an address with its signs written out, five or more digits with
#: light punctuation between them and the letters attached, or a word of letters and digits.
_CANDIDATE = re.compile(
    r"""(?<![A-Za-z0-9])(?:
    (?<![._%+-])[A-Za-z0-9._%+-]++(?:\x20?[(\[{<]\x20?(?i:at|@)\x20?[)\]}>]\x20?|\x20(?i:at)\x20)[A-Za-z0-9-]++
        (?:(?:\x20?[(\[{<]\x20?(?i:dot|\.)\x20?[)\]}>]\x20?|\x20(?i:dot)\x20|\.)[A-Za-z0-9-]++)+
    | [A-Za-z]*+[0-9](?:[\x20().-]{0,2}[0-9]){4,}[A-Za-z0-9]*
    | (?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]++
    )""",
    re.VERBOSE,
)
_CONTEXT = re.compile(r"\w+")


def plain_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, kind's place in KINDS, end)`` of the plain forms, kind by kind."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, 0, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for m in _DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield start, 1, end
            start = end + 1
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.start(), 2, m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield m.start(), 3, m.end()


def passes_luhn(digits: str) -> bool:
    """The check that card numbers satisfy."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, seen = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = sorted(plain_spans(text))
            found.append([{"start": s, "rank": k, "end": e} for s, k, e in spans])
            other, end, ahead = [], 0, iter([*spans, (len(text) + 1, -1, 0)])
            span = next(ahead)
            for m in _CANDIDATE.finditer(text):
                while span[0] < m.end() and span[1] >= 0:
                    end, span = max(end, span[2]), next(ahead)
                if m.start() >= end:
                    other.append((m.start(), -1, m.end()))
            seen.append([_mention(text, *s) for s in (*spans, *other)])
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, _FOUND), pa.array(seen, _SEEN)],
            names=["doc_id", "text_hash", "found", "seen"],
        )


_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]))
_SEEN = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
_SPANS = "array<struct<start: int, rank: int, end: int>>"
_MENTIONS = "array<struct<start: int, rank: int, end: int, value: string, patterns: array<string>>>"


def _mention(text: str, start: int, rank: int, end: int) -> dict:
    """A string with its patterns: two words before it, and one on either side."""
    before = _CONTEXT.findall(text[max(0, start - 60) : start].lower())
    after = _CONTEXT.findall(text[end : end + 30].lower())
    patterns = [f"{' '.join(before[-2:])} _"] if len(before) > 1 else []
    patterns += [f"{before[-1]} _ {after[0]}"] if before and after else []
    return {"start": start, "rank": rank, "end": end, "value": text[start:end].lower(), "patterns": patterns}


def personal_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2, least_known: int = 5, least_share: float = 0.8
) -> DataFrame:
    """One row per document: ``(doc_id, text_hash, found)``, found being (start, rank, end).

    Positions count code points. A pattern is trusted for a kind if at least ``least_known``
    different known entities of that kind, and at least ``least_share`` of all its strings,
    occur in it. ``text_hash`` tells apart rows that share an id. A null text has nothing.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("text_hash"), F.col(text_col).alias("text")
    )
    scanned = source.mapInArrow(_scan, f"doc_id long, text_hash long, found {_SPANS}, seen {_MENTIONS}")
    scanned = materialize(scanned, "personal")
    mentions = scanned.select("doc_id", "text_hash", F.explode("seen").alias("seen")).select("doc_id", "text_hash", "seen.*")
    graph = mentions.select("value", "rank", F.explode("patterns").alias("pattern"))
    graph = materialize(graph.groupBy("value", "pattern").agg(F.max("rank").alias("rank")), "personal")

    known = graph.where("rank >= 0").groupBy("value").agg(F.max("rank").alias("kind"))
    for _ in range(rounds):
        edges = graph.join(known, "value", "left")
        each = edges.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        totals = each.groupBy("pattern").agg(F.sum("n").alias("total"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top"))
        trusted = totals.where((F.col("top.n") >= least_known) & (F.col("top.n") >= least_share * F.col("total")))
        trusted = trusted.select("pattern", F.col("top.kind").alias("kind"), (F.col("top.n") / F.col("total")).alias("share"))
        vouched = graph.where("rank < 0").join(trusted, "pattern").groupBy("value").agg(F.max(F.struct("share", "kind")).alias("best"))
        fresh = vouched.select("value", F.col("best.kind").alias("kind"))
        known = materialize(known.union(fresh).groupBy("value").agg(F.max("kind").alias("kind")), "personal")

    discovered = mentions.where("rank < 0").join(known, "value")
    discovered = discovered.select("doc_id", "text_hash", F.struct("start", (F.col("kind") + 4).cast("int").alias("rank"), "end").alias("span"))
    more = discovered.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("more"))
    more = more.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "more")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    joined = scanned.select("doc_id", "text_hash", "found").join(more, same, "left")
    everything = F.when(F.col("more").isNull(), F.col("found")).otherwise(F.array_sort(F.concat("found", "more")))
    return joined.select("doc_id", "text_hash", everything.alias("found"))
