"""Licences that texts name, by notice phrases and by identifier tags with their expressions.

One pass of an Aho-Corasick automaton over the words of a text finds all phrases and tags. What
follows a tag is read as a licence expression: a shunting-yard parser orders ``with`` before ``and``
before ``or`` and evaluates the expression to the licences it names and to how much they restrict.
"""

from __future__ import annotations

import re
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How much each family of licences restricts the use of a text: 0 not at all, 1 entirely.
RESTRICTION = {
    "cc0": 0.0, "unlicense": 0.0, "public-domain": 0.0, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "zlib": 0.2, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0,
}
#: The phrases that name the most common licences.
COMMON = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PHRASES = COMMON | {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc", "zlib license": "zlib",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by", "creative commons zero": "cc0", "released into the public domain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "all rights reserved": "reserved",
}
#: What stands before a licence expression.
TAGS = ("spdx license identifier", "license")
_LONGEST = 1000  # bytes that are read as an expression
_EXCEPTED = 0.5  # an exception lifts what goes beyond this

#: Bytes of words as they are, A-Z in lower case; all others separate words.
_WORDS = bytes(
    c | 0x20 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256)
)
_AFTER_TAG = re.compile(rb"""["']?[\x20\t]*[:=][\x20\t]*["']?""")
_TERM = re.compile(r"[\x20\t]*([()]|[A-Za-z0-9.+-]+)")
_VERSIONED = re.compile(r"[a-z][a-z0-9.]*-[a-z0-9.+-]*[0-9][a-z0-9.+-]*|licenseref-.+")
_BINDS = {"or": 1, "and": 2, "with": 3}

FINDS = "n_words long, finds array<struct<label string, phrase string, start long, restriction double>>"


def family(identifier: str) -> str | None:
    """The family of a licence identifier, such as ``gpl`` for ``GPL-2.0-only``.

    Other identifiers that end in a version are ``other``; anything else is none.
    """
    low = identifier.lower().rstrip("+")
    known = [f for f in RESTRICTION if low == f or low.startswith(f + "-")]
    return max(known, key=len) if known else "other" if _VERSIONED.fullmatch(low) else None


def _terms(text: str) -> list[str]:
    """The terms of the longest licence expression that ``text`` starts with."""
    terms, complete, depth, at = [], 0, 0, 0
    operand = True  # whether a licence or an opening parenthesis must come next
    while term := _TERM.match(text, at):
        one, at = term[1].lower(), term.end()
        if operand and one != "(":
            exception = terms and terms[-1] == "with"
            if one in _BINDS or one == ")" or not ("exception" in one if exception else family(one)):
                break
            operand = False
        elif operand:
            depth += 1
        elif one == ")" and depth:
            depth -= 1
        elif one in _BINDS:
            operand = True
        else:
            break
        terms.append(one)
        if not operand and not depth:
            complete = len(terms)
    return terms[:complete]


def evaluate(text: str) -> tuple[list[str], float] | None:
    """Licences of the expression that ``text`` starts with, and how much they restrict together.

    Of alternatives (``or``) the freest counts, of joint terms (``and``) the strictest, and an
    exception (``with``) lifts a part. None if there is no expression.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        right, left, operator = values.pop(), values.pop(), waiting.pop()
        strictness = {"or": min(left[1], right[1]), "and": max(left[1], right[1]), "with": min(left[1], _EXCEPTED)}
        values.append((left[0] | right[0], strictness[operator]))

    for term in _terms(text):
        if term == "(":
            waiting.append(term)
        elif term == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif term in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[term]:
                apply()
            waiting.append(term)
        elif waiting and waiting[-1] == "with":
            values.append((set(), 0.0))
        else:
            label = family(term)
            values.append(({label}, RESTRICTION.get(label, 1.0)))
    while waiting:
        apply()
    return (sorted(values[0][0]), values[0][1]) if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *TAGS]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def find_licenses(text: str | None) -> tuple[int, list[tuple[str, str, int, float]]]:
    """The number of words, and ``(label, phrase, first word, restriction)`` of all finds in order.

    For an expression behind a tag, ``phrase`` is the tag and there is a find for each licence.
    """
    data = (text or "").encode("utf-8", "replace")
    plain = data.translate(_WORDS)
    words = plain.split()
    joined = b" ".join([b"", *words, b""]).decode("latin-1")
    finds = []
    for last, phrase in _automaton().iter(joined):
        start = joined.count(" ", 0, last - len(phrase) - 1)
        if phrase in PHRASES:
            label = PHRASES[phrase]
            finds.append((label, phrase, start, RESTRICTION[label]))
        if phrase in TAGS:
            end = _end_of_word(plain, start + phrase.count(" "))
            if (value := _AFTER_TAG.match(data, end)) and (read := evaluate(data[value.end() : value.end() + _LONGEST].decode("latin-1"))):
                finds += [(label, phrase, start, read[1]) for label in read[0]]
    return len(words), sorted(finds, key=itemgetter(2, 0, 1))


def _end_of_word(plain: bytes, number: int) -> int:
    words = re.finditer(rb"[^ ]+", plain)
    return next(w.end() for i, w in enumerate(words) if i == number)


def license_finds(text: Column) -> Column:
    """A struct of ``n_words`` and ``finds``, an array of (label, phrase, start, restriction) by start.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case, and
    ``start`` counts them from 0. A phrase may have any white space or punctuation between its words.
    ``restriction`` runs from 0 to 1; licences of one expression share that of the whole. A null or
    empty text has no words and no finds. Very long texts are searched whole; rows are independent of
    each other, so repeated ones have equal results, and an empty table gives an empty result.
    """

    @F.pandas_udf(FINDS)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [find_licenses(t) for t in texts]
        names = ("label", "phrase", "start", "restriction")
        return pd.DataFrame({"n_words": [n for n, _ in rows], "finds": [[dict(zip(names, f)) for f in finds] for _, finds in rows]})

    return found.asNondeterministic()(F.coalesce(text, F.lit("")))  # evaluated once per row
