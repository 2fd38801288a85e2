"""Finding licence notices and identifier tags in texts.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one pass over the words
of a text. Licence expressions behind `SPDX-License-Identifier:` tags are read
with a shunting-yard parser and evaluated: `or` takes the freest choice, `and`
the least free part, and `with` keeps the licence and notes the exception.

A NULL text counts as empty: no words, no labels, score 0. Repeated rows and
other columns do not matter, since each text is scanned for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.tables import read_table

#: Phrases whose places are counted.
COUNTED_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Phrases that only add a label.
NOTICE_PHRASES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}
TAG_PHRASE = "spdx license identifier"
TAG = b"spdx-license-identifier:"

#: How free a text is to use under a licence family, by the start of the identifier.
FREEDOM = {
    "apache": 1.0,
    "bsd": 1.0,
    "cc0": 1.0,
    "cc-by": 0.9,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.6,
    "gpl": 0.5,
    "isc": 1.0,
    "lgpl": 0.6,
    "mit": 1.0,
    "mpl": 0.7,
    "public-domain": 1.0,
    "reserved": 0.0,
    "unlicense": 1.0,
}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]*[A-Za-z0-9+]|[^\s()]")
# Identifiers that are no ordinary words: with a version, an exception or a reference.
SPECIAL_NAME = re.compile(r"[0-9]|exception|^(license|document)ref-")
# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def freedom(license_id: str) -> float:
    """Freedom of the longest known family that the identifier starts with; 0 if unknown."""
    known = [name for name in FREEDOM if re.match(re.escape(name) + r"(?![a-z])", license_id)]
    return FREEDOM[max(known, key=len)] if known else 0.0


def postfix(expression: str) -> list[str]:
    """The expression's identifiers and operators in evaluation order (shunting-yard).

    The expression ends where other text begins, such as the end of a comment. A lower-case
    operator may be an ordinary word, as in `MIT and you may copy it`: it counts only before a known
    licence or an identifier that is no ordinary word. An expression that is not well formed raises
    ValueError.
    """
    output: list[str] = []
    waiting: list[str] = []
    expects_name = True
    # Number of waiting operators before one that may be an ordinary word.
    doubtful: int | None = None
    for match in TOKEN.finditer(expression):
        token = match[0].lower()
        if expects_name:
            if token == "(":
                waiting.append(token)
                continue
            is_name = token not in PRECEDENCE and token[0].isalnum()
            if doubtful is not None and not (is_name and (freedom(token) or SPECIAL_NAME.search(token))):
                del waiting[doubtful:]
                expects_name = False
                break
            if not is_name:
                raise ValueError(f"name expected before {token!r}")
            output.append(token)
            expects_name, doubtful = False, None
        elif token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                output.append(waiting.pop())
            doubtful = len(waiting) if match[0].islower() else None
            waiting.append(token)
            expects_name = True
        elif token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                output.append(operator)
        else:
            break
    if doubtful is not None and expects_name:
        del waiting[doubtful:]
        expects_name = False
    if expects_name or "(" in waiting:
        raise ValueError("expression ends early")
    return output + waiting[::-1]


def evaluated(expression: str) -> tuple[set[str], float]:
    """(licence identifiers, freedom) of an expression; nothing and 0 if it is malformed."""
    try:
        steps = postfix(expression)
    except ValueError:
        return set(), 0.0
    stack: list[tuple[set[str], float]] = []
    for step in steps:
        if step not in PRECEDENCE:
            stack.append(({step}, freedom(step)))
            continue
        (right, right_value), (left, left_value) = stack.pop(), stack.pop()
        if step == "with":
            stack.append((left | right, left_value))
        else:
            choose = max if step == "or" else min
            stack.append((left | right, choose(left_value, right_value)))
    return stack[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {**COUNTED_PHRASES, **NOTICE_PHRASES, TAG_PHRASE: ""}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def tagged(raw: bytes, spaced: bytes, last_words: list[int]) -> Iterator[str]:
    """The text behind each identifier tag, up to the next tag or the end of the line.

    `last_words` are the numbers of the words that end a tag phrase. `spaced` is `raw` with
    spaces between its words, so a word has the same place in both.
    """
    wanted = set(last_words)
    ends = [m.end() + 1 for i, m in enumerate(re.finditer(rb"[^ ]+", spaced)) if i in wanted]
    tags = [end for end in ends if raw[max(end - len(TAG), 0) : end].lower() == TAG]
    for tag, following in zip(tags, [*(t - len(TAG) for t in tags[1:]), len(raw)], strict=True):
        line = re.compile(rb"[^\r\n]*").match(raw, tag, following)
        yield line[0].decode("utf-8", "replace")


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """The columns that `license_scan` gives, for one text."""
    raw = text.encode("utf-8", "replace")
    spaced = raw.translate(WORD_BYTES)
    words = spaced.split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    places: list[int] = []
    counted: set[str] = set()
    found: set[str] = set()
    values: list[float] = []
    tags: list[int] = []
    seen, word = 0, 0
    for end, phrase in _automaton().iter(line):
        if phrase in NOTICE_PHRASES:
            found.add(NOTICE_PHRASES[phrase])
            continue
        # The number of words up to the phrase's end is that of the spaces before, counted onwards.
        word += line.count(" ", seen, end)
        seen = end
        if phrase == TAG_PHRASE:
            tags.append(word - 1)
        else:
            places.append(word - phrase.count(" ") - 1)
            counted.add(COUNTED_PHRASES[phrase])
    if tags:
        for expression in tagged(raw, spaced, tags):
            names, value = evaluated(expression)
            found |= names
            values.append(value)
    notices = counted | {x for x in found if x in FREEDOM}
    if notices and not values:
        values = [freedom(x) for x in notices]
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(counted)),
        ",".join(sorted(counted | found)),
        min(values, default=0.0),
    )


def license_scan(text: Column | str) -> Column:
    """`scan` of each text, as a struct."""
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    types = ("long", "long", "long", "long", "string", "string", "double")

    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t or "") for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    scanned.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(scanned, ", ".join(map(" ".join, zip(names, types, strict=True))))(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, the places of the counted phrases and a freedom score.

    The score runs from 0 (nothing allowed, or no licence found) to 1 (free to
    use). Where notices disagree, the least free one holds.
    """
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", license_scan("text").alias("found")).select(
        "doc_id", "found.*"
    )
