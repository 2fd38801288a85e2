"""Finding and masking secrets such as passwords, access keys and random tokens.

Known shapes are found by patterns. Other random strings are found by their
token efficiency: a byte-pair vocabulary learned from text needs few tokens for
words but many for random characters. Strings of known harmless kinds, such as
UUIDs and checksums with their algorithm's name in front, are left out.

A NULL text counts as empty and has no spans. Repeated rows are each scanned for themselves. Positions are code points, the
end exclusive.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.byte_pairs import load_ranks, tokenizer
from grantscope.llm.tables import packed, read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

#: Long strings of key characters may be random, with or without digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
HARMLESS = re.compile(
    r"[0-9]+|[0-9+/_=-]+"  # numbers, dates and rules
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUID
    r"|(md5|sha1|sha256|sha384|sha512)[-=_].*"  # checksum with its algorithm
)
#: Characters per token below which a candidate counts as random.
MAX_CHARACTERS_PER_TOKEN = 2.2


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of passwords in assignments, access keys and long hexadecimal runs."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, count_tokens) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings that need a token for every few characters."""
    return [
        (m.start(), 3, m.end())
        for m in CANDIDATE.finditer(text)
        if not HARMLESS.fullmatch(m[0])
        and len(m[0]) < MAX_CHARACTERS_PER_TOKEN * count_tokens(m[0])
    ]


def uncovered(
    spans: list[tuple[int, int, int]], base: list[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    """The `spans` that the sorted spans `base` do not cover together."""
    starts: list[int] = []
    ends: list[int] = []
    for start, _, end in base:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    left = []
    for span in spans:
        stretch = bisect_right(starts, span[0]) - 1
        if stretch < 0 or ends[stretch] < span[2]:
            left.append(span)
    return left


def described(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """`text` with each stretch of overlapping spans replaced by `[secret]`."""
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scanner(ranks: bytes, mask: bool = False):
    """A pandas UDF from text to its spans, or to the masked text."""
    result = (
        "string"
        if mask
        else "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )

    def scanned(texts: pd.Series) -> Iterator[tuple]:
        encoding, _ = tokenizer(ranks)
        for text in texts:
            text = text or ""
            base = known_shapes(text)
            more = random_strings(text, lambda s: len(encoding.encode_ordinary(s)))
            yield text, base, uncovered(more, base)

    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for _, base, more in scanned(texts):
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(described(base).encode()).hexdigest()
                counts = [kinds.count(kind) for kind in range(3)]
                rows.append((*counts, digest, described(sorted(base + more))))
            yield pd.DataFrame(
                rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            )

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([masked(text, base + more) for text, base, more in scanned(texts)])

    # Annotations are read as types, which postponed evaluation has turned into text.
    report.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    clean.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(clean if mask else report, result)


def default_vocabulary() -> str:
    """The English rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def without_secrets(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`documents` with secrets masked in `text`; NULL texts stay NULL.

    `n_chars`, where there is such a column, follows the new text.
    """
    mask = scanner(load_ranks(vocabulary or default_vocabulary()), mask=True)
    rows = documents.select(
        packed(documents).alias("row"),
        F.when(F.col("text").isNotNull(), mask("text")).alias("masked"),
    )
    new = {"text": F.col("masked")}
    if "n_chars" in documents.columns:
        changed = ~F.col("masked").eqNullSafe(F.col("row.text"))
        length = F.length("masked").cast(documents.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(F.col("row.n_chars"))
    return rows.select(
        *[new.get(c, F.col("row")[c]).alias(c) for c in documents.columns],
    )


def document_secrets(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Number and places of the secrets in every document."""
    scan = scanner(load_ranks(vocabulary or default_vocabulary()))
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
