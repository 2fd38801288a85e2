"""Word-piece counts of texts by a linear longest-match automaton.

Greedy word-piece encoding cuts the longest vocabulary entry off the front of a
word, again and again. The automaton is a trie of the vocabulary. Where a
character cannot follow, a failure link leads to the node that is reached after
cutting off the pieces found so far, and their number is stored beside the
link. So each character is read once, and pieces are counted without being
built.

A NULL text counts as empty. A word that the vocabulary cannot spell counts as
one unknown piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.tables import read_table

WORD = re.compile(r"\w+|[^\w\s]")
#: Closes each word, so that entries for word ends match only there.
END = "\n"
#: Distinct words whose counts a worker remembers.
REMEMBERED_WORDS = 500_000


class PieceCounter(dict):
    """Pieces per word. Looking up a new word runs the automaton."""

    def __init__(self, vocabulary: Iterable[str]):
        """`vocabulary`: entries as text, with END at the end of those that end a word."""
        super().__init__()
        self.next: dict[tuple[int, str], int] = {}
        entry = [False]
        for piece in vocabulary:
            node = 0
            for c in piece:
                if (node, c) not in self.next:
                    self.next[node, c] = len(entry)
                    entry.append(False)
                node = self.next[node, c]
            entry[node] = True
        # Links point to nodes nearer to the root, so parents' links are ready first if
        # nodes are taken by depth.
        self.link: list[int | None] = [None] * len(entry)
        self.popped = [0] * len(entry)
        level = [(0, c, child) for (node, c), child in self.next.items() if node == 0]
        children: dict[int, list[tuple[int, str, int]]] = {}
        for (node, c), child in self.next.items():
            children.setdefault(node, []).append((node, c, child))
        while level:
            for parent, c, node in level:
                if entry[node]:
                    self.link[node], self.popped[node] = 0, 1
                else:
                    at, count = self.link[parent], self.popped[parent]
                    while at is not None and (at, c) not in self.next:
                        count += self.popped[at]
                        at = self.link[at]
                    if at is not None:
                        self.link[node], self.popped[node] = self.next[at, c], count
            level = [x for _, _, node in level for x in children.get(node, ())]

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count

    def count(self, word: str) -> int:
        node, pieces = 0, 0
        for c in word + END:
            while (node, c) not in self.next:
                if self.link[node] is None:
                    return 1
                pieces += self.popped[node]
                node = self.link[node]
            node = self.next[node, c]
        while node:
            if self.link[node] is None:
                return 1
            pieces += self.popped[node]
            node = self.link[node]
        return pieces


def read_vocabulary(path: str, end: str = "</w>") -> list[str]:
    """Entries of a tokenizer file whose word-end entries are marked with `end`.

    Such files write each byte of UTF-8 as one visible character: printable
    Latin-1 as itself, the others from U+0100 on in order.
    """
    with open(path, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): chr(b) for b in visible}
    byte_of |= {chr(256 + i): chr(b) for i, b in enumerate(hidden)}
    pieces = []
    for entry in entries:
        body = entry.removesuffix(end)
        if all(c in byte_of for c in body):
            pieces.append("".join(map(byte_of.get, body)) + END * (body != entry))
    return pieces


_counters: dict[int, PieceCounter] = {}


def piece_counter(vocabulary: list[str]) -> Callable[[Column | str], Column]:
    """A pandas UDF from text to (n_words, n_pieces); letters are lower-cased first."""
    version = hash(tuple(vocabulary))

    def counted(texts: pd.Series) -> pd.DataFrame:
        if version not in _counters:
            _counters[version] = PieceCounter(vocabulary)
        pieces = _counters[version]
        rows = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            # The vocabulary spells bytes, so words are looked up as bytes in Latin-1.
            spelled = "\n".join(words).encode("utf-8", "replace").decode("latin-1").split("\n")
            rows.append((len(words), sum(map(pieces.__getitem__, spelled)) if words else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_pieces"])

    counted.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(counted, "n_words long, n_pieces long")


def document_piece_counts(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Words and word pieces of every document.

    `vocabulary` is a tokenizer file; by default `word_bpe_49k.json` in the
    folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    count = piece_counter(read_vocabulary(path))
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", count("text").alias("c")).select("doc_id", "c.*")
