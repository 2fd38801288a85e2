"""Byte-level byte-pair encoding of whole texts, and decoding.

Texts are encoded by tree reduction: a long text is halved until its parts are
short, the parts are encoded, and neighbours are joined. Tokens near a cut may
be wrong, so a join encodes a window around it again. The window grows on both
sides until it ends at places where the split pattern always breaks, whatever
stands around them; all tokens outside are then those of the whole text.
Decoding joins the bytes of the tokens.

A NULL text counts as empty and has no tokens. Repeated rows are encoded each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from grantscope.llm.tables import read_table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: No match of the split pattern runs over such a place: from a letter or a number to another
#: kind of character, or from a visible character to white space.
BREAK = regex.compile(
    r"(?<=\p{L})(?=[\p{N}\p{P}])|(?<=\p{N})(?=[\p{L}\p{P}])"
    r"|(?<=\P{White_Space})(?=\p{White_Space})"
)
#: Runs of blanks too long for the split pattern, which gives up on them at about a million.
LONG_BLANKS = regex.compile(r"\p{White_Space}{50000,}")
PART_CHARACTERS = 1 << 10
#: Tokens that are decoded at once.
PART_TOKENS = 1 << 10
WINDOW_CHARACTERS = 32
#: Texts whose tokens a worker holds at the same time.
ROWS_AT_ONCE = 200


def load_ranks(path: str) -> bytes:
    """The rank file of a vocabulary (about a megabyte), to be sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


@cache
def tokenizer(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the bytes of each token; built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    lengths[list(tokens.values())] = [len(token) for token in tokens]
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={}
    )
    return encoding, lengths


def break_before(text: str, start: int, end: int) -> int:
    """The last break between `start` and `end`, looked for in growing windows; else `start`."""
    size = WINDOW_CHARACTERS
    while True:
        low = max(start, end - size)
        places = [m.start() for m in BREAK.finditer(text, low, end)]
        if low == start or places:
            return max([start, *places])
        size *= 2


def break_after(text: str, start: int, end: int) -> int:
    """The first break between `start` and `end`; else `end`."""
    found = BREAK.search(text, start + 1, end)
    return found.start() if found else end


def encode_by_halves(
    text: str,
    encode: Callable[[str], np.ndarray],
    lengths: np.ndarray,
    part: int = PART_CHARACTERS,
) -> np.ndarray:
    """The token ids of `text`, as `encode` gives them for the whole of it."""

    def leading(ids: np.ndarray, piece: str) -> int:
        """How many of the first `ids` have as many bytes as `piece`."""
        size = len(piece.encode())
        return int(np.searchsorted(np.cumsum(lengths[ids]), size)) + 1 if size else 0

    def reduced(start: int, end: int) -> np.ndarray:
        if end - start <= part:
            return encode(text[start:end])
        middle = (start + end) // 2
        left, right = reduced(start, middle), reduced(middle, end)
        low, high = break_before(text, start, middle), break_after(text, middle, end)
        stable = len(left) - leading(left[::-1], text[low:middle])
        again = encode(text[low:high])
        return np.concatenate([left[:stable], again, right[leading(right, text[middle:high]) :]])

    return reduced(0, len(text))


def encode_text(text: str, encoding: tiktoken.Encoding, lengths: np.ndarray) -> np.ndarray:
    """The token ids of a whole text.

    The split pattern takes a run of blanks as one match but for its last blank, which may belong to a
    word that follows. Long runs are encoded that way on their own, once, and the texts between by halves.
    """
    found, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        found.append(encode_by_halves(text[start : run.start()], encoding.encode_to_numpy, lengths))
        found.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    return np.concatenate([*found, encode_by_halves(text[start:], encoding.encode_to_numpy, lengths)])


def decode_by_halves(ids: np.ndarray, encoding: tiktoken.Encoding) -> bytes:
    """The bytes of the tokens, joined up the tree."""
    if len(ids) <= PART_TOKENS:
        return encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode_by_halves(ids[:middle], encoding) + decode_by_halves(ids[middle:], encoding)


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_rows(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`documents` with token_ids, the tokens of `text`, and decoded, the bytes they stand for.

    Columns that already have these names are replaced.
    """
    ranks = load_ranks(vocabulary or default_vocabulary())
    documents = documents.drop("token_ids", "decoded")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = tokenizer(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encode_text(text or "", encoding, lengths) for text in part["text"].to_pylist()]
                decoded = [decode_by_halves(x, encoding) for x in ids]
                found = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *found],
                    names=[*part.schema.names, "token_ids", "decoded"],
                )

    schema = StructType([*documents.schema.fields])
    schema = schema.add("token_ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return documents.mapInArrow(encoded, schema)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the decoded bytes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = encoded_rows(documents, vocabulary)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
