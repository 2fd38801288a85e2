"""Passages that stand at several places, by content-defined chunking.

A gear rolling hash over the last characters is read at every word end. The
smallest hash among neighbouring word ends closes a chunk, so equal passages are
cut alike wherever they stand, an insertion only changes the chunks around it,
and no chunk has more than WORDS_BETWEEN_CUTS words. From each cut on, a run of
whole chunks with enough words gets one digest. A run is repeated if another
place holds it too, in another document or in the same one; runs that overlap
or touch form a passage. The document with the smallest id keeps a run, at its
first place there.

A NULL text counts as empty. Each row without an id is a document of its own.
Rows with the same id and text count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import read_table

#: The hash forgets characters that lie further back, which are four words at most.
HASH_CHARACTERS = 8
#: So many word ends in a row hold a cut.
WORDS_BETWEEN_CUTS = 9
#: Longer words count as several, about one for every `LETTERS_BETWEEN_ENDS` characters.
MAX_WORD_CHARACTERS = 400
LETTERS_BETWEEN_ENDS = 4
#: Code points of scripts written without blanks, where each character counts as a word:
#: Thai and Lao, Burmese, Khmer, kana, Chinese characters and their further blocks.
UNSPACED = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)
#: Words of a run. In a passage of 50 words, the first 4 word ends may hash differently, the next 9
#: hold a common cut, and so do the 9 that follow 28 words later: 4 + 9 + 28 + 9 = 50.
MIN_PASSAGE_WORDS = 28


@cache
def _gear() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**32, 4096, dtype=np.uint32)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def word_places(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII blanks.

    Text without blanks is parted after characters that are chosen by themselves or by the few before
    them, so a passage has the same words wherever it stands.
    """
    letter = np.zeros(len(points) + 2, np.int8)
    letter[1:-1] = (points != 32) & ((points < 9) | (points > 13))
    change = np.diff(letter)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    ending = np.zeros(len(points), bool)
    for low, high in UNSPACED if points.max(initial=0) >= UNSPACED[0][0] else ():
        ending |= (points >= low) & (points <= high)
    long = ends - starts > MAX_WORD_CHARACTERS
    if long.any():
        inside = np.zeros(len(points) + 1, np.int8)
        inside[starts[long]], inside[ends[long]] = 1, -1
        # The top bits of the hash depend on the most characters.
        chosen = (_rolled(points) >> np.uint32(24)) % LETTERS_BETWEEN_ENDS == 0
        ending |= (np.cumsum(inside[:-1]) > 0) & chosen
    if ending.any():
        # Both neighbours belong to a word.
        more = np.flatnonzero(ending[:-1] & (letter[1:-2] == 1) & (letter[2:-1] == 1)) + 1
        starts, ends = np.sort(np.append(starts, more)), np.sort(np.append(ends, more))
    return starts, ends


def cuts(text: str) -> np.ndarray:
    """Ends of the chunks of a text, in code points; the last is the end of the text."""
    points = code_points(text)
    starts, ends = word_places(points)
    return np.append(starts[_first_words(points, ends)], len(points))


def _rolled(points: np.ndarray) -> np.ndarray:
    """Gear hash of the last characters at each place."""
    rolled = _gear()[points % 4096]
    reach = 1
    while reach < HASH_CHARACTERS:
        # Gear hash of twice as many characters: shift the older half and add.
        older = np.zeros_like(rolled)
        older[reach:] = rolled[:-reach]
        rolled = rolled + (older << np.uint32(reach))
        reach *= 2
    return rolled


def _first_words(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of the words that follow a cut."""
    rolled = _rolled(points)
    # The number of the word in the lower half settles ties and tells where the smallest is.
    smallest = (rolled[ends - 1].astype(np.uint64) << np.uint64(32)) + np.arange(
        len(ends), dtype=np.uint64
    )
    if len(ends) < WORDS_BETWEEN_CUTS:
        return np.array([], np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(smallest, WORDS_BETWEEN_CUTS)
    chosen = np.unique(windows.min(axis=1) & np.uint64(2**32 - 1)).astype(np.int64) + 1
    return chosen[chosen < len(ends)]


def text_runs(text: str, min_words: int) -> tuple[np.ndarray, ...]:
    """(start, end, first word, word after the last, digest, again) of each run, as arrays.

    again tells that an earlier run of the text has the same digest.
    """
    points = code_points(text)
    starts, ends = word_places(points)
    n = len(starts)
    if n < min_words:
        return tuple(np.array([], kind) for kind in (np.int32,) * 4 + (np.int64, np.bool_))
    borders = np.concatenate([[0], _first_words(points, ends), [n]])
    first = borders[borders <= n - min_words]
    last = borders[np.searchsorted(borders, first + min_words)]
    if last[-1] < n:  # the end of the text belongs to a run as well
        first, last = np.append(first, first[-1]), np.append(last, n)
    letters = memoryview(points).cast("B")
    places = zip((4 * starts[first]).tolist(), (4 * ends[last - 1]).tolist(), strict=True)
    digests = np.array([xxhash.xxh3_64_intdigest(letters[a:b]) for a, b in places], np.uint64)
    again = np.ones(len(digests), np.bool_)
    again[np.unique(digests, return_index=True)[1]] = False
    after = np.append(starts, len(points))[last]
    found = [x.astype(np.int32) for x in (starts[first], after, first, last)]
    return (*found, digests.view(np.int64), again)


def runs(documents: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, holder, start, end, first, last, digest, again) of every run of chunks.

    holder is a number for the document and its text.
    """
    columns = ["start", "end", "first", "last", "digest", "again"]

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_runs(x or "", min_words) for x in texts], columns=columns)

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(
        find,
        "start array<int>, end array<int>, first array<int>, last array<int>, "
        "digest array<long>, again array<boolean>",
    )
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    by_text = documents.select(
        "doc_id", F.xxhash64("doc_id", "text", own).alias("holder"), found("text").alias("r")
    )
    run = F.explode(F.arrays_zip(*[F.col(f"r.{c}").alias(c) for c in columns])).alias("run")
    return by_text.select("doc_id", "holder", run).select("doc_id", "holder", "run.*")


def repeated_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """The runs that stand at several places, with the smallest id among their documents."""
    all_runs = runs(documents, min_words)
    place = F.when(F.col("again"), F.bitwise_not("holder")).otherwise(F.col("holder"))
    repeated = (
        all_runs.select("digest", "doc_id", place.alias("place"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.min("place").alias("one"),
            F.max("place").alias("other"),
        )
        .where("one < other")
        .select("digest", "first_doc_id")
    )
    return all_runs.join(repeated, "digest").drop("digest")


def repeated_passages(documents: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """(doc_id, start, end, words, first_doc_id, copies) of each repeated passage.

    first_doc_id is the smallest document that holds a part of the passage.
    copies lists the parts that are kept by a document with a smaller id, or at
    an earlier place of the same text.
    """
    order = Window.partitionBy("doc_id", "holder").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start") > F.lag("end").over(order), F.lit(True)).cast("int")
    kept_elsewhere = F.coalesce(
        F.col("first_doc_id") < F.col("doc_id"), F.col("first_doc_id").isNotNull()
    )
    copy_end = F.when(F.col("again") | kept_elsewhere, F.col("end"))
    # Runs overlap: each adds what lies behind the copies before it.
    copy_start = F.greatest("start", F.max("copy_end").over(before))
    return (
        repeated_runs(documents, min_words)
        .withColumn("copy_end", copy_end)
        .withColumns({"begins": begins, "copy_start": copy_start})
        .withColumn("stretch", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "holder", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last") - F.min("first")).cast("long").alias("words"),
            F.min("first_doc_id").alias("first_doc_id"),
            F.sort_array(
                F.collect_list(
                    F.when(
                        F.col("copy_start") < F.col("copy_end"),
                        F.struct(F.col("copy_start").alias("start"), F.col("copy_end").alias("end")),
                    )
                )
            ).alias("copies"),
        )
        .drop("holder", "stretch")
    )


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """(doc_id, text) without the parts of passages that are kept elsewhere."""
    gone = passages.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list("copies"))).alias("gone")
    )
    # What stays lies between the end of one part and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.col("gone.end"))
    ends = F.concat(F.col("gone.start"), F.array(F.length("text")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring("text", a + 1, b - a))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return documents.join(gone, "doc_id", "left").select("doc_id", text.alias("text"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that also stands elsewhere."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages(documents)
