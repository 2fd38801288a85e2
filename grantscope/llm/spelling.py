"""Spelling variants: words one edit apart, and the frequent form that each rare one stands for.

Candidates come from asymmetric q-chunks. The shorter word of a pair (either, if they
are equally long) gives two disjoint chunks, its first and its last q = half of its letters;
the longer one gives its positional grams of q letters. One edit leaves a chunk whole, and moves
it by at most one place: a first chunk stays where it is, and a last chunk moves by the difference
in length. Only grams at these places are written, as no other can match.

Halves of words such as `inter` are shared by very many words. The same argument is therefore
applied once more: a whole chunk leaves the edit to the remaining letters, and of their
two pieces one is whole again. Words are joined on a chunk and a piece, about three quarters
of their letters, so few words share a key however many words there are. Candidates are
then verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.lineage import checkpointed

LETTER_RUNS = r"([A-Za-zÀ-ÿ]+)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
#: How many times more frequent than a word its form has to be.
DOMINANCE = 5


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text with A-Z lower-cased; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.regexp_extract_all(lower, F.lit(LETTER_RUNS), 1)


def frequent_words(words: DataFrame) -> DataFrame:
    """(word, n) of the words in the column `word` that are long and frequent enough; NULLs are skipped."""
    return (
        words.where(F.length("word") >= LEAST_LETTERS)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= LEAST_OCCURRENCES)
    )


def _keys(letters: Column, shift: int) -> Column:
    """The keys that `word` shares with every word of `letters` letters that is one edit away.

    `word` has `shift` more letters than that (0 or 1). With a shift of 0 and its own length,
    these are the keys of its chunks; the others are the grams where those chunks can lie.
    """
    word, half = F.col("word"), F.floor(letters / 2).cast("int")
    rest = letters - half
    piece = F.floor(rest / 2).cast("int")

    def part(start: Column, size: Column) -> Column:
        return F.substring(word, F.lit(1) + start, size)

    end = letters + shift
    first, last = part(F.lit(0), half), part(end - half, half)
    # The letters beside the first chunk start at `half`, those beside the last one at 0.
    keys = [
        (first, part(half, piece)),
        (first, part(end - (rest - piece), rest - piece)),
        (last, part(F.lit(0), piece)),
        (last, part(rest + shift - (rest - piece), rest - piece)),
    ]
    return F.array(*[F.concat_ws(" ", letters, F.lit(k), *pair) for k, pair in enumerate(keys)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every word with each word exactly one edit away from it.

    `words` has the columns word and n, one row per word of at least four letters.
    """
    length = F.length("word")
    chunks = words.select("word", "n", length.alias("size"), F.explode(_keys(length, 0)).alias("key"))
    shorter = chunks.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"), "key")
    grams = chunks.unionByName(
        words.select("word", "n", length.alias("size"), F.explode(_keys(length - 1, 1)).alias("key"))
    )
    once = (F.col("near_size") < F.col("size")) | (F.col("near") < F.col("word"))
    pairs = (
        grams.join(shorter, "key")
        .where(once & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def followed(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain that starts at each word of `forms` (word, form).

    Every round replaces a word's root by the root of that root, so a chain halves each time.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(roots.join(onward, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return roots


def variant_groups(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in `words` (word, n).

    A word's form is the most frequent word near it (of equals the first by code point), if that
    occurs at least `DOMINANCE` times as often; its root is where following forms ends.
    """
    words = checkpointed(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = checkpointed(
        near_words(words)
        .groupBy("word", "n")
        .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"), (-F.col("best.less") >= DOMINANCE * F.col("n")).alias("rare"))
    )
    roots = followed(near.where("rare").select("word", F.col("near").alias("form")))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            F.when(F.col("rare"), F.col("near")).alias("form"),
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(F.col("rare"), F.col("near_n")).alias("form_n"),
        )
    )

