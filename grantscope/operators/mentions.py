"""Names found in texts, word by word.

Names are looked up by their first word, so a text is compared only with the few names that may start
at a word, and the work grows with the length of the texts. A name within a longer one that was found
around it does not count: a text about 'Papua New Guinea' does not name 'Guinea'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import alias_key

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """The runs of letters, marks and digits of a text, in lower case."""
    return F.regexp_extract_all(alias_key(text), F.lit(WORD), F.lit(0))


def codes_in_texts(
    records: DataFrame, key: list[str], fields: list[str], names: DataFrame, name_rows: int | None = None
) -> DataFrame:
    """`key` and `found_codes`, the sorted codes of all names in the text `fields` of each record.

    `names` holds `name` and `code`. It is broadcast if `name_rows`, a bound on its rows, is given. Each
    field is searched by itself. Records without a find are left out, and copies of a record give one row.
    """
    sought = (
        names.select(words("name").alias("_name"), F.col("code").alias("_code"))
        .where(F.size("_name") > 0)
        .distinct()
        .withColumn("_first", F.col("_name")[0])
    )
    longest = sought.agg(F.max(F.size("_name"))).first()[0] or 0
    if name_rows is not None:
        sought = F.broadcast(sought)

    texts = F.array(*[F.struct(F.lit(i).alias("_field"), F.col(c).alias("_text")) for i, c in enumerate(fields)])
    following = F.transform(
        "_words", lambda _, at: F.struct(at.alias("_start"), F.slice("_words", at + 1, longest).alias("_next"))
    )
    # With an inner inline, Spark would filter on the size of the array first and cut the text again for every word.
    finds = (
        records.select(*key, F.inline(texts))
        .select(*key, "_field", words("_text").alias("_words"))
        .select(*key, "_field", F.inline_outer(following))
        .join(sought, F.col("_next")[0] == F.col("_first"))
        .where(F.slice("_next", 1, F.size("_name")) == F.col("_name"))
        .groupBy(*key, "_field", "_start", (F.col("_start") + F.size("_name")).alias("_end"))
        .agg(F.collect_set("_code").alias("_codes"))
    )
    # In this order, a find lies within a longer one if any find before it ends no earlier.
    before = Window.partitionBy(*key, "_field").orderBy("_start", F.desc("_end")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    reached = F.coalesce(F.max("_end").over(before), F.lit(0))
    return (
        finds.withColumn("_reached", reached)
        .where("_end > _reached")
        .select(*key, F.explode("_codes").alias("_code"))
        .groupBy(*key)
        .agg(F.array_sort(F.collect_set("_code")).alias("found_codes"))
    )
