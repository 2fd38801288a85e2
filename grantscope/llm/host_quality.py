"""Quality rules judged per document and per host.

Each document is measured and tried against a few rules. A host where most
documents fail is probably junk throughout, so its remaining documents go too.
Hosts with few documents say little: their failure rates are shrunk towards
the rate of all hosts with a beta prior fitted to the hosts themselves.

A NULL text counts as empty. A document without a host is judged by its own
text alone. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.tables import BLANKS, blank_separated_words, packed, read_table
from grantscope.operators.lineage import checkpointed, sized_for_broadcast

#: Words of a window; a power of two.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
#: Strength of the prior, in documents, where the hosts' rates do not differ.
MAX_PRIOR_DOCUMENTS = 1000.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    # One pass over the lines for both sizes: bound once through a one-element array.
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]


def measured(texts: DataFrame) -> DataFrame:
    """`texts` (any columns, one of them `text`) with the measures of each text.

    n_repeat_words counts the words inside 8-word windows that occur twice or
    more in the text. Windows are compared by 64-bit hashes; only texts with
    a repeated window are sorted to find its places.
    """
    kept = [F.col(c) for c in texts.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    words = texts.select(
        *kept,
        blank_separated_words(text).alias("words"),
        F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _repeated_lines(text).cast("long").alias("n_dup_lines"),
    )
    kept += [F.col(c) for c in ("word_chars", "n_symbols", "n_dup_lines")]
    windows = words.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    kept.append(F.col("n_words"))
    h = F.col("hashes")
    covered = 1
    while covered < WINDOW:
        # Joined with the hash that follows its last word, each hash covers twice as many words.
        windows = windows.select(
            *kept,
            F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + covered))).alias("hashes"),
        )
        covered *= 2
    whole = F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int")
    windows = windows.select(*kept, F.slice(h, F.lit(1), whole).alias("hashes"))
    ordered = windows.select(
        *kept,
        F.when(
            F.size(F.array_distinct(h)) < F.size(h),
            F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))),
        ).alias("ordered"),
    )
    o = F.col("ordered")
    repeated = F.filter(
        o,
        lambda x, i: F.coalesce(x["hash"] == F.get(o, i - 1)["hash"], F.lit(False))
        | F.coalesce(x["hash"] == F.get(o, i + 1)["hash"], F.lit(False)),
    )
    starts = ordered.select(
        *kept, F.sort_array(F.transform(repeated, lambda x: x["at"])).alias("starts")
    )
    s = F.col("starts")
    gained = F.transform(
        s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(at - F.get(s, i - 1), F.lit(WINDOW)))
    )
    return starts.select(
        *kept,
        F.when(s.isNull(), F.lit(0))
        .otherwise(F.aggregate(gained, F.lit(0), lambda total, x: total + x))
        .cast("long")
        .alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def any_rule_failed() -> Column:
    """A failure that counts against the host: the base rules, or mostly symbols."""
    return base_failed() | (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words"))


def host_rates(documents: DataFrame) -> DataFrame:
    """(host, failure_rate) from documents (host, failed).

    The rate is the mean of the host's beta posterior. The prior's mean and
    strength come from the mean and variance of the hosts' raw rates.
    """
    hosts = checkpointed(
        documents.where("host is not null")
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.sum(F.col("failed").cast("long")).alias("failures"),
        )
    )
    rate = F.col("failures") / F.col("documents")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance")).first()
    mean, variance = spread["mean"] or 0.0, spread["variance"] or 0.0
    strength = mean * (1 - mean) / variance - 1 if variance > 0 else MAX_PRIOR_DOCUMENTS
    strength = min(max(strength, 1.0), MAX_PRIOR_DOCUMENTS)
    posterior = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("host", posterior.alias("failure_rate"))


def acceptable_host() -> Column:
    """The host does not fail mostly, or is unknown."""
    return F.coalesce("failure_rate", F.lit(0.0)) <= MAX_HOST_FAILURE_RATE


def judged(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Measured `documents` with host_failure_rate, base_failed and kept."""
    return documents.join(sized_for_broadcast(rates), "host", "left").select(
        *[F.col(c) for c in documents.columns],
        F.col("failure_rate").alias("host_failure_rate"),
        base_failed().alias("base_failed"),
        (~base_failed() & acceptable_host()).alias("kept"),
    )


def passing_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The rows of `documents` that pass, with their columns unchanged."""
    texts = documents.select(
        packed(documents).alias("row"),
        F.col(host).cast("string").alias("host"),
        F.col("text"),
    )
    # Written once with the rows, since measuring the texts again would cost more.
    tried = checkpointed(
        measured(texts).select(
            F.when(~base_failed(), F.col("row")).alias("row"),
            "host",
            any_rule_failed().alias("failed"),
        )
    )
    rates = sized_for_broadcast(host_rates(tried))
    return (
        tried.where("row is not null")
        .join(rates, "host", "left")
        .where(acceptable_host())
        .select("row.*")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    documents = read_table(spark, folder, "documents")
    figures = checkpointed(
        measured(documents.select("doc_id", F.col("source").alias("host"), "text"))
    )
    rates = host_rates(figures.select("host", any_rule_failed().alias("failed")))
    return judged(figures, rates).select(
        "doc_id", *MEASURES, "base_failed", "kept", "host", "host_failure_rate"
    )
