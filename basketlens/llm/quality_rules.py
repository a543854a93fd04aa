"""Quality rules judged per host.

Each text gets a few counts and rule results. Rule failures are then added up by
host, each host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to them, and the host's verdict is joined back to its documents. A
small host is thus not condemned for one bad page, and a bad host loses even those
pages that pass the rules.

Everything runs as DataFrame expressions. The counts of a text are made within its
own row, so texts are never shuffled; only one narrow row per document is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored

_SPACE = "[ \\t-\\r]+"
_NOT_SYMBOLS = "[^#*$%&|<>]+"


@dataclass(frozen=True)
class Rules:
    """Limits for a document, and the failure rate at which a host is rejected."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.6


def _repeat_words(windows: Column) -> Column:
    """Words covered by a 3-word window that occurs twice or more.

    ``windows`` is sorted by hash, so equal windows are neighbours.
    """
    repeated = F.transform(
        F.filter(
            windows,
            lambda w, i: F.get(windows, i - 1)["hash"].eqNullSafe(w["hash"])
            | F.get(windows, i + 1)["hash"].eqNullSafe(w["hash"]),
        ),
        lambda w: w["start"],
    )
    second, third = F.transform(repeated, lambda s: s + 1), F.transform(repeated, lambda s: s + 2)
    return F.size(F.array_distinct(F.concat(repeated, second, third)))


def text_figures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts of each text: words, characters in words, symbols, repeated lines and
    words in repeated 3-word windows. A null text counts as one without words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")
    ).select(
        "doc_id",
        "host",
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
        F.length(F.regexp_replace(text, _NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    starts = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(
        F.array().cast("array<int>")
    )

    def window(start: Column) -> Column:
        three = [F.get(F.col("words"), start + k) for k in range(3)]
        return F.struct(F.xxhash64(*three).alias("hash"), start.alias("start"))

    windows = words.select(
        "doc_id",
        "host",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.transform(starts, window)).alias("windows"),
    )
    return windows.withColumn("n_repeat_words", _repeat_words(F.col("windows")).cast("long")).drop("windows")


def host_verdicts(figures: DataFrame, rules: Rules) -> DataFrame:
    """Failure rate of each host, shrunk with a beta prior fitted to all hosts.

    The prior has the mean of all documents; its strength comes from how far host
    rates differ from each other beyond what their sizes explain (moments).
    """
    hosts = stored(
        figures.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")),
        "quality-hosts",
    )
    mean = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean")).first()["mean"] or 0.0
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n").alias("n"),
        F.sum(F.pow("n", F.lit(2.0))).alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2)).alias("spread"),
    ).first()
    strength = 10_000.0
    if 0 < mean < 1:
        # Chance alone gives each host but one a spread of mean * (1 - mean).
        chance = sums["hosts"] - 1
        excess = sums["spread"] / (mean * (1 - mean)) - chance
        room = sums["n"] - sums["squares"] / sums["n"] - chance
        if excess > 0 and room > 0:
            strength = min(max(room / excess - 1, 2.0), strength)
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", rate.alias("host_failure_rate"), (rate <= rules.max_host_failure_rate).alias("host_kept"))


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    rules: Rules = Rules(),
) -> DataFrame:
    """Counts, rule results and verdict for each row of ``docs``.

    ``base_failed`` holds the length and repetition rules; ``failed`` adds those on
    symbols and repeated lines, and is what counts against a host. ``kept`` is false
    for documents with ``base_failed`` and for all documents of a rejected host. A
    document without a host is judged alone. Null and empty texts have no words and
    fail. Repeated rows are judged like any others; other columns are ignored.
    """
    figures = text_figures(docs, id_col, text_col, host_col)
    base = (F.col("n_words") < rules.min_words) | (
        F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words")
    )
    more = (F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words")) | (
        F.col("n_dup_lines") > rules.max_dup_line_share * F.col("n_lines")
    )
    judged = stored(figures.withColumn("base_failed", base).withColumn("failed", base | more), "quality-figures")
    return judged.join(host_verdicts(judged, rules), "host", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"),
        "failed",
        "host",
        "host_failure_rate",
    )
