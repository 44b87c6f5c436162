"""Quality rules judged by document and by host.

``measure`` states what a text looks like: words, symbols, capitals, repeated
lines and repeated three-word windows. ``judge`` counts, for each host, how
many of its documents break a rule, shrinks that rate towards the rate of all
hosts with a beta prior fitted to them, and joins the host's verdict back to
its documents. Everything is built-in column functions; no text leaves the JVM.

Verdicts:

* a text with fewer than ``MIN_WORDS`` words, or with more than half of its
  words inside repeated three-word windows, fails outright;
* a text with many symbols or capitals, or mostly repeated lines, is suspect.
  It goes unless its host is trusted (shrunk failure rate below ``TRUSTED``);
* every text of a blocked host (shrunk rate of ``BLOCKED`` or more) goes.

A null or empty text has no words and fails. A null host has no verdict of its
own and is held to the average of all hosts. Repeated rows count once each.
``judge`` replaces columns of its input that are called like one of its own;
``keep_good`` returns its input's columns whatever they are called.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import free_name, staged

MIN_WORDS = 50
#: Shares of a text's word characters (symbols, capitals) or of its lines.
MAX_SYMBOLS, MAX_CAPITALS, MAX_REPEATED_LINES = 0.05, 0.4, 0.3
#: Shrunk failure rates of a host.
TRUSTED, BLOCKED = 0.02, 0.9

#: Character classes of regular expressions.
SPACE, WORD, SYMBOLS, CAPITALS = "[ \\t-\\r]", "[^ \\t-\\r]", "[#*$%&|<>]", "[A-Z]"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often
    ``use`` names it inside nested array functions."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows found twice or more."""

    def in_windows(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def covered(pairs: Column) -> Column:
            twice = F.filter(
                pairs,
                lambda p, j: (p["h"] == F.get(pairs, j + 1)["h"]) | ((j > 0) & (p["h"] == F.get(pairs, F.greatest(j - 1, F.lit(0)))["h"])),
            )
            places = F.flatten(F.transform(twice, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2)))
            return F.size(F.array_distinct(places))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(ordered, covered))

    hashes = F.transform(
        F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda third, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), third),
    )
    return bound(hashes, in_windows)


def measure(text: Column) -> Column:
    """What one whole text looks like, as a struct of counts.

    Stage the column before deriving from it: a plan that names its fields
    several times would count the words as often.
    """
    value = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(value, SPACE), lambda w: w != "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeated"))).alias("words"),
        bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
        (F.char_length(value) - _count(value, SPACE)).cast("long").alias("chars"),
        _count(value, SYMBOLS).cast("long").alias("symbols"),
        _count(value, CAPITALS).cast("long").alias("capitals"),
    )


def _with_rules(rows: DataFrame, measures: str) -> DataFrame:
    m = rows[measures]
    return rows.withColumns(
        {
            "n_words": m["words"]["n"],
            "word_chars": m["chars"],
            "n_symbols": m["symbols"],
            "n_dup_lines": m["lines"]["again"],
            "n_repeat_words": m["words"]["repeated"],
            "base_failed": (m["words"]["n"] < MIN_WORDS) | (100 * m["words"]["repeated"] > 50 * m["words"]["n"]),
            "suspect": (m["symbols"] > MAX_SYMBOLS * m["chars"])
            | (m["capitals"] > MAX_CAPITALS * m["chars"])
            | (m["lines"]["again"] > MAX_REPEATED_LINES * m["lines"]["n"]),
        }
    ).drop(measures)


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row for each host: documents, failures and the shrunk failure rate.

    The beta prior has the mean and the spread of the hosts' own rates (method
    of moments, each host weighing as its documents), so a host with few
    documents stays near the average and a large one keeps its own rate.
    """
    failed = (F.col("base_failed") | F.col("suspect")).cast("long")
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    overall = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        (F.sum(F.col("n_docs") * rate * rate) / F.sum("n_docs")).alias("square"),
        (F.count("*") / F.sum("n_docs")).alias("noise"),
    )
    mean, spread = F.col("mean"), F.col("square") - F.col("mean") * F.col("mean")
    between = F.greatest(spread - mean * (1 - mean) * F.col("noise"), F.lit(1e-6))
    weight = F.greatest(mean * (1 - mean) / between - 1, F.lit(1.0))
    prior = overall.select(mean.alias("prior_rate"), weight.alias("prior_weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed", "prior_rate",
        ((F.col("n_failed") + F.col("prior_rate") * F.col("prior_weight")) / (F.col("n_docs") + F.col("prior_weight"))).alias("rate"),
    )


def judge(measured: DataFrame, measures: str = "measures", host: str = "source") -> DataFrame:
    """``measured`` with the rules' columns, ``host_failure_rate`` and ``kept``.

    The measured rows are staged once, since the host counts and the verdicts
    both need them. The host table is staged too, which lets Spark broadcast
    it when its real size is small and shuffle it otherwise.
    """
    rows = _with_rules(staged(measured, "quality-rows"), measures)
    hosts = staged(host_rates(rows, host), "quality-hosts")
    average = hosts.agg(F.coalesce(F.max("prior_rate"), F.lit(0.0)).alias("rate")).first()["rate"]
    key, rate = free_name(rows, "judged_host"), free_name(rows, "judged_rate")
    verdicts = hosts.select(F.col("host").alias(key), F.col("rate").alias(rate))
    joined = rows.join(verdicts, rows[host] == verdicts[key], "left")
    shrunk = F.coalesce(F.col(rate), F.lit(average))
    kept = ~F.col("base_failed") & (~F.col("suspect") | (shrunk < TRUSTED)) & (shrunk < BLOCKED)
    return joined.withColumns({"host_failure_rate": shrunk, "kept": kept}).drop(key, rate)


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with the columns they came with."""
    packed = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("original"), measure(docs[text]).alias("measures"), docs[host].alias("host")
    )
    kept = judge(packed, host="host").where("kept")
    return kept.select(*(F.col("original")[c].alias(c) for c in docs.columns))
