"""Quality rules for documents, and for the hosts that they come from.

A document fails the rules if it is very short or repeats itself. Hosts are
judged by the share of their documents that fail, drawn towards the share of
the whole corpus by a beta prior fitted to all hosts, so that a host with a few
documents isn't rejected by chance. All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.frames import documents, free_name, stored, without

MIN_WORDS = 10
WINDOW = 5                # words of a repeated sequence
MAX_REPEATED = 20         # per cent of words in repeated sequences
MAX_HOST_FAILURES = 0.5   # share of a host's documents, after shrinking

BREAKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is named."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than white space."""
    return F.array_remove(F.split(F.translate(text, BREAKS, " " * len(BREAKS)), " "), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a sequence of ``WINDOW`` that the text holds twice."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, k: F.coalesce(x.h == F.get(s, k + 1).h, F.lit(False))
                         | F.coalesce(x.h == F.get(s, k - 1).h, F.lit(False))), lambda x: x.i)),
            lambda starts: F.aggregate(
                F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n)))

    hashes = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def document_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed; columns of these names are replaced.

    A null text counts as an empty one, which fails.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    length = lambda drop: F.length(F.translate(body, drop, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, BREAKS, "") != "")
    counted = let(words_of(body), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = free_name(docs, "found")
    out = docs.withColumn(found, F.struct(
        counted.alias("words"), length(BREAKS).alias("chars"), (F.length(body) - length(SYMBOLS)).alias("symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("lines")))
    n, repeated = F.col(f"{found}.words.n"), F.col(f"{found}.words.repeated")
    values = (n, F.col(f"{found}.chars"), F.col(f"{found}.symbols"), F.col(f"{found}.lines"), repeated)
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n)
    return out.select(*[F.col(f"`{c}`") for c in without(docs, *names).columns],
                      *[v.cast("long").alias(c) for v, c in zip(values, names)], failed.alias("base_failed"))


def host_verdicts(judged: DataFrame, host: str) -> DataFrame:
    """(host, n_docs, failure_rate, host_failed) from rows with ``base_failed``.

    The prior has the mean of all documents and, by the method of moments, the
    weight that explains how far the hosts' shares lie apart.
    """
    hosts = stored(judged.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                   .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")), "hosts")
    share = F.col("n_failed") / F.col("n_docs")
    whole = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.sum("n_docs").alias("docs"),
                      F.sum(F.col("n_docs") * share * share).alias("squares"), F.count("*").alias("hosts")).first()
    mean = whole["mean"] or 0.0
    spread = (whole["squares"] or 0.0) / max(whole["docs"] or 0, 1) - mean * mean
    chance = mean * (1 - mean)
    noise = chance * whole["hosts"] / max(whole["docs"] or 0, 1)  # what equal hosts would show
    weight = min(max(chance / max(spread - noise, 1e-9) - 1, 1.0), 1e6)
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", rate.alias("failure_rate"), (rate > MAX_HOST_FAILURES).alias("host_failed"))


def with_verdicts(judged: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    """``judged`` with ``kept``: neither the document nor its host failed. A
    document without a host is judged by itself."""
    name = free_name(judged, "failed_host")
    failed = verdicts.filter("host_failed").select(F.col("host").alias(name))
    return (judged.drop("kept").join(failed, F.col(host) == F.col(name), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col(name).isNull()).drop(name))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host does."""
    rules = document_rules(docs.select(F.col(text).alias("text"), F.col(host).alias("host")))
    failed = host_verdicts(rules, "host").filter("host_failed").select("host")
    good = docs.join(failed, docs[host] == failed.host, "left_anti")
    failing = free_name(docs, "failing")
    body = F.coalesce(F.col(text), F.lit(""))
    return good.withColumn(failing, let(words_of(body), lambda w: (F.size(w) < MIN_WORDS)
                                        | (100 * repeated_words(w) > MAX_REPEATED * F.size(w)))).filter(~F.col(failing)).drop(failing)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's counts, and whether it and its source pass."""
    judged = stored(document_rules(documents(spark, sf_dir).select("doc_id", "source", "text")).drop("text"), "rules")
    out = with_verdicts(judged, host_verdicts(judged, "source"), "source")
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
