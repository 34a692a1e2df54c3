"""Quality rules for documents, judged together with the host they come from.

Every document is measured over its whole text.  Then the rule failures are
added up by host.  A host with few documents says little by itself, so its
failure rate is shrunk towards the rate of all hosts: the rates are taken to
follow a beta distribution, fitted to the hosts by moments, and the host's
rate is its posterior mean.  Its verdict is joined back to its documents:

* few words, or too many words in repeated three-word windows: the document goes;
* very many symbols for its words: it goes;
* many symbols: tables and listings have them as junk does, so it goes only if
  its host fails more often than the prior expects;
* many repeated lines: this counts against the host only, as short lists and
  verses repeat lines too;
* a host that fails almost always (``max_host_rate``) goes with all it has.

Defined results: a null text has no words; documents without a host are
judged as one host of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from marketlake.llm.common import WHITE_SPACE, free_name, mark_members, materialise

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """Bounds of the rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    doubtful_symbols_per_word: float = 0.1
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.3
    max_host_rate: float = 0.9


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*[words[i:] for i in range(size)]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The measures of one whole text, in the order of ``MEASURES``."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        len(lines),
        repeated_window_words(words),
    )


@pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES), dtype="int64")


def failures(m: Column, limits: Limits) -> dict[str, Column]:
    """Which rules a document with measures ``m`` fails."""
    return {
        "base": (m["n_words"] < limits.min_words)
        | (100 * m["n_repeat_words"] > limits.max_repeat_percent * m["n_words"]),
        "symbols": m["n_symbols"] > limits.max_symbols_per_word * m["n_words"],
        "doubtful": m["n_symbols"] > limits.doubtful_symbols_per_word * m["n_words"],
        "lines": m["n_dup_lines"] > limits.max_dup_line_share * m["n_lines"],
    }


def host_rates(flags: DataFrame) -> DataFrame:
    """Per host of ``flags`` (host, failed): docs, failed docs and the failure
    rate shrunk by the beta prior fitted to all hosts, whose mean is prior_rate."""
    hosts = materialise(
        flags.groupBy("host").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("docs")
    mean, spread, noise = hosts.agg(
        F.sum("failures") / F.sum("docs"), F.var_pop(rate), F.avg(1 / F.col("docs"))
    ).first() or (None, None, None)
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    binomial = mean * (1 - mean)
    # What varies between hosts beyond the chance of drawing their documents.
    between = max((spread or 0.0) - binomial * (noise or 0.0), binomial * 1e-4)
    strength = max(binomial / between - 1, 1.0)
    rate = (F.col("failures") + mean * strength) / (F.col("docs") + strength)
    return hosts.withColumn("rate", rate).withColumn("prior_rate", F.lit(mean))


def host_verdicts(measured: DataFrame, limits: Limits) -> tuple[DataFrame, DataFrame]:
    """The hosts that are rejected, and those whose doubtful documents go.
    ``measured`` has host and the measures m of every document."""
    failed = failures(F.col("m"), limits)
    rates = host_rates(measured.select("host", (failed["base"] | failed["doubtful"] | failed["lines"]).alias("failed")))
    return (
        rates.where(F.col("rate") > limits.max_host_rate).select("host"),
        rates.where(F.col("rate") > F.col("prior_rate")).select("host"),
    )


def _host(docs: DataFrame, host_column: str) -> Column:
    return F.coalesce(docs[host_column].cast("string"), F.lit(""))


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", limits: Limits = Limits()
) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measures, base_failed, kept, and
    whether the host is rejected or distrusted."""
    measured = materialise(
        docs.select(F.col(id_column).alias("doc_id"), _host(docs, host_column).alias("host"), measures(text_column).alias("m"))
    )
    rejected, distrusted = host_verdicts(measured, limits)
    judged = mark_members(measured, measured["host"], rejected, "host_rejected")
    judged = mark_members(judged, judged["host"], distrusted, "host_distrusted")
    failed = failures(F.col("m"), limits)
    goes = failed["base"] | failed["symbols"] | (failed["doubtful"] & F.col("host_distrusted")) | F.col("host_rejected")
    return judged.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed["base"].alias("base_failed"), (~goes).alias("kept"), "host_rejected", "host_distrusted",
    )


def keep_good_documents(
    docs: DataFrame, text_column: str = "text", host_column: str = "source", limits: Limits = Limits()
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Texts are measured where they are read, once for the hosts and once for the
    verdict, and are never shuffled unless the hosts with a verdict are many."""
    rejected, distrusted = host_verdicts(docs.select(_host(docs, host_column).alias("host"), measures(text_column).alias("m")), limits)
    flag = free_name(docs, "host_rejected")
    judged = mark_members(docs, _host(docs, host_column), rejected, flag).where(~F.col(flag))
    name = free_name(judged, "text_measures")
    failed = failures(F.col(name), limits)
    passed = judged.withColumn(name, measures(text_column)).where(~failed["base"] & ~failed["symbols"])
    doubt = free_name(passed, "distrusted")
    # Only a doubtful document asks for its host.
    passed = mark_members(passed, F.when(failed["doubtful"], _host(passed, host_column)), distrusted, doubt)
    return passed.where(~F.col(doubt)).select(*docs.columns)
