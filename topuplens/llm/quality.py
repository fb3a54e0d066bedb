"""Quality rules judged per document and per host.

Text rules alone let a junk host's passable pages through. So rule failures are summed
per host, each host's failure rate is shrunk towards the corpus rate with a beta prior
fitted to all hosts, and the host's verdict is joined back to its documents. Every step
is a built-in Spark expression.

Defined cases: a null text has no words and fails. Documents without a host form one host.
Repeated rows are judged, and counted for their host, one by one. Columns named like the
results are replaced in ``judge`` and untouched in ``keep_good``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import free_name, stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# White space is space, tab, line feed, vertical tab, form feed and carriage return.
_BLANKS = r"' \t\n\u000B\u000C\r'"
_STEPS = (
    # Words, and what needs only the text.
    f"""named_struct(
        'words', if(btrim({{text}}, {_BLANKS}) = '', cast(array() as array<string>),
                    split(btrim({{text}}, {_BLANKS}), '[\\\\x20\\\\x09-\\\\x0D]+')),
        'lines', if(instr({{text}}, '\\n') = 0, cast(array() as array<string>),
                    filter(split({{text}}, '\\n'), x -> btrim(x, {_BLANKS}) != '')),
        'word_chars', char_length(translate({{text}}, {_BLANKS}, '')),
        'n_symbols', char_length({{text}}) - char_length(translate({{text}}, '#*$%&|<>', '')))""",
    # A hash for each window of three words, with its place.
    """named_struct(
        'n_words', size({m}.words), 'word_chars', {m}.word_chars, 'n_symbols', {m}.n_symbols,
        'n_dup_lines', size({m}.lines) - size(array_distinct({m}.lines)),
        'windows', if(size({m}.words) < 3, cast(array() as array<struct<h: bigint, i: int>>),
                      transform(sequence(0, size({m}.words) - 3), i -> named_struct(
                          'h', xxhash64({m}.words[i], {m}.words[i + 1], {m}.words[i + 2]), 'i', i))))""",
    # Equal windows side by side; most texts repeat none and skip the sort.
    """named_struct(
        'n_words', {m}.n_words, 'word_chars', {m}.word_chars, 'n_symbols', {m}.n_symbols,
        'n_dup_lines', {m}.n_dup_lines,
        'windows', if(size(array_distinct({m}.windows.h)) = size({m}.windows),
                      cast(array() as array<struct<h: bigint, i: int>>), sort_array({m}.windows)))""",
    # Where a window starts that its neighbour in that order equals.
    """named_struct(
        'n_words', {m}.n_words, 'word_chars', {m}.word_chars, 'n_symbols', {m}.n_symbols,
        'n_dup_lines', {m}.n_dup_lines,
        'starts', transform(filter({m}.windows, (x, k) ->
            x.h = get({m}.windows, k - 1).h or x.h = get({m}.windows, k + 1).h), x -> x.i))""",
    """named_struct(
        'n_words', cast({m}.n_words as bigint), 'word_chars', cast({m}.word_chars as bigint),
        'n_symbols', cast({m}.n_symbols as bigint), 'n_dup_lines', cast({m}.n_dup_lines as bigint),
        'n_repeat_words', cast(size(array_union(array_union(
            {m}.starts, transform({m}.starts, i -> i + 1)), transform({m}.starts, i -> i + 2))) as bigint))""",
)


@dataclass(frozen=True)
class QualityRules:
    """``min_words`` and ``max_repeat_percent`` judge a document. A host is refused when its
    shrunken failure rate passes ``max_host_failure``; its passing documents go with it, so
    the bar is high."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure: float = 0.9

    def failed(self, m: Column) -> Column:
        return (m["n_words"] < self.min_words) | (
            100 * m["n_repeat_words"] > self.max_repeat_percent * m["n_words"]
        )


def with_measures(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``name`` holding ``MEASURES`` of each whole text.

    ``n_repeat_words`` counts words inside three-word windows that occur twice or more.
    """
    for step in _STEPS:
        docs = docs.withColumn(name, F.expr(step.format(m=f"`{name}`", text=f"coalesce(`{text}`, '')")))
    return docs


def host_failures(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk towards the corpus.

    The prior is a beta distribution whose mean is the corpus failure rate. Its strength
    comes from how much more the hosts' rates vary than chance alone would make them.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col(failed).cast("bigint")).alias("bad")
    )
    total = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"),
        F.sum(F.col("bad").cast("double") * F.col("bad") / F.col("n")).alias("bad2"),
    ).first()
    mean, strength = beta_prior(total["hosts"], total["n"] or 0, total["bad"] or 0, total["n2"] or 0, total["bad2"] or 0)
    rate = (F.col("bad") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.withColumn("failure_rate", rate)


def beta_prior(hosts: int, n: int, bad: int, n2: float, bad2: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior, by the method of moments."""
    mean = bad / n if n else 0.0
    chance = mean * (1 - mean)
    room = n - n2 / n - (hosts - 1) if n else 0
    if hosts < 2 or chance == 0 or room <= 0:
        return mean, 1.0
    alike = ((bad2 - mean * bad) / chance - (hosts - 1)) / room
    alike = min(max(alike, 1e-6), 0.5)
    return mean, 1 / alike - 1


def _refused(hosts: DataFrame, rules: QualityRules) -> DataFrame:
    return hosts.where(F.col("failure_rate") > rules.max_host_failure)


def judge(docs: DataFrame, rules: QualityRules = QualityRules(), key: str = "doc_id", host: str = "source",
          text: str = "text") -> DataFrame:
    """One row per document: its measures, ``base_failed``, its host's ``host_failure_rate`` and ``kept``."""
    named = docs.select(F.col(key).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    scored = with_measures(named, "m").select("doc_id", "host", "m.*", rules.failed(F.col("m")).alias("base_failed"))
    scored = stored(scored, "quality")
    hosts = host_failures(scored, "host", "base_failed").select(F.col("host").alias("h"), "failure_rate")
    return scored.join(hosts, scored["host"].eqNullSafe(hosts["h"]), "left").select(
        "doc_id",
        *MEASURES,
        "base_failed",
        F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("base_failed") & (F.col("failure_rate") <= rules.max_host_failure)).alias("kept"),
    )


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass both their own rules and their host's verdict, columns unchanged."""
    m, bad = free_name(docs, "_measures"), free_name(docs, "_failed")
    scored = with_measures(docs, m, text)
    scored = stored(scored.withColumn(bad, rules.failed(F.col(m))).drop(m), "quality")
    refused = _refused(host_failures(scored, host, bad), rules).select(F.col("host").alias(free_name(scored, "_host")))
    passed = scored.where(~F.col(bad))
    return passed.join(refused, passed[host].eqNullSafe(refused[refused.columns[0]]), "left_anti").select(*docs.columns)
