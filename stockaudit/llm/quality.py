"""Quality rules for documents, and verdicts on the hosts that they come from. Built-in functions only.

A host whose documents nearly all fail is likely to be junk even where a document slips past the rules.
But three failures out of three prove little. So each host's rate is shrunk towards that of a typical
host, under a beta prior that is fitted to all hosts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from stockaudit.llm.expressions import let, null_to_empty, unpack_row
from stockaudit.operators.skew import lookup
from stockaudit.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
NGRAM_SIZE = 3
# The prior counts for at least and at most so many documents of each host.
PRIOR_STRENGTH_RANGE = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """When a document fails, and when its host is blocked.

    A host is blocked if its shrunk failure rate exceeds both ``max_host_rate`` and the rate of a typical
    host by ``host_margin`` standard deviations of the posterior.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.75
    host_margin: float = 2.0

    def base_tests(self) -> dict[str, Column]:
        """The rules that tell whether there is enough text to judge, by name."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
        }

    def tests(self) -> dict[str, Column]:
        """All rules on the columns of :func:`text_metrics`, by name."""
        return self.base_tests() | {
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * col("n_words"),
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }


def text_metrics(text: Column) -> Column:
    """A struct of counts for a text that is not null. Words are separated by ASCII white space.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_dup_lines``, the lines with a word
    that equal an earlier one, out of ``n_lines``; ``n_repeat_words``, the words inside a window of three
    that occurs more than once.
    """

    def counts(pieces: Column, words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(text) - size(pieces) + 1,
            "n_symbols": octet_length(
                array_join(regexp_extract_all(text, lit(SYMBOL_PATTERN), 0), "")
            ),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in values.items()]
        )

    worded_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        split(text, WHITESPACE_PATTERN),
        lambda pieces: let(
            array_remove(pieces, ""),
            lambda words: let(worded_lines, lambda lines: counts(pieces, words, lines)),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by a hash, which is cheap; only those that share one are then compared word by word."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(NGRAM_SIZE)]

    def spelled_out(tagged: Column) -> Column:
        start = tagged.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - NGRAM_SIZE)
    hashed = transform(
        starts,
        lambda start: shiftleft(F.hash(*window(start)).cast("long"), 32).bitwiseOR(
            start
        ),
    )
    suspects = _filter_duplicate_entries(hashed, lambda tagged: shiftright(tagged, 32))
    repeated = _filter_duplicate_entries(
        transform(suspects, spelled_out), lambda entry: entry["window"]
    )
    covered = transform(
        repeated,
        lambda entry: sequence(entry["start"], entry["start"] + NGRAM_SIZE - 1),
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries that share their ``key`` with another. Entries must sort by that key first."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, at: key(own).isin(
                *[key(get(ordered, at + step)) for step in (-1, 1)]
            ),
        )

    return let(sort_array(entries), with_equal_neighbour)


def evaluate_quality(
    docs: DataFrame,
    host: Column | str,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """The ``carry`` columns of each row, the :func:`text_metrics` of its ``text``, and the verdicts.

    ``failed_rules`` names the rules that the document fails, and ``base_failed`` tells whether it is too
    short or repetitive. It is ``kept`` if it fails none and is not ``host_blocked``; ``host_rate`` is its
    host's shrunk failure rate. A null text has no words and fails. A row with a null host is judged on
    its own, and has a null rate. Repeated rows each count and are each returned.
    """
    measured = docs.select(
        struct(*carry).alias("row"),
        (col(host) if isinstance(host, str) else host).cast("string").alias("host"),
        text_metrics(null_to_empty("text")).alias("metrics"),
    )
    metrics = measured.schema["metrics"].dataType.names
    failed = array_compact(
        array(*[when(test, name) for name, test in rules.tests().items()])
    )
    judged = (
        materialize(measured)
        .select("row", "host", "metrics.*")
        .withColumn("failed_rules", failed)
    )

    hosts = evaluate_hosts(
        judged.select("host", (size("failed_rules") > 0).alias("failed")), rules
    )
    is_blocked = coalesce("host_blocked", lit(False))
    verdicts = struct(
        *metrics,
        greatest(*rules.base_tests().values()).alias("base_failed"),
        ((size("failed_rules") == 0) & ~is_blocked).alias("kept"),
        "failed_rules",
        "host_rate",
        is_blocked.alias("host_blocked"),
    )
    return unpack_row(
        lookup(judged, hosts.drop("n_documents", "n_failed"), ["host"]), verdicts
    )


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """From rows of ``host`` and ``failed``: each known host's counts, ``host_rate`` and ``host_blocked``."""
    counts = [count("*").alias("n_documents"), count_if("failed").alias("n_failed")]
    hosts = materialize(
        outcomes.filter(col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    mean, strength = fit_beta_prior(hosts)
    evidence = col("n_documents") + strength
    rate = (col("n_failed") + mean * strength) / evidence
    least_rate = rate - rules.host_margin * sqrt(rate * (1 - rate) / (evidence + 1))
    return hosts.withColumns(
        {"host_rate": rate, "host_blocked": least_rate > max(rules.max_host_rate, mean)}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and strength (alpha + beta) of the hosts' true failure rates, by the method of moments.

    Every host weighs the same, so that a huge one does not become the prior. The spread that small hosts
    show by chance alone is taken out first. If none is left, the prior is as strong as it may be.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, chance = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_documents"))
    ).first()
    weakest, strongest = PRIOR_STRENGTH_RANGE
    if not variance or chance == 1:
        return mean or 0.0, strongest
    correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    return mean, (
        min(max(1 / correlation - 1, weakest), strongest)
        if correlation > 0
        else strongest
    )
