"""Quality rules as a short-circuit cascade, in built-in expressions only.

Each rule is timed repeatedly on a sample, and its rejections there are counted. Rules then run in the order of
rejections per cost, and what a rule measures is computed only for the documents that no earlier one rejects. The
sample decides only that order; the verdict is the same in any order, and every document is judged.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import bind, expand_struct, record
from marketgauge.llm.corpus import text_or_empty
from marketgauge.runtime.workspace import scratch_tables

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
LETTERS = r"[\p{L}\p{M}]++"
CUT_LINE = r"(?m)(?:\.\.\.|…)[ \t]*+$"
WINDOW_WORDS = 5
SAMPLE_ROWS, TIMING_RUNS = 1_000, 3
# Costs are rounded to powers of this, so that the noise of a clock does not reorder rules of about equal cost.
COST_STEP = 4
# The measures that a report gives for every document.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _split_words(text: Column) -> Column:
    for control in "\t\n\v\f\r":
        text = F.replace(text, F.lit(control), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _count_duplicates(values: Column) -> Column:
    return bind(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _filter_duplicate_keys(starts: Column, key: Callable[[Column], Column]) -> Column:
    """Those ``starts`` whose key is also that of another, found by sorting."""

    def beside_an_equal(ordered: Column) -> Column:
        def has_equal(entry: Column, at: Column) -> Column:
            return (entry["key"] == F.get(ordered, at - 1)["key"]) | (
                entry["key"] == F.get(ordered, at + 1)["key"]
            )

        return F.filter(ordered, has_equal)["start"]

    entries = F.transform(
        starts, lambda start: F.struct(key(start).alias("key"), start.alias("start"))
    )
    return bind(F.sort_array(entries), beside_an_equal)


def _count_repeated_ngram_words(words: Column) -> Column:
    """The words inside windows that occur twice. Hashes rule out most windows; the rest are compared as words."""

    def covered(starts: Column) -> Column:
        news = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(news, F.lit(0), lambda total, new: total + new)

    def count(hashes: Column) -> Column:
        suspects = _filter_duplicate_keys(starts, lambda start: hashes[start])
        repeats = _filter_duplicate_keys(
            suspects,
            lambda start: F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " "),
        )
        return F.when(
            _count_duplicates(hashes) > 0, bind(F.sort_array(repeats), covered)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(*[words[start + at] for at in range(WINDOW_WORDS)]),
    )
    return F.when(F.size(words) > WINDOW_WORDS, bind(hashes, count)).otherwise(0)


def _split_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


# What can be measured, from a text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit(SYMBOL)),
    "n_lines": lambda text, words: F.size(_split_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_split_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_ngram_words(words),
    "n_cut_lines": lambda text, words: F.regexp_count(text, F.lit(CUT_LINE)),
    "n_letters": lambda text, words: F.length(text)
    - F.length(F.regexp_replace(text, LETTERS, "")),
}


@dataclass(frozen=True)
class TextMetrics:
    """The ``MEASURES`` of one text by name. Unless it is ``known``, one is computed only where a rule asks."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else MEASURES[name](self.text, self.words).cast("long")
        )


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """What a rule did on the sample: the share of documents that it rejected, and the time that it added."""

    rule: QualityRule
    selectivity: float
    cost: float


BASE_RULES = (
    QualityRule("too_few_words", lambda doc: doc["n_words"] < 10),
    QualityRule(
        "repeated_phrases",
        lambda doc: 100 * doc["n_repeat_words"] > 20 * doc["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "symbol_heavy", lambda doc: 100 * doc["n_symbols"] > 10 * doc["word_chars"]
    ),
    # A sentence or two said again in a short text is no fault, whatever their share.
    QualityRule(
        "repeated_lines",
        lambda doc: (doc["n_dup_lines"] >= 5)
        & (100 * doc["n_dup_lines"] > 30 * doc["n_lines"]),
    ),
    QualityRule(
        "odd_word_length",
        lambda doc: ~doc["word_chars"].between(2 * doc["n_words"], 15 * doc["n_words"]),
    ),
    QualityRule(
        "teaser_lines",
        lambda doc: bind(
            doc["n_cut_lines"], lambda n: (n >= 5) & (100 * n > 30 * doc["n_lines"])
        ),
    ),
    QualityRule(
        "few_letters", lambda doc: 100 * doc["n_letters"] < 25 * doc["word_chars"]
    ),
)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    known: Sequence[str] = (),
) -> list[RuleEstimate]:
    """Run each rule alone on a random sample of about ``sample_rows`` documents, whose ``known`` measures are free.

    A rule's cost is its least time in ``TIMING_RUNS`` runs beyond that of splitting the texts into words, which all
    rules share, as a multiple of that shared time. Less than a ``COST_STEP``-th of it cannot be told from noise.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    idle = QualityRule("none", lambda doc: F.size(doc.words) < 0)
    with scratch_tables(docs.sparkSession) as save:
        sample = docs.select("text").sample(share, seed=0).repartition(2)
        sample = save(
            sample.select(
                expand_struct(
                    _with_metrics(known, lambda doc: {"text": doc.text, **doc.known})
                )
            )
        )

        def run(rule: QualityRule) -> tuple[float, float]:
            verdict = first_failed_rule([rule], {name: F.col(name) for name in known})
            rejected = sample.agg(F.avg(verdict.isNotNull().cast("int")))
            start = time.perf_counter()
            return rejected.first()[0] or 0.0, time.perf_counter() - start

        passes = [[run(rule) for rule in (idle, *rules)] for _ in range(TIMING_RUNS)]
    (_, shared), *best = map(min, zip(*passes))
    costs = [
        COST_STEP
        ** round(math.log(max(seconds / shared - 1, 1 / COST_STEP), COST_STEP))
        for _, seconds in best
    ]
    return [
        RuleEstimate(rule, rate, cost)
        for rule, (rate, _), cost in zip(rules, best, costs)
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """The most rejections per cost first; among equals, the cheapest."""
    return [
        each.rule
        for each in sorted(
            estimates, key=lambda each: (-each.selectivity / each.cost, each.cost)
        )
    ]


def first_failed_rule(
    cascade: Sequence[QualityRule], known: Mapping[str, Column] | None = None
) -> Column:
    """The name of the first rule that rejects ``text``, or null. Later rules are not evaluated."""
    text = text_or_empty()
    return bind(
        _split_words(text),
        lambda words: _first_failed_rule(
            cascade, TextMetrics(text, words, known or {})
        ),
    )


def _with_metrics(
    names: Sequence[str], use: Callable[[TextMetrics], Mapping[str, Column]]
) -> Column:
    """A struct of what ``use`` makes of ``text``, whose words and named measures are computed once beforehand."""

    def measure(words: Column) -> Column:
        def use_known(values: Column) -> Column:
            return record(
                **use(
                    TextMetrics(
                        text_or_empty(), words, {name: values[name] for name in names}
                    )
                )
            )

        return bind(
            record(
                **{name: TextMetrics(text_or_empty(), words)[name] for name in names}
            ),
            use_known,
        )

    return bind(_split_words(text_or_empty()), measure)


def _first_failed_rule(cascade: Sequence[QualityRule], measures: TextMetrics) -> Column:
    return F.coalesce(
        *[F.when(rule.rejects(measures), rule.name) for rule in cascade],
        F.lit(None).cast("string"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows that ``quality_report`` keeps, unchanged. Only the measures that the cascade reaches are computed.

    Null and blank texts go. Repeated rows, null ids and all other columns stay; an empty table stays empty.
    """
    return docs.filter(
        first_failed_rule(
            order_rules_by_efficiency(estimate_rules(docs, rules, sample_rows))
        ).isNull()
    )


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    reported: Sequence[str] = REPORTED,
) -> DataFrame:
    """For each row: ``doc_id``, the ``reported`` measures, ``base_failed`` by the ``BASE_RULES``, and ``kept``.

    ``kept`` is the verdict of the cascade of ``rules``. They get the reported measures for free; any other measure is
    computed only for the documents that reach a rule that asks for it.

    Words are split at ASCII white space, and lines at line feeds; only lines with a word count. A null or blank
    text has no words and is rejected. Long texts are measured whole. A value on a threshold passes. Rows are
    judged one by one, so repeated rows stay repeated and null ids stay null. Other columns are ignored, and an
    empty table gives no rows.
    """
    cascade = order_rules_by_efficiency(
        estimate_rules(docs, rules, sample_rows, reported)
    )

    def report(doc: TextMetrics) -> dict[str, Column]:
        base_failed = _first_failed_rule(BASE_RULES, doc).isNotNull()
        return {
            **doc.known,
            "base_failed": base_failed,
            "kept": _first_failed_rule(cascade, doc).isNull(),
        }

    return docs.select("doc_id", expand_struct(_with_metrics(reported, report)))
