"""Tests for the document quality metrics and the rule cascade."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marketgauge.llm import quality
from marketgauge.llm.quality import (
    MEASURES,
    RULES,
    RuleEstimate,
    QualityRule,
    order_rules_by_efficiency,
    drop_low_quality,
    estimate_rules,
    first_failed_rule,
    quality_report,
)
from tests.comparing import assert_same_rows
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.builders import EDGE_CASE_TEXTS, documents, generate_text

PHRASE = "one two three four five"
# (text, first failed rule) pairs. Passing texts are boundary cases, exactly at a threshold.
VERDICT_CASES = [
    (generate_text(9, 0), "too_few_words"),
    (generate_text(10, 0), None),
    (f"{PHRASE} {generate_text(40, 1)} {PHRASE}", None),
    (f"{PHRASE} {generate_text(39, 1)} {PHRASE}", "repeated_phrases"),
    (" ".join(f"word{i}abcd#" for i in range(10)), None),
    (" ".join(f"word{i}abc#" for i in range(10)), "symbol_heavy"),
    (
        "\n".join([*(generate_text(3, i) for i in range(13)), " ", " ", *["menu"] * 7]),
        None,
    ),
    (
        "\n".join([*(generate_text(3, i) for i in range(12)), *["menu"] * 7]),
        "repeated_lines",
    ),
    ("\n".join([generate_text(10, 0), *["menu"] * 5]), None),
    (" ".join("abcdefghijkl"), "odd_word_length"),
    ("\n".join(generate_text(3, i) + "… " * (i < 6) for i in range(20)), None),
    (
        "\r\n".join(generate_text(3, i) + "..." * (i < 6) for i in range(19)),
        "teaser_lines",
    ),
    (" ".join(f"é{i}00" for i in range(10)), None),
    (" ".join(f"é{i}000" for i in range(10)), "few_letters"),
]


def test_metrics_match_brute_force_for_every_row(spark):
    rng = random.Random(7)
    noisy_texts = [
        "".join(rng.choices(["a ", "b\t", "ab\n", "#\r\n", "é "], k=length))
        for length in range(0, 200, 5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        "x " * 5,
        "x " * 6,
        "ab c d e f a bc d e f",
        f"{PHRASE} {generate_text(40_000, 0)} {PHRASE}",
    ]
    rows = [*enumerate(texts), (None, PHRASE), (0, PHRASE), (0, PHRASE)]
    report_df = quality_report(documents(spark, rows))
    assert_same_rows(
        report_df.drop("kept"),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows],
    )
    assert report_df.where("kept AND base_failed").isEmpty()


def test_filter_and_report_agree_and_use_no_python_udfs_or_shuffles(spark, capsys):
    docs_df = documents(spark, dict(enumerate(text for text, _ in VERDICT_CASES)))
    assert_same_rows(docs_df.select("text", first_failed_rule(RULES)), VERDICT_CASES)

    filtered_df = drop_low_quality(docs_df)
    report_df = quality_report(docs_df, RULES[::-1], sample_rows=0)
    passing_ids = [
        doc_id
        for doc_id, (_, failed_rule) in enumerate(VERDICT_CASES)
        if not failed_rule
    ]
    assert_same_rows(filtered_df, docs_df.where(F.col("doc_id").isin(passing_ids)))
    assert_same_rows(report_df.where("kept").select("doc_id"), zip(passing_ids))
    for result_df in (filtered_df, report_df):
        result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_rules_are_estimated_on_sample_and_ordered_by_rejections_per_cost(spark):
    docs_df = documents(spark, {i: generate_text(i, i) for i in range(40)})
    estimates = estimate_rules(
        docs_df, [QualityRule("none", lambda doc: doc["n_words"] < 0), RULES[0]]
    )
    assert [estimate.selectivity for estimate in estimates] == [0, 0.25] and all(
        estimate.cost > 0 for estimate in estimates
    )

    selectivity_cost_pairs = [(0.5, 10.0), (0.1, 1.0), (0.0, 2.0), (0.0, 1.0)]
    ordered_rules = order_rules_by_efficiency(
        [RuleEstimate(rule, *pair) for rule, pair in zip(RULES, selectivity_cost_pairs)]
    )
    assert ordered_rules == [RULES[1], RULES[0], RULES[3], RULES[2]]


def test_rules_short_circuit_on_first_failure(spark):
    raising_rule = QualityRule("trap", lambda doc: F.raise_error(doc.text).isNull())
    assert (
        documents(spark, {1: "short"})
        .select(first_failed_rule([RULES[0], raising_rule]))
        .first()[0]
        == "too_few_words"
    )


def test_report_skips_remaining_metrics_after_rejection(spark, monkeypatch):
    def count_words_or_raise(text, words):
        return F.when(F.size(words) < 10, F.raise_error(text)).otherwise(F.size(words))

    def fake_estimate_rules(docs_df, rules, *_):
        return [RuleEstimate(rule, 0.1, cost) for rule, cost in zip(rules, (16, 1))]

    monkeypatch.setitem(MEASURES, "trap", count_words_or_raise)
    monkeypatch.setattr(quality, "estimate_rules", fake_estimate_rules)
    docs_df = documents(
        spark, {1: "short", 2: generate_text(11, 0), 3: generate_text(12, 0)}
    ).repartition(2)
    report_df = quality_report(
        docs_df, [QualityRule("odd", lambda doc: doc["trap"] % 2 == 1), RULES[0]]
    )
    assert_same_rows(
        report_df.select("doc_id", "kept"), [(1, False), (2, False), (3, True)]
    )


def test_expensive_rule_is_consistently_ordered_after_cheap_rule(spark):
    def build_expensive_predicate(doc):
        return (
            F.array_max(
                F.transform(
                    F.sequence(F.lit(0), doc["n_words"] + 30_000),
                    lambda n: F.md5(F.hex(n)),
                )
            )
            != ""
        )

    rules = [
        QualityRule(
            "dear",
            lambda doc: F.when(build_expensive_predicate(doc), doc["n_words"] < 12),
        ),
        RULES[0],
    ]
    docs_df = documents(spark, {i: generate_text(i, i) for i in range(40)})
    orderings = {
        tuple(
            rule.name
            for rule in order_rules_by_efficiency(estimate_rules(docs_df, rules))
        )
        for _ in range(3)
    }
    assert orderings == {("too_few_words", "dear")}
