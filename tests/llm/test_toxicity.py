"""Tests for toxic span tagging and toxicity scoring. All texts and insults are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketgauge.llm.queries import toxicity_scores
from marketgauge.llm.span_tagger import SpanTagger, SpanTokenizer, forward_backward
from marketgauge.llm.toxic_cues import (
    find_cue_spans,
    find_toxic_cues,
    build_weighted_examples,
)
from marketgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from marketgauge.runtime.workspace import save_step, create_small_dataframe
from tests.comparing import assert_same_rows
from tests.conftest import data_dir
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    make_dirty_rows,
    with_clashing_columns,
)

INSULTS = ("blorp", "snivvet", "gruntwäffle")
READER = SpanTokenizer()


def make_text_with_insults(insults: list[str], seed: object) -> str:
    rng = random.Random(str(seed))
    words = generate_text(rng.randint(20, 150), seed).split()
    for insult in insults:
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


def make_corpus(doc_ids: range) -> dict[int, str]:
    """Generate a corpus in which every fourth document is toxic."""
    return {
        doc_id: make_text_with_insults(
            random.Random(doc_id).choices(INSULTS, k=2 * (doc_id % 4 == 0)), doc_id
        )
        for doc_id in doc_ids
    }


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


def get_toxic_span_texts(text: str, row) -> list[str]:
    return [text[span.start : span.end] for span in row.spans]


@pytest.fixture(scope="module")
def model(spark):
    """Fit on a corpus with many near-duplicates of one toxic text, whose benign words must not be learned as insults."""
    texts = make_corpus(range(400))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts]
    source_text = make_text_with_insults(
        ["harmless", "bystander", "blorp", "blorp"], "copied"
    )
    near_duplicates = {-i: edited(source_text, 1, i) for i in range(1, 150)}
    labels += [
        *((doc_id, 1) for doc_id in near_duplicates),
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (10**9, 1),
    ]
    docs_df = documents(spark, make_dirty_rows(texts | near_duplicates))
    return fit_toxicity_model(
        docs_df, make_labels_df(spark, labels), max_training_rows=300
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7])
def test_forward_backward_matches_exhaustive_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    couplings = rng.normal(0, 3, length - 1)
    tag_sequences = np.array(list(product((0, 1), repeat=length)))
    pair_indicators = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ scores + pair_indicators @ couplings)
    posterior = forward_backward(scores, couplings)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.pairs == pytest.approx(weights @ pair_indicators / weights.sum())


def test_forward_backward_is_numerically_stable_on_long_chain_with_extreme_scores():
    scores = np.tile([500.0, 500.0, -500.0, -500.0], 100_000)
    assert np.allclose(
        forward_backward(scores, np.full(len(scores) - 1, 10.0)).marginals, scores > 0
    )


def test_tagger_learns_context_and_span_continuation():
    texts = [
        f"{generate_text(5, i)} {('you utter heap', 'the compost heap')[i % 2]} {generate_text(5, -i)}"
        for i in range(200)
    ]
    token_labels = np.array(
        [i % 2 == 0 and pos in (6, 7) for i in range(200) for pos in range(13)]
    )
    tagger = SpanTagger.fit(READER.read(pa.array(texts)), token_labels)
    marginals = tagger.marginals(
        READER.read(pa.array(["Well, YOU utter heap!", "turn the compost heap"]))
    )
    assert (marginals > 0.5).tolist() == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert tagger.coupling > 0


def test_classifies_held_out_texts_and_tags_their_insults(spark, model):
    texts = make_corpus(range(1_000, 1_200)) | {
        1: make_text_with_insults(["harmless", "bystander"], 1)
    }
    for row in score_toxicity(documents(spark, texts), model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        insults = [word for word in texts[row.doc_id].split() if word in INSULTS]
        assert " ".join(get_toxic_span_texts(texts[row.doc_id], row)).split() == insults


def test_scores_every_row_independently_on_its_full_text(spark, model):
    long_text = f"🙂 {generate_text(60_000, 0)} “BLORP”—so"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (-1, "blorp snivvet"),
        (-1, "blorp snivvet"),
        (-2, "blorp snivvet"),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score < 0.5 and not row.spans for row in scored_rows[:-4])
    assert get_toxic_span_texts(long_text, scored_rows[-4]) == ["BLORP"]
    assert [get_toxic_span_texts("blorp snivvet", row) for row in scored_rows[-3:]] == [
        ["blorp snivvet"]
    ] * 3
    assert scored_rows[-1].score == scored_rows[-2].score == scored_rows[-3].score > 0.5


def test_annotated_spans_override_cues(spark):
    texts = make_corpus(range(200))
    annotated_spans = [
        (doc_id, *match.span())
        for doc_id, text in texts.items()
        for match in re.finditer("blor", text)
    ]
    annotated_spans += [(1, 0, None), (1, 10**10, 10**11), (1, 5, 2)]
    spans_df = create_small_dataframe(
        spark, annotated_spans, "doc_id long, start long, end long"
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts]
    )
    model = fit_toxicity_model(
        documents(spark, texts), labels_df, with_clashing_columns(spans_df)
    )
    text = "an blorp er snivvet"
    assert get_toxic_span_texts(
        text, score_toxicity(documents(spark, {1: text}), model).first()
    ) == ["blorp"]


def test_toxic_texts_without_confident_cue_fall_back_to_best_candidate_unless_mislabeled(
    spark,
):
    def make_filler(doc_id: int) -> str:
        """Shuffle 100 words shared by each group of three texts, which raises the cue threshold for rare words."""
        return " ".join(
            f"{doc_id // 3}x{i}" for i in random.Random(doc_id).sample(range(100), 100)
        )

    insults = dict.fromkeys(range(0, 58, 2), "blorp") | dict.fromkeys(
        (58, 60, 62), "blorp turnip"
    )
    insults |= {64: "zut", 66: "zut", 68: "blorp zut", 70: "innocent"}
    texts = {
        doc_id: f"{make_filler(doc_id)} {insults.get(doc_id, '')}"
        for doc_id in range(120)
    }
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id in insults)) for doc_id in texts]
    )
    examples_df = build_weighted_examples(documents(spark, texts), labels_df, save_step)
    cues_df = find_toxic_cues(examples_df, save_step)

    def get_tagged_words(cues_df) -> set[tuple[int, str]]:
        return {
            (doc_id, texts[doc_id][start:end])
            for doc_id, start, end in find_cue_spans(
                examples_df, cues_df, save_step
            ).collect()
        }

    confident_matches = {
        (doc_id, "blorp") for doc_id, words in insults.items() if "blorp" in words
    }
    assert get_tagged_words(cues_df.filter("margin >= 0")) == confident_matches
    assert get_tagged_words(cues_df) == confident_matches | {
        (64, "zut"),
        (66, "zut"),
        (68, "zut"),
    }


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, {}), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, {}), model).collect() == []
    assert (
        score_toxicity(documents(spark, {1: "blorp", 2: None}), model)
        .filter("score < 0.5")
        .count()
        == 2
    )


def test_query_is_accurate_on_held_out_sample_documents(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = (
        toxicity_scores(spark, data_dir("sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = make_corpus(range(120)) | {120: None}
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    results = []
    for input_dir, flip_labels in (
        (tmp_path / "true", False),
        (tmp_path / "flipped", True),
    ):
        labels = [
            int((doc_id % 4 == 0) != (flip_labels and is_held_out[doc_id]))
            for doc_id in texts
        ]
        input_dir.mkdir()
        pq.write_table(
            pa.table({"doc_id": list(texts), "text": list(texts.values())}),
            input_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": list(texts), "toxic": labels}),
            input_dir / "labels.parquet",
        )
        results.append(toxicity_scores(spark, str(input_dir)).collect())
    assert_same_rows(*results)
    assert {row.doc_id: row.held_out for row in results[0]} == is_held_out


@pytest.mark.parametrize("n_copies", [9, 100, 5_000])
def test_training_does_not_diverge_on_perfectly_separable_labels(n_copies):
    tokens = READER.read(pa.array(["you blorp", "a blorp", "good day"] * n_copies))
    token_labels = tokens.ends - tokens.starts == len("blorp")
    tagger = SpanTagger.fit(tokens, token_labels)
    assert tagger.marginals(tokens) == pytest.approx(
        token_labels.astype(float), abs=0.05
    )
    assert (
        tagger.marginals(READER.read(pa.array(["words that were never seen"]))).max()
        < 0.05
    )


def test_log_partition_is_not_underestimated_for_extreme_scores():
    assert forward_backward(
        np.array([500.0, 90.0]), np.array([70.0])
    ).log_partition == pytest.approx(660)
