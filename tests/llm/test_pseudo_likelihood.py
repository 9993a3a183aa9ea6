"""Test the masked language model's normalisation, gradients, scores and held-out predictions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortscope.llm.pseudo_likelihood import (
    score_pseudo_likelihood,
    train_masked_model,
)
from cohortscope.llm.window_net import WindowNet
from cohortscope.llm.words import NON_ALPHANUMERIC, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    plain_words,
    with_conflicting_columns,
)


def generate_word_pairs(rng: random.Random, n_pairs: int) -> list[str]:
    """Generate left/right word pairs in which each word is predictable only from the other."""
    return [
        f"{side}{k}"
        for k in rng.choices(range(12), k=n_pairs)
        for side in ("left", "right")
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return [
        " ".join([*generate_word_pairs(rng, 150), f"rare{i % 90}"]) for i in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_masked_model(
        documents(spark, corpus), max_vocabulary=30, epochs=3, mask_share=1
    )


@pytest.fixture
def net():
    net = WindowNet(np.array([50, 20, 20, 7, 2, 1]), reach=2, width=4)
    net.weights += (
        np.random.default_rng(0).normal(0, 0.5, net.weights.shape).astype(np.float32)
    )
    return net


def test_probabilities_sum_to_one_in_any_context(net):
    log_probs = net.log_probabilities(np.tile([3, 6, 0, 1], (6, 1)), np.arange(6))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_difference(net):
    tokens = np.array([0, 1, 2, 3, 4, 5, 0, 0])
    contexts = net.contexts(tokens, np.array([5, 0, 3]))
    row_indices, gradients = net.gradients(contexts, tokens)
    initial_log_prob = net.log_probabilities(contexts, tokens).sum()
    net.weights[row_indices] += 1e-4 * np.sign(gradients)
    delta = net.log_probabilities(contexts, tokens).sum() - initial_log_prob
    assert delta == pytest.approx(1e-4 * np.abs(gradients).sum(), rel=0.02)


def test_model_uses_bidirectional_context_on_held_out_text(spark, model):
    rng = random.Random(1)
    words = generate_word_pairs(rng, 100)
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    ordered, shuffled = collect_sorted_by_id(
        score_pseudo_likelihood(documents(spark, texts), model)
    )
    # A unidirectional model could not achieve a perplexity below sqrt(12).
    assert ordered.pseudo_perplexity < 2 and shuffled.pseudo_perplexity > 24


def test_scores_match_brute_force_on_edge_case_rows(spark, corpus, model):
    word_counts = Counter(word for text in corpus for word in plain_words(text))
    assert model.rare_total == 200 + 90 + 1

    def compute_log_likelihood(text: str | None) -> float:
        hashes = (
            Words(pa.array([text], pa.string()), NON_ALPHANUMERIC)
            .hashes()
            .view(np.int64)
        )
        padding = [model.net.padding] * 2
        tokens = [*padding, *(model.vocabulary.get_indexer(hashes) + 1), *padding]
        window_counts = Counter(
            (word, *tokens[i : i + 5]) for i, word in enumerate(plain_words(text))
        )
        total = 0.0
        for (word, a, b, token, c, d), n in window_counts.items():
            log_prob = float(
                model.net.log_probabilities(
                    np.array([[a, b, c, d]]), np.array([token])
                )[0]
            )
            total += n * (
                log_prob
                + (token == 0) * math.log((word_counts[word] + 1) / model.rare_total)
            )
        return total

    texts = [*EDGE_CASE_TEXTS, corpus[0], "rare1 rare1 unseen LEFT3 right3 rare80"]
    docs = with_conflicting_columns(
        documents(spark, texts), "key", "rare", "n", "word", "n_tokens"
    )
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    rows = collect_sorted_by_id(score_pseudo_likelihood(docs, model))
    assert len(rows) == 3 * len(texts)
    for row in rows[: 2 * len(texts)]:
        assert row.n_tokens == len(plain_words(texts[row.doc_id]))
        assert row.log_likelihood == pytest.approx(
            compute_log_likelihood(texts[row.doc_id]), rel=1e-3
        )
        assert (row.pseudo_perplexity is None) == (row.n_tokens == 0)


@pytest.mark.parametrize("texts", [[], [None, "", "..."]])
def test_handles_corpus_without_tokens(spark, texts):
    docs = documents(spark, texts)
    scores = score_pseudo_likelihood(docs, train_masked_model(docs, epochs=1)).collect()
    assert [tuple(row)[1:] for row in scores] == [(0, 0.0, None)] * len(texts)
