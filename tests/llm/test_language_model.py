"""Tests for language model token counts, probability normalization and context learning."""

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from sitesync.llm import vocabulary, word_choice
from sitesync.llm.language_model import score_texts, train_language_model
from sitesync.llm.maxent import MaxEnt, ModelShape
from sitesync.llm.queries import language_model_report
from sitesync.llm.vocabulary import Tokens, Vocabulary
from sitesync.llm.word_choice import WordChoiceModel
from tests.llm.corpus import create_test_df, edge_case_rows, generate_text, split_words

SMALL_MODEL_SHAPE = ModelShape(branching=4, depth=3, table_bits=12)


def generate_patterned_text(seed):
    """Generate four-word groups whose first word determines the second and fourth words."""
    rng = random.Random(seed)
    topics = rng.choices("abcd", k=60)
    return " ".join(
        f"open-{t} next-{t} free-{rng.choice('wxyz')} close-{t}" for t in topics
    )


TRAINING_ROWS = [
    *((i, generate_patterned_text(i)) for i in range(200)),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_test_df(spark, TRAINING_ROWS),
        SMALL_MODEL_SHAPE,
        updates=4,
        max_common=100,
    )


def test_base_scores_match_smoothed_unigram_counts(spark, model):
    counts = Counter(
        token
        for _, text in TRAINING_ROWS
        for token in [*split_words(text, lower=True), ""]
    )
    total = counts.total() + len(counts) + 1
    rows = [
        *edge_case_rows(),
        (1, "never seen NEVER"),
        (2, "x" * 500),
        (3, generate_text(3, 200).upper()),
    ]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text, lower=True), ""]]
        score = sum(log10((count + 1) / total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), round(score, 5))
        )
    scored = score_texts(create_test_df(spark, rows), model).collect()
    assert Counter((*row[:3], round(row.base_score, 5)) for row in scored) == Counter(
        expected
    )
    assert all(-np.inf < row.score < 0 for row in scored)
    assert model.vocabulary.n_tokens == counts.total()


def test_probabilities_sum_to_one_including_unknown_token(model):
    tokens, counts = zip(*model.counts.collect())
    symbols = np.append(
        model.vocabulary.look_up(pa.array(tokens))[0], SMALL_MODEL_SHAPE.symbols - 1
    )
    context = model.maxent.contexts(np.array([3, 9, 5, 1]), np.array([0, 4]))[:, -1:]
    symbol_probs = 10 ** model.maxent.log10_probabilities(
        context.repeat(len(symbols), 1), symbols
    )
    within_symbol_probs = (np.append(counts, 0) + 1) / model.vocabulary.masses[symbols]
    assert symbol_probs @ within_symbol_probs == pytest.approx(1, abs=1e-5)


def test_learns_bigram_and_skip_gram_patterns(spark, model):
    held_out = generate_patterned_text(-1)
    rows = [(0, held_out), (1, held_out.replace("next-a", "next-b"))]
    rows.append((2, held_out.replace("close-a", "close-b")))
    correct, wrong_next, wrong_skip = sorted(
        score_texts(create_test_df(spark, rows), model).collect()
    )
    assert correct.score > 0.6 * correct.base_score
    assert correct.score - 10 > max(wrong_next.score, wrong_skip.score)


@pytest.mark.parametrize("max_common", [36, 1000], ids=["joined", "broadcast"])
def test_distinguishes_words_sharing_a_symbol_as_context_and_target(spark, max_common):
    frequent_words = " ".join(f"w{i}" for i in range(35))
    pairs = ["question-one response-one", "question-two response-two"]
    rows = [(i, f"{frequent_words} {pairs[i % 2]}") for i in range(400)]
    trained_model = train_language_model(
        create_test_df(spark, rows), SMALL_MODEL_SHAPE, updates=4, max_common=max_common
    )
    symbols, counts, *_ = trained_model.vocabulary.look_up(
        pa.array(" ".join(pairs).split())
    )
    assert len(set(symbols)) == 1 and counts.any() == (max_common == 1000)

    texts = [*pairs, "question-one response-two", "question-two response-one"]
    eval_df = create_test_df(
        spark, [(i, f"{frequent_words} {text}") for i, text in enumerate(texts)]
    )
    scores = [
        row.score for row in sorted(score_texts(eval_df, trained_model).collect())
    ]
    assert min(scores[:2]) > max(scores[2:]) + 0.5


def test_within_symbol_probabilities_sum_to_one_in_any_context(model):
    lexicon_columns = np.array(
        model.lexicon.select("symbol", "count", "start").collect()
    ).T
    spans = model.vocabulary.spans(*lexicon_columns)
    symbols = lexicon_columns[0]
    tokens = Tokens.of(pa.array([generate_text(904, 20)]))
    assert model.choice.weights.any()
    for context in model.maxent.contexts(tokens.hashes(), tokens.offsets).T:
        log_probs = model.choice.log10_probabilities(
            context[:, None].repeat(len(symbols), 1), spans
        )
        assert np.bincount(symbols, 10**log_probs)[symbols] == pytest.approx(1)


def test_scores_are_independent_of_partitioning_and_broadcast_vocabulary(spark, model):
    docs = create_test_df(spark, TRAINING_ROWS).repartition(5)
    other_model = train_language_model(docs, SMALL_MODEL_SHAPE, updates=4)
    scores, other_scores = (
        sorted(r.score for r in score_texts(docs, m).collect())
        for m in (model, other_model)
    )
    assert scores == pytest.approx(other_scores, rel=1e-4)


def test_held_out_scores_beat_unigram_baseline(spark, medium_dir):
    held_out = language_model_report(spark, medium_dir).filter("held_out").collect()
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_empty_training_set_treats_every_token_as_unknown(spark):
    empty_model = train_language_model(
        create_test_df(spark, []), SMALL_MODEL_SHAPE, updates=1
    )
    assert score_texts(create_test_df(spark, []), empty_model).collect() == []
    assert score_texts(create_test_df(spark, [(1, "a b")]), empty_model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_training_never_collects_all_counts_at_once(spark, monkeypatch):
    docs = create_test_df(spark, TRAINING_ROWS[:20])
    collected_sizes = []
    original_collect = type(docs).collect

    def collect_and_record_size(df):
        result = original_collect(df)
        values = (value for row in result for value in row)
        collected_sizes.append(
            sum(len(value) for value in values if isinstance(value, bytes | bytearray))
        )
        return result

    monkeypatch.setattr(type(docs), "collect", collect_and_record_size)
    trained_model = train_language_model(docs, SMALL_MODEL_SHAPE, updates=1)
    assert trained_model.maxent.weights.any()
    assert max(collected_sizes) < trained_model.maxent.weights.nbytes / 8


def test_binary_splits_are_hashed_once_per_distinct_token(monkeypatch):
    hash_batch_sizes = []
    original_mix = word_choice.mix
    monkeypatch.setattr(
        word_choice,
        "mix",
        lambda parts: hash_batch_sizes.append(len(parts)) or original_mix(parts),
    )
    contexts = np.random.default_rng(0).integers(0, 1 << 32, (4, 1000))
    spans = np.array([[0], [1000], [333], [340]]).repeat(1000, axis=1)
    log_probs = WordChoiceModel.untrained(SMALL_MODEL_SHAPE).log10_probabilities(
        contexts, spans
    )
    assert log_probs == pytest.approx(log10(7 / 1000))
    assert 0 < sum(hash_batch_sizes) <= 20


def test_probabilities_sum_to_one_for_any_span_width_at_large_offsets():
    rng = np.random.default_rng(1)
    untrained_model = WordChoiceModel.untrained(SMALL_MODEL_SHAPE)
    choice_model = untrained_model.moved(rng.normal(size=untrained_model.weights.shape))
    bounds = (1 << 40) + np.cumsum(
        [0, 2, 1, 1 << 33, *rng.integers(1, 40, 200), 1 << 32, 2]
    )
    spans = np.array(
        np.broadcast_arrays(bounds[0], bounds[-1], bounds[:-1], bounds[1:])
    )
    contexts = rng.integers(0, 1 << 32, (4, 1)).repeat(spans.shape[1], axis=1)
    assert (
        10 ** choice_model.log10_probabilities(contexts, spans)
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("weight", [-40, 0, 40])
def test_uniform_weights_preserve_priors_with_odd_branching_factor(weight):
    shape = ModelShape(branching=3, depth=2, table_bits=4)
    masses = np.arange(1, 10)
    maxent = MaxEnt.untrained(shape, masses).moved(np.full(shape.table, weight))
    log_probs = maxent.log10_probabilities(np.zeros((4, 9), int), np.arange(9))
    assert 10**log_probs == pytest.approx(masses / masses.sum(), rel=1e-4)


def test_hash_collisions_do_not_merge_token_counts(monkeypatch):
    monkeypatch.setattr(
        vocabulary, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    counts = np.array([5, 7])
    empty = np.zeros(0, np.uint64)
    vocab = Vocabulary(12, pa.array(["a", "b"]), counts, np.array([0, 6]), empty, empty)
    assert vocab.look_up(pa.array(["b", "c", "a", "b"]))[1].tolist() == [7, 0, 5, 7]
