import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from fibershift.llm.katz import KatzModel
from fibershift.llm.tallies import plan_shuffle_route
from fibershift.llm.words import build_word_blocks
from fibershift.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, words
from tests.support import rows


def chain_text(seed):
    """Generate Markov chain text with skewed word frequencies and one preferred successor per word."""
    rng, word_ids = random.Random(seed), [1]
    for _ in range(rng.randint(5, 90)):
        word_ids.append(
            word_ids[-1] * 7 % 40 + 1
            if rng.random() < 0.4
            else int(rng.paretovariate(0.4))
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


TRAINING_TEXTS = [
    *map(chain_text, range(200)),
    *EDGE_CASE_TEXTS,
    *["always the same"] * 8,
]
HELD_OUT_TEXTS = [
    *map(chain_text, range(200, 240)),
    "always different",
    "never seen before",
]


class ReferenceKatzModel:
    """In-memory reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        self.types = defaultdict(Counter)
        for context, word_counts in self.followers.items():
            self.types[len(context)].update(word_counts.values())
        self.unseen = 1 + self.types[0][1] * (self.types[0][1] - 1) / (
            2 * (self.types[0][2] + 1)
        )
        self.discounted, self.weight = cache(self.discounted), cache(self.weight)

    def events(self, text):
        tokens = [None] * (self.order - 1) + words(text) + [" "]
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def discount(self, n, count):
        if count > 5 or not n[1] or n[1] == 6 * n[6]:
            return 1
        discount = (
            (count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]
        ) / (1 - 6 * n[6] / n[1])
        return discount if 0 < discount < 1 else 1

    def discounted(self, context):
        word_counts = self.followers.get(context, {})
        discounted_counts = {
            word: count * self.discount(self.types[len(context)], count)
            for word, count in word_counts.items()
        }
        total = sum(word_counts.values()) + (discounted_counts == word_counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def weight(self, context):
        seen_probs = self.discounted(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
        )

    def probability(self, context, word):
        seen_probs = self.discounted(context)
        if word in seen_probs:
            return seen_probs[word]
        if not context:
            return (1 - sum(seen_probs.values())) / self.unseen
        return self.weight(context) * self.probability(context[1:], word)

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


def blocks_of(spark, texts):
    docs_df = create_small_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )
    return build_word_blocks(docs_df.repartition(3), "doc_id")


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_normalized_reference_model(spark, order):
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    for context in [*list(reference.followers)[::97], ("the",), ("unknown",)]:
        in_vocab_mass = sum(
            reference.probability(context, word) for word in reference.followers[()]
        )
        assert in_vocab_mass + reference.unseen * reference.probability(
            context, "unknown"
        ) == pytest.approx(1, abs=1e-12)

    scores = rows(
        KatzModel.train(blocks_of(spark, TRAINING_TEXTS), order).score(
            blocks_of(spark, HELD_OUT_TEXTS + TRAINING_TEXTS)
        )
    )

    assert [row[-1] for row in scores] == pytest.approx(
        [reference.score(text) for text in HELD_OUT_TEXTS + TRAINING_TEXTS], rel=1e-10
    )
    if order > 1:
        assert (
            sum(
                score - unigram_score
                for *_, unigram_score, score in scores[: len(HELD_OUT_TEXTS)]
            )
            > 0
        )


def test_multi_stage_shuffle_does_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr("fibershift.llm.tallies.FAN_OUT", 3)
    monkeypatch.setattr("fibershift.llm.tallies.KEYS_PER_SHARD", 500)
    training_blocks = blocks_of(spark, TRAINING_TEXTS)
    reference = ReferenceKatzModel(TRAINING_TEXTS, 2)
    assert len(plan_shuffle_route(training_blocks)) >= 3
    scores = rows(
        KatzModel.train(training_blocks).score(blocks_of(spark, HELD_OUT_TEXTS))
    )
    assert [row[-1] for row in scores] == pytest.approx(
        [reference.score(text) for text in HELD_OUT_TEXTS], rel=1e-10
    )


def test_reloaded_model_matches_reference_on_edge_case_rows(spark, out):
    model = KatzModel.train(blocks_of(spark, TRAINING_TEXTS))
    model.save(str(out))
    input_rows = [(None, "w1 w8", 0.5), (4, None, 0.5), (4, None, 0.5)]
    blocks = build_word_blocks(
        create_small_df(spark, input_rows, "doc_id bigint, text string, score double"),
        "doc_id",
    )
    reference = ReferenceKatzModel(TRAINING_TEXTS, 2)
    assert rows(
        KatzModel.load(spark, str(out)).score(blocks).drop("unigram_score")
    ) == [
        (None, 3, 3, pytest.approx(reference.score("w1 w8"))),
        *[(4, 1, 1, pytest.approx(reference.score("")))] * 2,
    ]
    with pytest.raises(FileExistsError):
        model.save(str(out))


def test_model_trained_on_empty_corpus_scores_zero(spark):
    assert rows(
        KatzModel.train(blocks_of(spark, [])).score(blocks_of(spark, ["a b"]))
    ) == [(0, 3, 0, 0.0, 0.0)]
