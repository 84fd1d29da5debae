"""Tests for toxicity scoring. All insults and quotations are synthetic test data."""

import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from fibershift.llm.levenshtein import FuzzyLexicon
from fibershift.llm.queries import toxicity_scores
from fibershift.llm.toxicity import ToxicityModel, fit_toxicity_model
from fibershift.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, write_corpus
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string"
INSULTS = ["nitwit", "dunce", "blockhead"]


def compute_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    tokens = prose(seed, 80).split(" ")
    for insult in rng.choices(insults, k=2):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("abc", max_size=6), st.integers(0, 2)),
    st.lists(st.text("abcd", max_size=8)),
)
def test_levenshtein_automaton_matches_reference_edit_distance(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        distances = {term: compute_edit_distance(word, term) for term in max_edits}
        assert lexicon.matches(word) == {
            term: edits for term, edits in distances.items() if edits <= max_edits[term]
        }


def test_flags_misspelled_insults_and_ignores_quoted_ones(spark):
    toxic_texts = [
        "you nitwit",
        "what a N1TWIT!",
        "such a bl0ckheaad",
        "dunce,dunce",
        'he said "fine"\nyou nitwit "',
    ]
    toxic_texts += ["du*ce", prose(1, 50_000) + " blockhead"]
    benign_texts = [
        'She wrote "you nitwit" on it.',
        "the word «dunce» is old",
        "we dance",
        prose(1, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    input_rows = [
        (None, text, "old", text in toxic_texts)
        for text in [*toxic_texts, *toxic_texts, *benign_texts]
    ]
    docs_df = create_small_df(
        spark, input_rows, f"{DOCS_SCHEMA}, score string, expected boolean"
    )
    scored_rows = (
        ToxicityModel.from_terms(INSULTS, innocent=["dance"]).score(docs_df).collect()
    )
    assert [
        row.text
        for row in scored_rows
        if row.predicted != row.expected or not 0 <= row.score <= 1
    ] == []
    assert len(scored_rows) == len(input_rows)


def test_lexicon_is_robust_to_duplicate_docs_and_noisy_labels(spark):
    duplicate_text = "peculiar " + generate_toxic_text("copied")
    texts = [
        generate_toxic_text(seed) if seed % 6 == 0 else prose(seed, 80) + " dance"
        for seed in range(240)
    ] + [duplicate_text] * 120
    docs_df = create_small_df(
        spark,
        [*enumerate(texts), (None, "nitwit"), (0, texts[0]), (999, None)],
        DOCS_SCHEMA,
    )
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 240)) for doc_id in range(len(texts))
    ]
    labels += [(None, 1), (1, None), (0, 0), (999, 0)]
    model = fit_toxicity_model(
        docs_df, create_small_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert (set(model.trust), model.innocent) == (set(INSULTS), {"dance"})


def test_learns_rare_word_forms_from_shared_stem(spark):
    word_forms = [
        f"nitwit{suffix}" for suffix in "s ted tery tish like dom ness hood".split()
    ]
    texts = [
        f"{prose(seed, 60)} {form}" for seed, form in enumerate(word_forms + [""] * 100)
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id < len(word_forms))) for doc_id in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    assert set(
        fit_toxicity_model(
            create_small_df(spark, list(enumerate(texts)), DOCS_SCHEMA), labels_df
        ).trust
    ) == set(word_forms)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    texts = [
        generate_toxic_text(seed) if seed % 6 == 0 else prose(seed, 80)
        for seed in range(300)
    ]
    true_labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    scores = rows(
        toxicity_scores(
            spark,
            write_corpus(tmp_path, documents=documents(texts), labels=true_labels),
        )
    )
    assert [(doc_id, predicted) for doc_id, _, _, predicted in scores] == true_labels

    flipped_labels = [
        (doc_id, toxic ^ scores[doc_id][1]) for doc_id, toxic in true_labels
    ]
    (tmp_path / "flipped").mkdir()
    flipped_dir = write_corpus(
        tmp_path / "flipped", documents=documents(texts), labels=flipped_labels
    )
    assert rows(toxicity_scores(spark, flipped_dir)) == scores


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = toxicity_scores(spark, sample_dir).filter("held_out").toArrow()
    labeled_rows = predictions.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pylist()
    assert sum(row["predicted"] == row["toxic"] for row in labeled_rows) >= 0.95 * len(
        labeled_rows
    )
