import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fibershift.llm.quality import (
    assess_quality,
    jensen_shannon_distances,
    learn_language_profiles,
)
from fibershift.llm.queries import quality_verdicts
from fibershift.session import create_small_df
from tests.llm.corpora import COMMON_WORDS, prose

DOCS_SCHEMA = "text string, lang string, kept string, expected boolean"


def test_jensen_shannon_distances_match_definition():
    counts = np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0], [0, 0, 0]])
    distances = jensen_shannon_distances(counts, np.array([0.5, 0.5, 0]))
    divergence = (
        math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25)
    ) / 2
    assert distances.tolist() == pytest.approx([0, 1, math.sqrt(divergence), 1])


def test_rejects_low_quality_docs_even_at_one_third_of_corpus(spark):
    # Deliberately corrupted text: injected symbols, all caps, a keyword list and a table of numbers.
    tokens = prose("junk", 400).split()
    keywords = " ".join(
        word
        for word in tokens
        if word.lower().strip(".") not in COMMON_WORDS["en"] and len(word) > 4
    )
    low_quality_texts = ["### ".join(tokens)] * 30 + [
        " ".join(tokens).upper(),
        keywords,
        " ".join(map(str, range(1000, 1200))),
    ]
    base_rule_failures = [None, "", prose(1, 49), "again and again " * 40]
    clean_rows = [
        (prose(seed, 50 + 20 * seed, lang), lang)
        for seed in range(30)
        for lang in COMMON_WORDS
    ]
    mislabeled_rows = [
        (prose("a", 300, "es"), "en"),
        (prose("b", 300), None),
        (prose("long", 50_000), "en"),
    ]
    rare_language_rows = [(" ".join(f"слово{number}" for number in range(80)), "ru")]
    input_rows = [
        (*row, "old", True) for row in clean_rows + mislabeled_rows + rare_language_rows
    ]
    input_rows += [
        (text, "en", "old", False) for text in low_quality_texts + base_rule_failures
    ] + [("мало", "ru", "old", False)]

    results = assess_quality(
        create_small_df(spark, input_rows, DOCS_SCHEMA).repartition(3)
    ).collect()

    assert len(results) == len(input_rows)
    assert [(row.text or "")[:40] for row in results if row.kept != row.expected] == []
    assert {
        row.nearest_lang for row in results if row.text == mislabeled_rows[0][0]
    } == {"es"}


def test_rare_language_tag_does_not_bypass_quality_filter(spark):
    # Synthetic data: text with injected symbols, all caps, numbers, a hex dump, and prose mapped to Cyrillic.
    tokens = prose("junk", 400).split()
    numeric_texts = " ".join(map(str, range(1000, 1200))), " ".join(
        f"{7919**3 * number:x}" for number in range(200)
    )
    low_quality_texts = ["### ".join(tokens), " ".join(tokens).upper(), *numeric_texts]
    cyrillic_text = prose("ru", 300).translate(
        {code_point: code_point + 0x3CF for code_point in range(65, 123)}
    )
    input_rows = [(prose(seed, 200), "en", None, True) for seed in range(12)] + [
        (cyrillic_text, "ru", None, True)
    ]
    input_rows += [
        (text, lang, None, False)
        for text in low_quality_texts
        for lang in ("enn", None)
    ]

    results = assess_quality(create_small_df(spark, input_rows, DOCS_SCHEMA)).collect()

    assert [(row.lang, row.kept) for row in results] == [
        (lang, expected) for _, lang, _, expected in input_rows
    ]


def test_raises_when_language_count_exceeds_limit(spark):
    docs_df = create_small_df(
        spark,
        [(prose(seed, 60), f"l{seed}", None, None) for seed in range(4)],
        DOCS_SCHEMA,
    )
    with pytest.raises(ValueError, match="more than 3 languages"):
        learn_language_profiles(docs_df, min_documents=1, max_languages=3)


def test_unsupervised_predictions_agree_with_sample_labels(spark, sample_dir):
    predictions = (
        quality_verdicts(spark, sample_dir).filter("NOT base_failed").toArrow()
    )
    labeled_rows = predictions.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pylist()
    assert np.mean([row["kept"] for row in labeled_rows if row["quality"]]) >= 0.99
    assert np.mean([row["kept"] for row in labeled_rows if not row["quality"]]) <= 0.15
