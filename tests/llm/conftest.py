import os

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Return each edge-case text twice, plus prose with exact and near duplicates, a shared passage and a very long text."""
    shared_passage = prose("passage", 60)
    base_texts = [prose(seed, 30 + 7 * seed) for seed in range(30)]
    duplicates = [
        base_texts[9],
        base_texts[20].upper(),
        apply_random_edits(base_texts[25], 1, 1),
        apply_random_edits(base_texts[25], 2, 9),
    ]
    return [
        *EDGE_CASE_TEXTS * 2,
        *base_texts,
        *duplicates,
        *(f"{text}\n  {shared_passage}" for text in base_texts[:4]),
        prose("long", 60_000),
    ]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, odd_texts):
    pages = [
        (page_id, f"https://site.example/{page_id}", text)
        for page_id, text in enumerate(odd_texts)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=documents(odd_texts), pages=pages
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"))
