"""Small synthetic corpora and reference implementations for checking results."""

import random
import re
import string
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fibershift.llm.queries import get_duckdb_sql

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COMMON_WORDS = {
    "en": "the of and to in is that it".split(),
    "es": "el la de que y en los se".split(),
}
SYLLABLES = ["ba", "ke", "lun", "gor", "fi", "vex", "zu", "wel"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "two words",
    "Élan ÉLAN élan İstanbul ΣΟΦΟΣ straße",
    "no\u00a0break\u2003wide\u0085next\x1cfile\x00null",
    "it's 12345 isn't  it?   \n  we'll   see 😀👍🏽 日本語のテキスト",
    "a b c a b c a b c d\nsame line\nsame line\n \n \n#*$%&|<>",
    "cafe\u0301 \u0301x <|endoftext|> ▁piece <unk>",
]


def words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def prose(seed, num_words, lang="en"):
    """Generate synthetic sentences in which about a third of the words are stop words from ``lang``."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))

    sentences = [
        " ".join(generate_word() for _ in range(min(12, num_words - start)))
        for start in range(0, num_words, 12)
    ]
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('  ' + chr(10))}"
        for sentence in sentences
    ).strip()


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def documents(texts, lang="en"):
    return [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def write_corpus(data_dir, **tables):
    """Write the given tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_reference_sql(data_dir, query_name):
    """Run the named reference query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        doc_ids = pq.read_table(f"{data_dir}/documents.parquet")["doc_id"]
        held_out = pa.array(
            [
                zlib.crc32(str(doc_id).encode()) % 5 == 1
                for doc_id in doc_ids.to_pylist()
            ],
            pa.bool_(),
        )
        connection.register(
            "folds", pa.table({"doc_id": doc_ids, "held_out": held_out})
        )
        return connection.sql(get_duckdb_sql(query_name)).to_arrow_table()


def compute_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
