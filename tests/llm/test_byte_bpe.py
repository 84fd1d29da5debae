import base64
import hashlib
import random
from pathlib import Path

import pytest
import tiktoken

from fibershift.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, serialise_model
from fibershift.llm.queries import token_round_trips
from fibershift.session import create_small_df
from tests.support import rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_bpe_ranks(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_digests_match_tiktoken_and_original_text(
    spark, odd_corpus, odd_texts, tokenizer_dir
):
    encode = build_tiktoken_encoder(
        load_bpe_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    )
    encoded = [(text or "", encode(text or "")) for text in odd_texts]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, (text, ids) in enumerate(encoded)
    ]
    assert rows(token_round_trips(spark, odd_corpus)) == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_for_all_tokens_and_characters(
    spark, tokenizer_dir, name
):
    ranks = load_bpe_ranks(f"{tokenizer_dir}/{name}")
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in ranks]
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *("\n".join(tokens[start::50]) for start in range(50)),
        *(
            "".join(
                f"{character}'s  {character}1" for character in characters[start::50]
            )
            for start in range(50)
        ),
        *("".join(rng.choices(tokens + [" ", "\n"] * 5000, k=200)) for _ in range(50)),
        "a" * 20_000 + " " * 3_000 + "!" * 3_000,
    ]
    bpe = ByteBpe.from_rank_file(f"{tokenizer_dir}/{name}")
    encode = build_tiktoken_encoder(ranks)
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        4
    )
    for row in bpe.decode(bpe.encode(df)).toArrow().to_pylist():
        assert (
            row["ids"] == encode(row["text"]),
            row["decoded"] == row["text"].encode(),
        ) == (True, True)


def test_encode_preserves_other_columns_and_overwrites_output_column(spark):
    bpe = ByteBpe(serialise_model(SINGLE_BYTE_RANKS | {b"ab": 257}))
    df = create_small_df(
        spark,
        [*[(None, "abc", "old")] * 2, (1, None, "old")],
        "id int, text string, ids string",
    )
    assert rows(bpe.encode(df)) == [
        (None, "abc", [257, 99]),
        (None, "abc", [257, 99]),
        (1, None, []),
    ]


def test_unknown_ids_decode_to_null(spark):
    bpe = ByteBpe(serialise_model(SINGLE_BYTE_RANKS | {b"ab": 257}))
    token_id_lists = [[257, 0xC3], [], None, [256], [258], [-1], [97, None]]
    decoded_df = bpe.decode(
        create_small_df(
            spark, list(enumerate(token_id_lists)), "id int, ids array<int>"
        )
    )
    assert [row[1] for row in rows(decoded_df.drop("ids"))] == [
        b"ab\xc3",
        b"",
        *[None] * 5,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        serialise_model({b"a": 0})
