import random
import zlib
from array import array
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fibershift.llm.bin_plans import best_fit_decreasing, fix_dominant_bins, plan_bins
from fibershift.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from fibershift.llm.queries import packed_pieces
from fibershift.session import create_small_df
from tests.support import rows


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    candidates = (*rooms, capacity)
    next_states = {
        (*rooms[:i], remaining - sizes[0], *rooms[i + 1 :])
        for i, remaining in enumerate(candidates)
        if remaining >= sizes[0]
    }
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(state))) for state in next_states
    )


def compute_bin_loads(placements, capacity):
    """Return sorted bin loads, asserting that the (bin, offset, size) placements are contiguous and within capacity."""
    loads = defaultdict(int)
    for bin_id, offset, size in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    assert max(loads.values(), default=0) <= capacity
    return sorted(loads.values())


def expand_placements(plan):
    return [
        (
            entry.first_bin + bin_index,
            entry.offset + item_index * entry.size,
            entry.size,
        )
        for entry in plan
        for bin_index in range(entry.bins)
        for item_index in range(entry.per_bin)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(5, 30), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    histogram = np.bincount(sizes, minlength=41)
    num_fixed_bins = sum(num_bins for _, num_bins in fix_dominant_bins(histogram))
    remaining_sizes = tuple(np.repeat(np.arange(41), histogram)[::-1])
    assert num_fixed_bins + fewest_bins(remaining_sizes, 40) == fewest_bins(
        tuple(sorted(sizes, reverse=True)), 40
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_range_based_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 30), default=0)
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + size,
        ]
    assert compute_bin_loads(
        expand_placements(best_fit_decreasing(np.bincount(sizes, minlength=31))), 30
    ) == sorted(loads)
    assert sum(
        compute_bin_loads(expand_placements(plan_bins(Counter(sizes), 30)), 30)
    ) == sum(sizes)


def test_plan_for_trillion_items_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {
        size: rng.randrange(10**10) // (1 + size // 100) for size in range(1, 2049)
    }
    plan = plan_bins(histogram, 2048)
    assert len(plan) < 30_000
    assert sum(entry.bins * entry.per_bin for entry in plan) == sum(histogram.values())
    assert (
        max(entry.first_bin + entry.bins for entry in plan)
        < 1.001 * sum(s * n for s, n in histogram.items()) / 2048
    )


def test_pieces_match_tokenizer_ids_and_use_minimum_sequence_count(
    spark, odd_corpus, odd_texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = []
    for doc_id, text in enumerate(odd_texts):
        token_ids = array(
            "I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk := token_ids[start : start + 2048]),
                    zlib.crc32(chunk),
                )
            )
    packed_rows = rows(packed_pieces(spark, odd_corpus))
    assert [row[:5] for row in packed_rows] == expected
    loads = compute_bin_loads(
        [
            (sequence_id, offset, length)
            for _, _, _, length, _, sequence_id, offset in packed_rows
        ],
        2048,
    )
    assert len(loads) == -(-sum(loads) // 2048)


@pytest.mark.parametrize(
    "text",
    [
        "A <|ENDOFTEXT|> b<|StartOfText|>c. <|endoftext|>",
        "J\u030cane, H\u0331. T\u0308",
    ],
)
def test_per_word_tokenization_preserves_case_when_it_affects_ids(
    spark, tokenizer_dir, text
):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [text, text.lower(), "Plain Words, too."]
    docs_df = create_small_df(spark, [*enumerate(texts)], "doc_id int, text string")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = sorted(
        tokenize_into_pieces(docs_df, tokenizer_path, by_word=True).collect()
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [array("I", piece.ids).tolist() for piece in pieces] == expected


def test_sequences_contain_pieces_at_assigned_offsets(spark, tokenizer_dir):
    input_rows = [(1, "one two three " * 5), (None, "four five"), *[(2, None)] * 2]
    docs_df = create_small_df(spark, input_rows, "doc_id int, text string")
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, f"{tokenizer_dir}/byte_bpe_50k.json", capacity=6),
        capacity=6,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert Counter(piece.doc_id for piece in pieces) == {1: 3, None: 1, 2: 2}
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_invalid_lengths_get_null_placement_and_conflicting_columns_are_overwritten(
    spark,
):
    input_rows = [(length, "old", "own") for length in (None, 0, 11, 4, 6)]
    pieces_df = create_small_df(
        spark, input_rows, "length int, offset string, size string"
    )
    assert rows(pack_pieces(pieces_df, capacity=10)) == [
        (None, None, "own", None),
        (0, None, "own", None),
        (4, 6, "own", 0),
        (6, 0, "own", 0),
        (11, None, "own", None),
    ]
