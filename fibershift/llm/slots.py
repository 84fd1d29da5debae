"""Classify each position (slot) in a host's page template using statistics from all of the host's pages.

IDs are derived from a single page, so they are consistent across the wrappers of different lanes (subsets of a host's
pages). A node's ``path`` identifies its host and the keys from the root down to the node. Its ``slot`` additionally
distinguishes non-adjacent siblings with the same key by the key that precedes each. Paths, slots, texts and page
contents (``witness``) are identified by 63-bit hashes.

``classify_slots`` aggregates in memory, for a host that fits in one task. ``classify_slots_across_lanes`` is the
Spark equivalent.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from operator import attrgetter
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    struct,
    when,
)

from fibershift.llm.frames import store
from fibershift.llm.markup import TEXT, Node
from fibershift.operators.skew import join_salted

# Texts count as template boilerplate once each appears, on average, on this many pages with distinct content.
MIN_DISTINCT_PAGES = 3
OBSERVATION_SCHEMA = (
    "slot bigint, path bigint, witness bigint, within array<bigint>, repeated boolean, matches bigint, chars bigint, "
    "linked bigint, texts array<struct<text: bigint, prose: bigint>>"
)


class SlotObservation(NamedTuple):
    """Statistics for a slot on one page. ``witness`` is a content hash, shared by pages with the same content.

    ``within`` holds the slot and its ancestors. ``texts`` pairs each text hash with its non-link character count.
    """

    slot: int
    path: int
    witness: int
    within: tuple[int, ...]
    repeated: bool
    matches: int
    chars: int
    linked: int
    texts: list[tuple[int, int]]


class SlotVerdict(NamedTuple):
    """Host-level classification of a slot.

    ``weight`` is the average number of non-boilerplate, non-link characters per matching node, including descendants.
    A slot may be too rare to classify on its own, so ``stock`` holds those of its texts that path-level statistics
    identify as boilerplate. ``fixed`` holds those that appear on most pages with the path, even if other texts vary.
    """

    is_template: bool
    is_linked: bool
    is_repeated: bool
    weight: float
    stock: Collection[int]
    fixed: Collection[int]


def digest(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(errors="surrogatepass"), seed) >> 1


def assign_slot_ids(node: Node, slot: int, path: int) -> None:
    """Recursively assign slot and path IDs to a node and its descendants."""
    node.slot, node.path = slot, path
    if node.children:
        runs = [
            (key, list(run))
            for key, run in itertools.groupby(node.children, attrgetter("key"))
        ]
        run_counts = Counter(key for key, _ in runs) if len(runs) > 2 else {}
        previous_key = ""
        for key, run in runs:
            child_ids = digest(
                f"{previous_key} {key}" if run_counts.get(key, 1) > 1 else key, slot
            ), digest(key, path)
            for child in run:
                child.repeated = len(run) > 1
                assign_slot_ids(child, *child_ids)
            previous_key = key


def iter_slot_observations(tree: Node, content_hash: int) -> Iterator[SlotObservation]:
    nodes_by_lineage = defaultdict(list)

    def visit(node: Node, ancestors: tuple[int, ...]) -> None:
        nodes_by_lineage[lineage := (*ancestors, node.slot)].append(node)
        for child in node.children:
            visit(child, lineage)

    visit(tree, ())
    for lineage, nodes in nodes_by_lineage.items():
        texts = [
            (digest(node.text), len(node.text) - node.linked)
            for node in nodes
            if node.role == TEXT
        ]
        counts = (
            len(nodes),
            sum(len(node.text) for node in nodes),
            sum(node.linked for node in nodes),
        )
        yield SlotObservation(
            lineage[-1],
            nodes[0].path,
            content_hash,
            lineage,
            any(node.repeated for node in nodes),
            *counts,
            texts,
        )


def _is_template(n_pages: int | Column, n_variants: int | Column) -> bool | Column:
    """Return whether a slot or path holds a constant text or a few rotating ones, such as slogans and ads."""
    return (n_pages >= MIN_DISTINCT_PAGES * n_variants) & (n_variants > 0)


def classify_slots(observations: Iterable[SlotObservation]) -> dict[int, SlotVerdict]:
    """Classify each slot of a host in memory, using the observations from all of its pages."""
    observations_by_slot = defaultdict(list)
    pages = defaultdict(set)
    variants = defaultdict(set)
    pages_by_text = defaultdict(set)
    for obs in observations:
        observations_by_slot[obs.slot].append(obs)
        for text_hash, _ in obs.texts:
            pages_by_text[obs.path, text_hash].add(obs.witness)
            for location in (obs.slot, obs.path):
                pages[location].add(obs.witness)
                variants[location].add(text_hash)
    template_locations = {
        location
        for location in pages
        if _is_template(len(pages[location]), len(variants[location]))
    }

    verdicts, subtree_chars = {}, Counter()
    for slot, group in observations_by_slot.items():
        path = group[0].path
        shared_texts = {
            text_hash
            for text_hash in variants[slot]
            if len(pages_by_text[path, text_hash]) >= MIN_DISTINCT_PAGES
        }
        boilerplate_texts = shared_texts if path in template_locations else set()
        fixed_texts = {
            text_hash
            for text_hash in shared_texts
            if 2 * len(pages_by_text[path, text_hash]) > len(pages[path])
        }
        if slot not in template_locations:
            content_chars = sum(
                n_chars
                for obs in group
                for text_hash, n_chars in obs.texts
                if text_hash not in boilerplate_texts
            )
            subtree_chars.update(dict.fromkeys(group[0].within, content_chars))
        is_linked = sum(2 * obs.linked - obs.chars for obs in group) > 0
        verdicts[slot] = SlotVerdict(
            slot in template_locations,
            is_linked,
            any(obs.repeated for obs in group),
            0,
            boilerplate_texts,
            fixed_texts,
        )
    match_counts = {
        slot: sum(obs.matches for obs in group)
        for slot, group in observations_by_slot.items()
    }
    return {
        slot: verdict._replace(weight=subtree_chars[slot] / match_counts[slot])
        for slot, verdict in verdicts.items()
    }


def classify_slots_across_lanes(observations_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each observed ``host``, ``lane`` and ``slot``, aggregated over all lanes of the host."""
    observations_df = store(observations_df)
    texts_df = observations_df.select(
        "host", "lane", "slot", "path", "witness", inline("texts")
    )
    n_pages = count_distinct("witness")
    n_variants = count_distinct("text")
    templates_df = texts_df.groupBy("slot").agg(
        _is_template(n_pages, n_variants).alias("is_template")
    )
    paths_df = texts_df.groupBy("path").agg(
        _is_template(n_pages, n_variants).alias("is_stock"), n_pages.alias("pages")
    )
    shared_texts_df = (
        texts_df.groupBy("path", "text")
        .agg(n_pages.alias("holders"))
        .filter(col("holders") >= MIN_DISTINCT_PAGES)
    )
    boilerplate_df = join_salted(shared_texts_df, paths_df, "path").withColumn(
        "is_fixed", 2 * col("holders") > col("pages")
    )
    boilerplate_df = store(boilerplate_df.filter("is_stock OR is_fixed"))
    grouped_matches = join_salted(
        texts_df, boilerplate_df, ["path", "text"], "inner"
    ).groupBy("host", "lane", "slot")
    set_exprs = [
        collect_set(when(col(f"is_{name}"), col("text"))).alias(name)
        for name in ("stock", "fixed")
    ]
    text_sets_df = store(
        grouped_matches.agg(
            *set_exprs, F.sum(when(col("is_stock"), col("prose"))).alias("prose")
        )
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("matches", "chars", "linked")]
    slots_df = observations_df.groupBy("slot", "within").agg(
        F.max("repeated").alias("is_repeated"), *sum_exprs
    )
    slots_df = slots_df.join(
        text_sets_df.groupBy("slot").agg(F.sum("prose").alias("stock_prose")),
        "slot",
        "left",
    )
    slots_df = store(
        slots_df.join(templates_df, "slot", "left").fillna(
            {"is_template": False, "stock_prose": 0}
        )
    )
    content_chars = when(col("is_template"), 0).otherwise(
        col("chars") - col("linked") - col("stock_prose")
    )
    subtree_chars_df = slots_df.select(
        explode("within").alias("slot"), content_chars.alias("own")
    )
    slots_df = slots_df.join(
        subtree_chars_df.groupBy("slot").agg(F.sum("own").alias("prose")), "slot"
    ).withColumns(
        {
            "is_linked": 2 * col("linked") > col("chars"),
            "weight": col("prose") / col("matches"),
        }
    )

    key_cols = ["host", "lane", "slot"]
    lane_slots_df = (
        observations_df.select(*key_cols)
        .distinct()
        .join(text_sets_df.drop("prose"), key_cols, "left")
    )
    return join_salted(lane_slots_df, slots_df, "slot").select(
        *key_cols, struct(*SlotVerdict._fields).alias("verdict")
    )


def as_verdict(fields: dict) -> SlotVerdict:
    """Convert a ``verdict`` struct from ``classify_slots_across_lanes`` to the form ``classify_slots`` returns."""
    return SlotVerdict(
        **fields | {name: set(fields[name] or ()) for name in ("stock", "fixed")}
    )
