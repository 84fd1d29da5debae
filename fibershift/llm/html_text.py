"""Extract the main text of web pages using per-host wrapper induction.

The wrapper identifies the slots that contain record lists. Statistics over all pages of a host identify template
text, link slots and the location of page-specific content. These signals are combined with semantic markup to select
the article. For a host with a single page, extraction relies almost entirely on the markup.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    char_length,
    coalesce,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fibershift.llm.frames import map_groups, configure_workers, store, sanitize_text
from fibershift.llm.markup import (
    ARTICLE,
    BOX,
    FURNITURE,
    HEADLINE,
    MAIN,
    SUSPECT,
    TEXT,
    Node,
    parse,
)
from fibershift.llm.slots import (
    OBSERVATION_SCHEMA,
    SlotVerdict,
    as_verdict,
    digest,
    classify_slots_across_lanes,
    classify_slots,
    assign_slot_ids,
    iter_slot_observations,
)
from fibershift.llm.wrappers import Pattern, generalize_pattern
from fibershift.operators.skew import join_salted

LANE_BYTES = 4 << 20
# Per-page overhead added to the HTML size when sizing lanes (hash partitions of a host's pages).
# Wrapper alignment runs per lane; text statistics are aggregated across lanes.
PAGE_BYTES = 64 << 10
# Minimum share of its parent's content that a container needs to be selected as the article.
# The lower ratio applies if it contains the headline.
DOMINANT_CONTENT_RATIO = 0.6
HEADLINED_CONTENT_RATIO = 0.15


def _find_topmost(node: Node, role: int) -> Iterator[Node]:
    for child in node.children:
        if child.role == role:
            yield child
        elif child.children:
            yield from _find_topmost(child, role)


def _contains_role(node: Node, role: int) -> bool:
    return any(_find_topmost(node, role))


def _unlinked_text_length(node: Node) -> int:
    return sum(len(text.text) - text.linked for text in _find_topmost(node, TEXT))


def _strip_boilerplate(node: Node, page_length: int, in_article: bool = False) -> None:
    """Remove nodes marked up as boilerplate, preserving containers of the page's main content and article headlines."""
    retained = []
    for child in node.children:
        if child.role == SUSPECT and not in_article:
            if (
                _contains_role(child, MAIN)
                or _contains_role(child, HEADLINE)
                and 2 * _unlinked_text_length(child) > page_length
            ):
                child.role = BOX
        if child.role not in (FURNITURE, SUSPECT):
            _strip_boilerplate(child, page_length, in_article or child.role == ARTICLE)
            retained.append(child)
        elif in_article and "header" in child.key:
            retained += _find_topmost(child, HEADLINE)
    node.children = retained


def _is_article_block(parent: Node, child: Node) -> bool:
    """Return whether ``child`` is the headline or a plain paragraph of an article."""
    return parent.role == ARTICLE and (child.role == HEADLINE or child.key == "p")


def _iter_article_blocks(node: Node) -> Iterator[Node]:
    for child in node.children:
        yield from (
            [child] if _is_article_block(node, child) else _iter_article_blocks(child)
        )


def _tag_name(key: str | tuple) -> str:
    return "" if isinstance(key, tuple) else key.partition(".")[0]


def _is_record_list(pattern: Pattern) -> bool:
    """Return whether the pattern repeats a multi-field container, such as a comment with an author and a body.

    Sections with subheadings do not count as records.
    """
    if pattern.repeated and _tag_name(pattern.key) in ("div", "li", "article"):
        field_tags = [_tag_name(key) for key in pattern.fields()]
        return len(field_tags) > 1 and {"h2", "h3"}.isdisjoint(field_tags)
    has_paragraphs = any(
        part.repeated and _tag_name(part.key) == "p" for part in pattern.parts
    )
    return not has_paragraphs and any(map(_is_record_list, pattern.parts))


def _prepare_page(tree: Node, host: str) -> int:
    """Assign slot IDs and strip boilerplate in place. Return the page fingerprint, a hash of its longest text."""
    texts = list(_find_topmost(tree, TEXT))
    assign_slot_ids(tree, digest(f"slot {host}"), digest(f"path {host}"))
    _strip_boilerplate(tree, sum(len(text.text) - text.linked for text in texts))
    return digest(max((text.text for text in texts), key=len, default=""))


class SiteExtractor:
    """Infer a wrapper from pages of one host and extract their main text.

    Slots are classified from these pages alone, unless host-wide classifications are passed as ``verdicts``.
    """

    def __init__(
        self,
        pages: Sequence[str],
        host: str = "",
        verdicts: Mapping[int, SlotVerdict] | None = None,
    ):
        self.wrapper = Pattern("page")
        self.trees = [parse(page) for page in pages]
        for tree in self.trees:
            generalize_pattern(self.wrapper, tree)
        observations_by_page = [
            iter_slot_observations(tree, _prepare_page(tree, host))
            for tree in self.trees
        ]
        self.verdicts = verdicts or classify_slots(
            obs
            for page_observations in observations_by_page
            for obs in page_observations
        )
        for tree in self.trees:
            self._adopt_repeats(tree)

    def _adopt_repeats(self, node: Node) -> None:
        """Mark a wrapper pattern as repeated if its slot repeats on any page of the host."""
        node.pattern.repeated |= self.verdicts[node.slot].is_repeated
        for child in node.children:
            self._adopt_repeats(child)

    def _weight(self, node: Node) -> float:
        """Return the amount of page-specific text in the node's slot, averaged over the pages that have the slot."""
        return self.verdicts[node.slot].weight

    def _is_template(self, text_node: Node) -> bool:
        verdict = self.verdicts[text_node.slot]
        return verdict.is_template or digest(text_node.text) in verdict.stock

    def _narrow(self, node: Node) -> Node:
        """Descend into the container with the most content, stopping before a headline or paragraph would be lost."""
        while weights := {
            child: weight for child in node.children if (weight := self._weight(child))
        }:
            total_weight = sum(weights.values())
            non_containers = [child for child in weights if child.role != BOX]
            if any(
                child.role == HEADLINE or child.key == "p" for child in non_containers
            ):
                break
            with_headline = [
                child
                for child in weights
                if any(map(self._weight, _find_topmost(child, HEADLINE)))
            ]
            best = max(with_headline or weights, key=weights.get)
            body_weight = weights[best] - sum(
                map(self._weight, _find_topmost(best, HEADLINE))
            )
            has_similar_siblings = (
                sum(child.pattern is best.pattern for child in weights) > 1
                and "." in best.key
            )
            if (
                best in non_containers
                or has_similar_siblings
                or body_weight
                < total_weight
                * (HEADLINED_CONTENT_RATIO if with_headline else DOMINANT_CONTENT_RATIO)
            ):
                break
            node = best
        return node

    def _regions(self, tree: Node) -> list[Node]:
        scope = next(_find_topmost(tree, MAIN), tree)
        articles = list(_find_topmost(scope, ARTICLE))
        if len({article.pattern for article in articles}) > 1:
            best = max(
                articles,
                key=lambda article: (
                    _contains_role(article, HEADLINE),
                    self._weight(article),
                ),
            )
            articles = [
                article for article in articles if article.pattern is best.pattern
            ]
        return articles or [self._narrow(scope)]

    def _boilerplate(self, region: Node) -> set[Node]:
        """Return a region's template text and the paragraphs shared by most of the host's articles, except headlines.

        Versions of the same article also share paragraphs. They are detected by a shared headline or, if there is no
        headline, by mostly shared text. For these, only template text outside the article's own blocks is returned.
        """
        texts = list(_find_topmost(region, TEXT))
        template_texts = set(filter(self._is_template, texts))
        fixed_texts = {
            text
            for text in texts
            if digest(text.text) in self.verdicts[text.slot].fixed
        }
        shared_texts = template_texts | fixed_texts
        article_blocks = list(_iter_article_blocks(region))
        identifying_texts = [
            text
            for headline in _find_topmost(region, HEADLINE)
            for text in _find_topmost(headline, TEXT)
        ] or texts
        if 2 * sum(
            len(text.text) for text in identifying_texts if text in shared_texts
        ) > sum(len(text.text) for text in identifying_texts):
            return template_texts.difference(
                *(block.children for block in article_blocks)
            )
        notices = fixed_texts.intersection(
            text for block in article_blocks for text in block.children
        )
        return (template_texts | notices).difference(
            *(block.children for block in article_blocks if block.role == HEADLINE)
        )

    def _blocks(
        self, node: Node, boilerplate: Collection[Node], keep_links: bool = False
    ) -> Iterator[str]:
        """Yield a region's text blocks, skipping boilerplate, link lists and record lists that follow its paragraphs.

        An article's own headline and paragraphs are never filtered out as links.
        """
        seen_content = False
        for child in node.children:
            if child.role == TEXT:
                is_link = (
                    2 * child.linked > len(child.text)
                    and self.verdicts[child.slot].is_linked
                )
                if child not in boilerplate and (
                    keep_links or not is_link or node.role == HEADLINE
                ):
                    yield child.text
            elif not (
                seen_content
                and child.role in (BOX, ARTICLE)
                and _is_record_list(child.pattern)
            ):
                yield from (
                    texts := list(
                        self._blocks(child, boilerplate, _is_article_block(node, child))
                    )
                )
                seen_content |= len(texts) > (child.key != "p")

    def _main_text(self, tree: Node) -> str:
        return "\n\n".join(
            text
            for region in self._regions(tree)
            for text in self._blocks(region, self._boilerplate(region))
        )

    def main_texts(self) -> list[str]:
        return list(map(self._main_text, self.trees))


def extract_host(url: str) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    return lower(
        regexp_extract(
            sanitize_text(url), r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )


def _extract_slot_observations(pages: DataFrame) -> DataFrame:
    """Return one row per page and slot, including the page's host and lane."""
    schema = StructType.fromDDL(f"host string, lane bigint, {OBSERVATION_SCHEMA}")
    arrow_type = pa.struct(to_arrow_schema(schema))

    def extract_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            observations = []
            for host, lane, page in zip(*batch.to_pydict().values()):
                tree = parse(page)
                observations += (
                    (host, lane, *obs)
                    for obs in iter_slot_observations(tree, _prepare_page(tree, host))
                )
            yield pa.RecordBatch.from_struct_array(pa.array(observations, arrow_type))

    configure_workers(pages.sparkSession)
    return pages.select("host", "lane", "html").mapInArrow(extract_observations, schema)


def _extract_lane_texts(lane: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the main text of a lane's pages. For multi-lane hosts, rows with null ``html`` carry the slot verdicts."""
    pages = lane.filter(lane["html"].is_valid())
    verdict_rows = lane.filter(lane["html"].is_null())
    verdicts = dict(
        zip(
            verdict_rows["slot"].to_pylist(),
            map(as_verdict, verdict_rows["verdict"].to_pylist()),
        )
    )
    texts = SiteExtractor(
        pages["html"].to_pylist(), lane["host"][0].as_py(), verdicts
    ).main_texts()
    return pages.select(["key", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def main_texts(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Return ``key``, ``url``, ``text`` (the article's blocks joined by blank lines) and ``n_chars`` for each page.

    Every page contributes to the wrapper that is applied to it. Large hosts are hash-partitioned into lanes of about
    ``lane_bytes``, each with its own wrapper, so a task holds at most that much plus one long page. Template and
    content statistics are aggregated over the whole host. This scans ``pages`` more than once, so the input must be
    deterministic.

    HTML that is null, empty or has no article yields an empty string. Pages without a host share one wrapper.
    Keys may be null or non-unique, and duplicate pages do not cause their text to be classified as template text.
    Other columns are ignored, and empty input returns no rows.
    """
    input_df = pages.select(key, url, sanitize_text(html), extract_host(url)).toDF(
        "key", "url", "html", "host"
    )
    n_lanes = ceil(F.sum(octet_length("html") + PAGE_BYTES) / lane_bytes).alias("lanes")
    large_hosts_df = store(input_df.groupBy("host").agg(n_lanes).where("lanes > 1"))
    # Salt null-key rows with their input position, and materialize it because it can change between scans.
    null_key_df = store(
        input_df.where("key IS NULL").withColumn("place", monotonically_increasing_id())
    )
    salted_df = input_df.where("key IS NOT NULL").unionByName(
        null_key_df, allowMissingColumns=True
    )
    lane = pmod(xxhash64("key", "url", "place"), coalesce("lanes", lit(1)))
    with_lane_df = join_salted(salted_df, large_hosts_df, "host").withColumn(
        "lane", lane
    )
    verdicts_df = store(
        classify_slots_across_lanes(
            _extract_slot_observations(with_lane_df.where("lanes > 1"))
        )
    )
    combined_df = with_lane_df.drop("lanes", "place").unionByName(
        verdicts_df, allowMissingColumns=True
    )
    schema = (
        f"key {input_df.schema['key'].dataType.simpleString()}, url string, text string"
    )
    extracted_df = map_groups(
        combined_df, ["host", "lane"], _extract_lane_texts, schema, ["key", "url"]
    )
    return extracted_df.toDF(key, url, "text").withColumn(
        "n_chars", char_length("text").cast("long")
    )
