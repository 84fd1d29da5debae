import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fibershift.llm.html_text import SiteExtractor, main_texts
from fibershift.llm.markup import TEXT, parse
from fibershift.llm.queries import page_texts
from fibershift.session import create_small_df
from tests.llm.corpora import prose
from tests.support import rows

MENU_HTML = "<ul><li><a href=/>Home</a><li><a href='/news'>All the news</a></ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><h1>{{title}}</h1>{{body}}"
    "<aside>{noise}</aside><form><p>{noise}</form><section id=comments><article><p>{noise}</article></section>"
    "</article></main><footer>{noise}</footer>",
    "named": f"<div class='page has-sidebar'><div id=topMenu>{MENU_HTML}</div><div class=cookie-notice>{{noise}}</div>"
    "<div class=post><h1>{title}</h1>{body}<div class='ad slot'>{noise}</div></div>"
    "<div class=comments><p>{noise}<p>{noise}<p>{noise}<p>{noise}</div></div>",
    "anonymous": f"<div class=a>{MENU_HTML}</div><div class=b><div class=c><h1>{{title}}</h1>{{body}}"
    "<div class=d>Tell your friends about us.</div></div><div class=e>{noise}</div></div><div class=f>Since 1999</div>",
    "table": f"<form><table><tr><td class=l>{MENU_HTML}<td><h1>{{title}}</h1>{{body}}<tr><td>Since 1999</table></form>",
}


def line(seed, length):
    return " ".join(prose(str(seed), length).split())


@pytest.mark.parametrize(
    "pages, wrapper",
    [
        (["<h1>A</h1><p>x</p>", "<h1>A</h1><p>y</p>"], "<h1>'A'</><p>#text</>"),
        (["<p>x</p>", "<h2>A</h2><p>x</p><p>y</p>"], "(<h2>'A'</>)?(<p>#text</>)+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", ""], "(<dt>#text</><dd>#text</>)*"),
    ],
)
def test_wrapper_generalizes_mismatches_to_text_optional_and_repeated_patterns(
    pages, wrapper
):
    assert str(SiteExtractor(pages).wrapper) == f"<page>{wrapper}</>"


def find_match_ends(patterns, nodes, starts):
    """Return the sibling indices where a pattern sequence can end. Shares no code with wrapper induction."""
    for pattern in patterns:
        ends, frontier = set(starts) if pattern.optional else set(), starts
        while frontier:
            if isinstance(pattern.key, tuple):
                reached = find_match_ends(pattern.parts, nodes, frontier)
            else:
                reached = {
                    start + 1
                    for start in frontier
                    if start < len(nodes) and matches(pattern, nodes[start])
                }
            ends, frontier = ends | reached, (
                reached - ends if pattern.repeated else set()
            )
        starts = ends
    return starts


def matches(pattern, node):
    if node.role == TEXT:
        return pattern.key == node.key and pattern.literal in (None, node.text)
    return pattern.key == node.key and len(node.children) in find_match_ends(
        pattern.parts, node.children, {0}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<p>a <h2>b <h3> <p>a<h2>c <div> </div> x".split()),
            max_size=25,
        ),
        max_size=6,
    )
)
def test_wrapper_matches_all_input_pages(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    wrapper = SiteExtractor(pages).wrapper
    assert all(matches(wrapper, parse(page)) for page in pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    articles = [
        [line((page, "title"), 5), *(line((page, i), 40) for i in range(1 + page))]
        for page in range(5)
    ]
    pages = [
        LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{text}</p>" for text in body),
            noise=line(title, 30),
        )
        for title, *body in articles
    ]
    expected = ["\n\n".join(article) for article in articles]
    assert SiteExtractor(pages).main_texts() == expected
    if layout != "anonymous":
        assert SiteExtractor(pages[:1]).main_texts() == expected[:1]
        assert SiteExtractor(pages[:1] * 5).main_texts() == expected[:1] * 5


def test_removes_unlabeled_comments_and_rotating_ads_but_keeps_sections():
    def build_page(i):
        comments = "".join(
            f"<div class=c><b>reader {i}.{k}</b><p>{line((i, k), 60)}</div>"
            for k in range(i % 4)
        )
        sections = "".join(
            f"<div class=s><h2>part {i}.{k}</h2><p>text {i}.{k}</div>" for k in range(2)
        )
        body = f"<p>{line(i, 70)}<div class=a>offer {i % 2}</div>{sections}"
        return f"<div><h1>title {i}</h1>{body}<div class=b><h3>{i} readers say</h3>{comments}</div></div>"

    def build_article(i):
        return [
            f"title {i}",
            line(i, 70),
            *(f"{kind} {i}.{k}" for k in range(2) for kind in ("part", "text")),
        ]

    assert [
        text.split("\n\n")
        for text in SiteExtractor([*map(build_page, range(8))]).main_texts()
    ] == [*map(build_article, range(8))]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;amp; b&#233;&#x1F600; &lt;i&gt;\n\t c<br>d <b>e</b>f 1 < 2",
            "a &amp; bé😀 <i> c d ef 1 < 2",
        ),
        (
            "<title>t</title><script>'<p>x</p>'</script><!-- <p>y --><P TITLE='>'>z<style>p{}</style>",
            "z",
        ),
        (
            "<p>see <a href=x>this</a><span class=ad>buy <span>it</span> now</span> too<p hidden>no",
            "see this too",
        ),
        (
            "<article><header><h1>T</h1>by me</header><ul><li>a<li>b</ul><pre> c\n d</pre>e",
            "T\n\na\n\nb\n\nc d\n\ne",
        ),
        ("<nav>menu</nav><div class=cookies>notice</div><footer>end", ""),
        ("<div>" * 20_000 + "deep" + "<a " * 50_000, "deep"),
        ("<p>&#" + "9" * 5_000 + ";<!-- open", "�"),
    ],
    ids=range(7),
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert SiteExtractor([page]).main_texts() == [text]


def test_handles_edge_case_rows_and_sharded_host(spark):
    paragraphs = [f"paragraph {i}" for i in range(30_000)]
    cases = [(None, None, "<p>a", "a"), (1, "junk", None, ""), (2, "", "", "")]
    cases += [(3, "http://A.example", "b", "b")] * 4
    cases += [
        (
            4,
            "http://long.example",
            "<p>".join(["", *paragraphs]),
            "\n\n".join(paragraphs),
        )
    ]
    cases += [
        (i, f"https://big.example/{i}", f"<p>text {i}", f"text {i}")
        for i in range(5, 200)
    ]
    schema = "page_id int, url string, html string, text string, host int"
    pages_df = create_small_df(spark, [(*case[:3], "old", 1) for case in cases], schema)
    assert rows(main_texts(pages_df)) == [
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    ]


def extract_page_blocks(spark, pages, **options):
    """Extract the text blocks of each page under a single host. Every fifth page gets a null page_id."""
    input_rows = [
        (i if i % 5 else None, f"https://big.example/{i:05}", page)
        for i, page in enumerate(pages)
    ]
    extracted_df = main_texts(
        create_small_df(
            spark, input_rows, "page_id int, url string, html string"
        ).repartition(3),
        **options,
    )
    return [
        text.split("\n\n")
        for _, text in sorted(extracted_df.select("url", "text").collect())
    ]


def test_sharding_does_not_change_inferred_template(spark):
    # Synthetic boilerplate: 30 rotating ads, a notice on every 50th page, and occasional reader comments.
    def build_page(i):
        notice = "<div class=n>Closed on Monday.</div>" * (i % 50 == 0)
        reader_ids = range(2 if i == 1 else i % 40 == 1)
        comments = "".join(
            f"<div class=c><b>reader {i}.{k}</b><p>{line((i, k), 9)}</div>"
            for k in reader_ids
        )
        return f"<div><h1>title {i}</h1><p>{line(i, 40)}<div class=x>offer {i % 30}</div>{notice}{comments}</div>"

    pages = [*map(build_page, range(600))]
    expected = [[f"title {i}", line(i, 40)] for i in range(600)]
    assert extract_page_blocks(spark, pages) == expected
    assert extract_page_blocks(spark, pages, lane_bytes=1 << 40) == expected


def test_locates_main_content_from_host_level_statistics(spark):
    def build_page(i):
        body_length, sidebar_length = (5, 90) if i % 10 == 0 else (90, 5)
        extra_block = "<div>a remark of its own</div>" * (i == 7)
        body = f"{extra_block}<p>{line(i, body_length)}<div>offer {i % 3}</div>"
        return f"<div class=a>{body}</div><div class=b><p>{line((i, 'side'), sidebar_length)}</div>"

    expected = [
        ["a remark of its own"] * (i == 7) + [line(i, 5 if i % 10 == 0 else 90)]
        for i in range(40)
    ]
    pages = [*map(build_page, range(40))]
    assert extract_page_blocks(spark, pages, lane_bytes=1 << 16) == expected
    assert [
        text.split("\n\n") for text in SiteExtractor(pages).main_texts()
    ] == expected


def test_removes_boilerplate_inside_article_but_keeps_repeated_quotation(spark):
    # The notice, ads and quotation are synthetic test data.
    def build_article(i):
        return [f"title {i}", line(i, 40), *["A much quoted line."] * (i % 4 == 0)]

    def build_page(i):
        title, *body = build_article(i)
        return f"<article><p>offer {i % 9}<h1>{title}</h1><p>{'<p>'.join(body)}<p>Closed on Monday.</article>"

    pages = [*map(build_page, range(100))]
    expected = [*map(build_article, range(100))]
    assert [
        text.split("\n\n") for text in SiteExtractor(pages).main_texts()
    ] == expected
    assert extract_page_blocks(spark, pages) == expected


@pytest.mark.parametrize("first_tag", ["h1", "p"])
def test_keeps_paragraphs_shared_across_article_versions(first_tag):
    versions = [
        ["title", line("a", 30), line("b", 30), f"{line('c', 40)} {i}"]
        for i in range(6)
    ]
    pages = [
        f"<article><{first_tag}>{'<p>'.join(blocks)}</article>" for blocks in versions
    ]
    assert [
        text.split("\n\n") for text in SiteExtractor(pages).main_texts()
    ] == versions


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = rows(pq.read_table(f"{sample_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    ]
    assert rows(page_texts(spark, sample_dir).drop("n_chars")) == expected
