"""Test main-text extraction on synthetic pages with known article text."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensefinder.llm import queries
from sensefinder.llm.html_extraction import extract_main_text
from sensefinder.llm.html_layout import parse_page_layout
from sensefinder.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
)
from tests.llm.samples import prose, with_conflicting_columns

LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>"
    for name in ("Home", "World news", "Sport", "Contact us")
)

TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1></header><nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1></header>"
        "{first}<aside><p>{aside}</p></aside>{rest}<footer>{aside}</footer></article>"
        "<section id='comments'><article><p>{comments}</p></article></section></main><footer>Imprint</footer>"
    ),
    "named": (
        "<div class='cookie-notice'><p>{aside}</p></div><div class='page has-sidebar'><div class='entry post-{number}'>"
        "<h1>{title}</h1>{first}<div class='adSlot'>{aside}</div>{rest}<form><p>Sign up<input></form></div>"
        "<div class='sidebar'><p>{comments}</p></div></div>"
    ),
    "opaque": (
        "<div class='c1'><ul>{links}</ul></div><div class='c2'><div class='c3'><h2>{title}</h2>{first}"
        "<div class='c4'>Our weekly letter is free.</div>{rest}<ul class='c5'>{links}</ul></div>"
        "<div class='c6'><p>{comments}</p></div></div><div class='c7'>{aside}</div>"
    ),
    "misnamed": "<div class='post comments-open'><h1>{title}</h1>{first}{rest}</div><div class='re'>{comments}</div>",
    "numbered": (
        "<div class='k100'><div class='k482 topic{number}x'>{title}{first}{rest}</div>"
        "<div class='k913'><p>{comments}</p></div><div class='k207'><p>{aside}</p></div></div>"
    ),
    "identified": (
        "<div id='9ad3'><div class='post-header'><h1>{title}</h1>{aside}</div>{first}{rest}</div>"
        "<div id='f07b'><p>{comments}</p></div>"
    ),
    "table": (
        "<form><table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{first}{rest}<td><p>{aside}"
        "<tr><td colspan=3>Imprint</table></form>"
    ),
    "sections": (
        "<div class='frame'><div class='story'><h1>{title}</h1><div class='part'>{first}</div>"
        "<div class='part'>{rest}</div></div><div class='talk'><div class='said'><p>{comments}</p></div></div></div>"
    ),
    "titled": "<div class='top'><h1>{title}</h1></div><div class='copy'>{first}{rest}</div><div><p>{comments}</div>",
    "advert free": "<article><h1>{title}</h1><div class='article-body ad-free'>{first}{rest}</div></article>",
    "open": "<div class='post comments-open'><h2>{title}</h2>{first}{rest}</div>",
    "widget": "<nav>{links}</nav><div class='widget'><h2>{title}</h2>{first}{rest}</div>",
    "scholarly": (
        "<article><h1>{title}</h1><section id='social-impact'>{first}</section>"
        "<section id='related-work'>{rest}</section></article>"
    ),
    "listed": "<article><h1>{title}</h1>{first}{rest}<ol class='commentlist'><li><p>So. {comments}</ol></article>",
    "nested": "<article><h1>{title}</h1>{first}{rest}<h2>Comments</h2><article><p>So. {comments}</article></article>",
    "headed": "<article><h1>{title}</h1>{first}{rest}<section><h3>2 comments</h3><p>{comments}</section></article>",
    "wrapped": "<article class='page'><article class='inner'><h1>{title}</h1>{first}{rest}</article></article>",
}


def extract_page_texts(spark, rows) -> list[tuple]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    extracted_rows = extract_main_text(pages_df).collect()
    assert all(row.n_chars == len(row.text) for row in extracted_rows)
    return sorted(((row.page_id, row.text) for row in extracted_rows), key=repr)


def make_page(
    rng: random.Random, template: str, page_id: int, comment_words: int
) -> tuple[str, str]:
    title, *paragraphs = prose(rng, 4), *(
        prose(rng, rng.randint(20, 40)) for _ in range(3)
    )
    first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
    fields = {
        "title": title,
        "first": first,
        "rest": "".join(rest),
        "aside": prose(rng, 12),
        "links": LINKS,
    }
    return template.format(
        **fields, number=page_id, comments=prose(rng, comment_words)
    ), "\n".join([title, *paragraphs])


@pytest.mark.parametrize("one_host", [False, True])
def test_host_consensus_selects_article_over_longer_comments(
    spark, configure, one_host
):
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", ROWS_PER_SALT_SETTING: "5"} if one_host else {}
    )
    rng, rows, expected = random.Random(1), [], []
    for name, template in TEMPLATES.items():
        for comment_words in (0, 10, 30, 2000):
            markup, article = make_page(rng, template, len(rows), comment_words)
            expected.append((len(rows), article))
            rows.append(
                (
                    len(rows),
                    f"https://{'all' if one_host else name}.example.org/{len(rows)}",
                    markup,
                )
            )
    assert extract_page_texts(spark, rows) == sorted(expected, key=repr)


def test_host_consensus_handles_short_empty_and_missing_articles(spark):
    rng = random.Random(3)
    bodies = [*(prose(rng, 60) for _ in range(5)), "Tiny.", ""]
    template = "<div class='m'><h1>A title of some length</h1><div class='b'><p>{}</p></div><div class='x'>{}</div></div>"
    pages = [template.format(body, prose(rng, 9)) for body in bodies] + [
        "<aside><div><p>Only a sidebar</div></aside>"
    ]
    expected = [f"A title of some length\n{body}" for body in bodies[:-1]] + ["", ""]
    assert extract_page_texts(
        spark, [(page_id, "//example.org", page) for page_id, page in enumerate(pages)]
    ) == [*enumerate(expected)]


def make_page_with_slots(title: str, **slots: list[str]) -> str:
    divs = (
        f"<div class='{name}'><p>{'<p>'.join(texts)}</div>"
        for name, texts in slots.items()
    )
    return f"<article><h1>{title}</h1>{''.join(divs)}</article>"


def test_preserves_bodies_of_near_duplicate_pages_on_same_host(spark):
    rng = random.Random(4)
    shared_paragraphs = [prose(rng, 30) for _ in range(20)]
    bodies_by_host = {
        "same": [shared_paragraphs] * 5 + [[prose(rng, 60)]],
        "edited": [[*shared_paragraphs, prose(rng, 30)] for _ in range(9)],
    }
    pages = [
        (host, prose(rng, 4), body)
        for host, bodies in bodies_by_host.items()
        for body in bodies
    ]
    rows = [
        (page_id, f"//{host}.example.org", make_page_with_slots(title, body=body))
        for page_id, (host, title, body) in enumerate(pages)
    ]
    expected = {
        page_id: "\n".join([title, *body])
        for page_id, (_, title, body) in enumerate(pages)
    }
    assert dict(extract_page_texts(spark, rows)) == expected


def test_only_text_repeated_across_unrelated_articles_is_boilerplate(spark):
    rng, rows, expected = random.Random(5), [], {}
    lead, body_words, boilerplate = (
        prose(rng, 15),
        prose(rng, 80).split(),
        "Our weekly letter is free.",
    )
    pages = [
        (lead, " ".join([*body_words[:i], "edited", *body_words[i + 1 :]]), boilerplate)
        for i in range(40)
    ]
    pages += [
        (prose(rng, 15), prose(rng, 80), note)
        for note in (boilerplate, boilerplate, "A note on this story alone.")
    ]
    for page_id, (lead, body, note) in enumerate(pages):
        rows.append(
            (
                page_id,
                "//example.org",
                make_page_with_slots(
                    f"Title {page_id}", lead=[lead], body=[body], note=[note]
                ),
            )
        )
        expected[page_id] = "\n".join(
            text
            for text in (f"Title {page_id}", lead, body, note)
            if text != boilerplate
        )
    assert dict(extract_page_texts(spark, rows)) == expected


def test_preserves_running_text_regardless_of_css_class(spark):
    rng = random.Random(6)
    step = "Heat the oven to 200 degrees."
    template = (
        "<article><h1>Title</h1><p>{0} <a class='glossary-popup'>a term</a> {1}</p><span class='ad'>Advert</span>"
        f"<p class='step'>{step}</p><p>{{2}}</p></article>"
    )
    page_parts = [[prose(rng, 30) for _ in range(3)] for _ in range(4)]
    expected = [
        (page_id, f"Title\n{first} a term {second}\n{step}\n{third}")
        for page_id, (first, second, third) in enumerate(page_parts)
    ]
    assert (
        extract_page_texts(
            spark,
            [
                (page_id, "//example.org", template.format(*parts))
                for page_id, parts in enumerate(page_parts)
            ],
        )
        == expected
    )


def test_host_consensus_corrects_page_level_boilerplate_misclassification(spark):
    rng, rows, expected = random.Random(7), [], {}
    template = "<article><p>{}</p><div class='promo'><p>{}</div><div class='alert'><p>{}</div><p>{}</p></article>"
    for page_id, (advert_words, warning_words) in enumerate(
        [(8, 150), (12, 120), (10, 200), (150, 8)]
    ):
        opening, advert, warning, ending = (
            prose(rng, num_words)
            for num_words in (250, advert_words, warning_words, 50)
        )
        rows.append(
            (
                page_id,
                "//example.org",
                template.format(opening, advert, warning, ending),
            )
        )
        expected[page_id] = "\n".join([opening, warning, ending])
    assert dict(extract_page_texts(spark, rows)) == expected


def test_single_page_host_falls_back_to_page_scores(spark):
    markup, article = make_page(
        random.Random(2), TEMPLATES["opaque"], 0, comment_words=2000
    )
    ((_, text),) = extract_page_texts(spark, [(1, "https://example.org/", markup)])
    assert text != article and len(text.split()) == 2000


def test_handles_edge_case_markup(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "Plain  text": "Plain text",
        "<p>a&amp;lt;b &#x1F33F;&nbsp;c\n\t d <b>e</b>f<br>g<p>h": "a&lt;b 🌿 c d ef\ng\nh",
        "<title>T</title><script>'</p>x'</script><style>p{}</style><p>kept<!-- no --> <span hidden>no</span>": "kept",
        "</div></b><article><p><i>open<p>tags</i> stay</article>after<p": "open\ntags stay",
        "<article><p>Long enough.<ul><li><a href=x>link</a><li>two</ul><p>x</article>": "Long enough.\nlink\ntwo\nx",
        "<pre>x = 1 <span class='comment'># one</span></pre>": "x = 1 # one",
        "<![if x]><P TITLE='a>b'>1 < 2 &#00000000065;<button>never closed": "1 < 2 A",
        "cut short" + "<a b='" * 50_000: "cut short",
        "<div>" * 3000 + "deep": "deep",
        "<p>line" * 30_000: "\n".join(["line"] * 30_000),
    }
    rows = [(page_id, None, markup) for page_id, markup in enumerate(cases)] + [
        (None, "not a url", "<p>twice")
    ] * 2
    assert extract_page_texts(spark, rows) == sorted(
        [*enumerate(cases.values()), *[(None, "twice")] * 2], key=repr
    )


TAGS = "a article b body br div form h1 header li nav p pre script svg table td textarea title tr".split()
TAG_SOUP_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{}/>", "<{} class=ad>", "<{} id hidden")
]
TAG_SOUP_FRAGMENTS += [
    *["some text "] * 30,
    "<!--",
    "-->",
    "<![x",
    "&#xD800;",
    "&#" + "9" * 5000,
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_arbitrary_tag_soup_parses_to_valid_layout(fragments):
    blocks, containers, boilerplate_candidates = parse_page_layout("".join(fragments))
    assert all(block["text"].encode() for block in blocks)
    assert all(
        0 <= element["first"] <= element["stop"] <= len(blocks)
        for element in containers + boilerplate_candidates
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == []


def test_pages_table_extraction_matches_article_elements(spark, small_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, small_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text
        for row in queries.page_articles(spark, small_dir).collect()
    } == expected
