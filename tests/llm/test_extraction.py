"""Test main-text extraction on synthetic pages with various layouts and on the sample pages."""

import html
import random
import re
from os.path import commonprefix

import pytest

from pressgauge.llm import queries
from pressgauge.llm.element_names import BOILERPLATE_NAMES
from pressgauge.llm.extraction import extract_main_text, extract_page_text
from tests.llm.corpus import generate_text, table, add_conflicting_columns

FIRST_PARAGRAPH = "The council met on Monday, and after a long debate it approved the bridge. Work starts in May."
SECOND_PARAGRAPH = "Residents, who had waited for years, welcomed the news. Some doubt the budget, however."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><ul><li>Steel<li>Labour</ul><p>Yes.<p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = "\n".join(
    ["A bridge", FIRST_PARAGRAPH, "Costs", "Steel", "Labour", "Yes.", SECOND_PARAGRAPH]
)
LINK_LIST_HTML = (
    "<ul>" + "<li><a href=/x>Another story, with a long title.</a></li>" * 20 + "</ul>"
)
READER_COMMENT = "I have read this twice, and I do not agree at all. Sorry."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Daily</h1></header><nav>{LINK_LIST_HTML}</nav><main><article><header><h1>A bridge</h1>
        </header><div class=body>{ARTICLE_HTML}<aside>{READER_COMMENT}</aside></div><footer>Filed under roads.</footer></article>
        <section id=comments><article><p>{READER_COMMENT * 30}</p></article></section></main><form><p>{READER_COMMENT}</form>""",
    "class names": f"""<div class=cookieBanner><p>{READER_COMMENT}</p></div><div class="page has-sidebar"><div class=post>
        <h1>A bridge</h1><div class=ad-slot>{READER_COMMENT}</div>{ARTICLE_HTML}</div><div class=sidebar>{READER_COMMENT * 9}</div></div>""",
    "no hints at all": f"""<div class=a>{LINK_LIST_HTML}</div><div class=b>We use small files. Agreed?</div><div class=c>
        <h1>A bridge</h1><div class=d>{ARTICLE_HTML}</div></div><div class=e>{f"<div class=f><p>{READER_COMMENT}</div>" * 25}</div>""",
    "no names at all": f"""<body><div><div>{LINK_LIST_HTML}</div><div><p>We use small files. Agreed?</div><div><h1>A bridge</h1>
        {ARTICLE_HTML}</div><div><h2>About</h2><p>{READER_COMMENT}</div><div>{f"<div><p>Kim<p>{READER_COMMENT}</div>" * 6}</div></div>""",
    "a div per paragraph": f"""<div>{"".join(f"<div>{line}</div>" for line in EXPECTED_TEXT.splitlines())}</div>
        <div>{READER_COMMENT}</div>""",
    "a layout table": f"""<table><tr><td>Daily<tr><td>{LINK_LIST_HTML}<td><h1>A bridge</h1>{ARTICLE_HTML}<td><p>{READER_COMMENT}
        <tr><td>All rights reserved.</table>""",
    "unnamed comments in main": f"""<main><article><h1>A bridge</h1>{ARTICLE_HTML}<article><p>{READER_COMMENT}</article></article>
        <section>{f"<div class=f><p>{READER_COMMENT}</div>" * 9}</section></main>""",
    "a form around the page": f"<form><nav>{LINK_LIST_HTML}</nav><article><h1>A bridge</h1>{ARTICLE_HTML}</article></form>",
    "a form around unmarked content": f"<form><div class=menu>{LINK_LIST_HTML}</div><div><h1>A bridge</h1>{ARTICLE_HTML}</div></form>",
    "a wrapper named like furniture": f"""<div class=layout-sidebar><div class=content><h1>A bridge</h1>{ARTICLE_HTML}</div>
        <div class=sidebar><h1>About</h1><p>{READER_COMMENT * 9}</div></div>""",
    "a header in an unmarked post": f"""<header><h1>Daily</h1></header><div class=post><header><h1>A bridge</h1>
        </header>{ARTICLE_HTML}</div>""",
    "an entry header": f"""<div class=site-header>Daily</div><div><div class=entry-header><h1>A bridge</h1></div>
        <div class=entry-content>{ARTICLE_HTML}</div></div>""",
    "the site's name as the only h1": f"""<div id=page><header><h1>Daily</h1></header><div class=a><h2>A bridge</h2>
        {ARTICLE_HTML}</div></div>""",
    "names that differ only in digits": f"""<div class=col-8><h1>A bridge</h1>{ARTICLE_HTML}</div><div class=col-4>
        <p>{READER_COMMENT * 4}</div><div class=c17><p>{READER_COMMENT}</div>""",
    "long comments as nested articles": f"""<article><h1>A bridge</h1>{ARTICLE_HTML}<section><h2>2 Kommentare</h2>
        <p>{READER_COMMENT * 9}</section><article><p>{READER_COMMENT * 9}</article></article>""",
    "unnamed comments in a list": f"""<div class=a><h1>A bridge</h1>{ARTICLE_HTML}</div><div class=b><h2>Your views</h2>
        <ol>{f"<li><a href=/kim>Kim</a><p>{READER_COMMENT * 2}</li>" * 30}</ol></div>""",
    "teasers as the only articles": f"""<div class=a><h1>A bridge</h1>{ARTICLE_HTML}</div><div class=b>
        {f"<article><h3><a href=/x>Elsewhere</a></h3><p>{READER_COMMENT}</article>" * 5}</div>""",
    "a post in uneven parts": f"""<div class=post><h1>A bridge</h1><div class=lead><p>{FIRST_PARAGRAPH}</div><div class=ad>
        {READER_COMMENT}</div><div class=rest>{ARTICLE_HTML.partition("</p>")[2]}</div></div><div class=b>{READER_COMMENT}</div>""",
    "hidden and scripted": f"""<script>if (a<b) write("</p><p>{READER_COMMENT}")</script><!-- <p>{READER_COMMENT}</p> --><ARTICLE>
        <H1 title="a>b">A <b>bri</B>dge</h1><p hidden>{READER_COMMENT}<p style="display: none">{READER_COMMENT}</p>{ARTICLE_HTML}<p""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "topic",
    ["discussion", "related-work", "side-effects", "informed-consent", "advertising"],
)
def test_keeps_section_with_topic_as_id(topic):
    page = f"<article><h1>A bridge</h1>{ARTICLE_HTML}<section id={topic}><h2>More</h2><p>Few.</p></section></article>"
    assert extract_page_text(page) == f"{EXPECTED_TEXT}\nMore\nFew."


@pytest.mark.parametrize(
    "names", ["post topic-social-policy", "post social", "post comments-open"]
)
def test_keeps_article_with_topic_class_names(names):
    assert (
        extract_page_text(
            f"<div>{READER_COMMENT}</div><article class='{names}'><h2>A bridge</h2>{ARTICLE_HTML}</article>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "furniture",
    [
        f"<ol class=commentlist>{f'<li><p>{READER_COMMENT * 9}</li>' * 5}</ol>",
        f"<div class=adsbox>{READER_COMMENT}</div>",
        "<span class=ad-label>Advertisement</span>",
        f"<div class=related-posts><h3>Read on</h3>{LINK_LIST_HTML}</div>",
        f"<div class=more>{LINK_LIST_HTML}</div>",
        "<ul class=share-buttons><li><a href=/s>Pass it on</a></ul>",
    ],
    ids=lambda boilerplate: boilerplate[:24],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        extract_page_text(
            f"<article><h1>A bridge</h1>{ARTICLE_HTML}{furniture}</article>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_inline_text_with_boilerplate_classes_and_links_in_lists_and_tables(
    wrapper,
):
    sentence = "<p>Shares closed at <span class=share-price>41</span> <b class=ad>on</b> Monday.</p>"
    links_html = "<ol><li><a href=/a>The plan</a></ol><table><tr><td><a href=/b>North bank</a><td>2</table>"
    page = f"<div>{LINK_LIST_HTML}</div><{wrapper}><h1>A bridge</h1>{ARTICLE_HTML}{sentence}{links_html}</{wrapper}>"
    assert (
        extract_page_text(page)
        == f"{EXPECTED_TEXT}\nShares closed at 41 on Monday.\nThe plan\nNorth bank\n2"
    )


@pytest.mark.parametrize("name", sorted(BOILERPLATE_NAMES))
def test_high_text_ratios_override_boilerplate_class_name(name):
    page = f"<div class=a><p>Hello.</div><div class={name}>{f'<p>{FIRST_PARAGRAPH}' * 40}</div>"
    assert extract_page_text(page) == "\n".join([FIRST_PARAGRAPH] * 40)


def test_keeps_all_tag_paths_with_tied_scores():
    assert (
        extract_page_text(
            f"<div class=a><p>{FIRST_PARAGRAPH}</div><div class=b><p>{FIRST_PARAGRAPH}</div>"
        )
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )


def generate_html_tree(rng: random.Random, path: str, paragraphs: list[tuple]) -> str:
    """Generate nested divs with one-letter classes, appending each (path, container, text) to `paragraphs`."""
    container, markup = object(), ""
    for _ in range(rng.randint(1, 4)):
        if len(path) < 4 and rng.random() < 0.6:
            class_name = rng.choice("abc")
            markup += f"<div class={class_name}>{generate_html_tree(rng, path + class_name, paragraphs)}</div>"
        else:
            paragraphs.append(
                (
                    path,
                    container,
                    generate_text(rng, rng.choice([1, 5, 60])).replace("\n", " "),
                )
            )
            markup += f"<p>{paragraphs[-1][2]}</p>"
    return markup


def reference_select_paragraphs(paragraphs: list[tuple]) -> list[str]:
    def compute_ratio(path: str, metric) -> float:
        containers, texts = zip(
            *(
                (container, text)
                for paragraph_path, container, text in paragraphs
                if paragraph_path == path
            )
        )
        return sum(map(metric, texts)) / len(set(containers))

    def compute_smoothed_ratio(path: str, metric) -> float:
        distances = {
            other: len(path) + len(other) - 2 * len(commonprefix([path, other]))
            for other in paths
        }
        return sum(
            compute_ratio(other, metric) * 0.25 ** distances[other] for other in paths
        )

    def score_punctuation(text: str) -> int:
        return 1 + text.count(".") + text.count(",")

    paths = {path for path, _, _ in paragraphs}
    scores = {
        path: (
            compute_smoothed_ratio(path, len)
            * compute_smoothed_ratio(path, score_punctuation)
        )
        ** 0.5
        for path in paths
    }
    return [
        text for path, _, text in paragraphs if scores[path] >= max(scores.values()) / 2
    ]


def test_ratios_smoothing_and_threshold_match_reference_on_random_trees():
    rng, num_dropped = random.Random(1), 0
    for _ in range(200):
        paragraphs = []
        page = generate_html_tree(rng, "", paragraphs)
        assert extract_page_text(page).splitlines() == reference_select_paragraphs(
            paragraphs
        )
        num_dropped += len(paragraphs) - len(extract_page_text(page).splitlines())
    assert num_dropped > 500


def test_comments_subheading_does_not_truncate_article():
    page = f"<div><h1>A bridge</h1><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}</div>"
    assert extract_page_text(page) == "\n".join(
        ["A bridge", FIRST_PARAGRAPH, "Comments", SECOND_PARAGRAPH]
    )


def test_summary_next_to_headline_does_not_replace_article_element():
    page = f"<main><div class=hero><h1>A bridge</h1><p>{READER_COMMENT * 3}</div><article>{ARTICLE_HTML}</article></main>"
    assert extract_page_text(page).endswith(EXPECTED_TEXT.removeprefix("A bridge"))


def test_malformed_html_yields_words_in_page_order_without_duplicates():
    tags = "a article body div form h1 h2 header li main nav p section span table td".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=post>", "<{} id=ad>")
    ]
    rng = random.Random(1)
    for _ in range(2000):
        sampled_fragments = rng.choices(
            [*fragments, "<div><h2>Comments</h2>"], k=rng.randint(0, 40)
        )
        page = "".join(
            fragment + rng.choice(["", f" w{index} "])
            for index, fragment in enumerate(sampled_fragments)
        )
        word_indices = [
            int(index) for index in re.findall("w([0-9]+)", extract_page_text(page))
        ]
        assert word_indices == sorted(set(word_indices))


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = f"<p> a&amp;lt;b \n\t&eacute;&#233;&#xE9; 1 < 2 <br>next &#{'9' * 5000};</p>"
    assert extract_page_text(page) == "a&lt;b ééé 1 < 2\nnext �"


def test_parses_long_deeply_nested_and_malformed_pages_without_truncation():
    assert (
        extract_page_text("<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000).count("\n")
        == 19_999
    )
    assert extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract_page_text(FIRST_PARAGRAPH + "<a " * 50_000) == FIRST_PARAGRAPH


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    html_values = [None, "", "<nav>Home</nav>", "plain", "plain"]
    pages = add_conflicting_columns(
        table(spark, "html string, text int", [(markup, 1) for markup in html_values])
    )
    extracted_df = extract_main_text(pages)
    assert extracted_df.columns == pages.columns
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        "plain",
        "plain",
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_article_element_text_from_sample_pages(spark, data_dir):
    extracted_by_id = {
        row.page_id: row for row in queries.main_texts(spark, data_dir).collect()
    }
    for page in queries.read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(extracted_by_id[page.page_id]) == (
            page.page_id,
            page.url,
            expected,
            len(expected),
        )
