import numpy as np
import pytest

from cutline.llm.decision_tree import Tree
from cutline.llm.html_blocks import extract_text_blocks
from cutline.llm.main_text import MainTextExtractor
from cutline.llm.page_layouts import generate_labelled_pages
from tests.compare import get_physical_plan
from tests.llm.corpora import PAGES_SCHEMA, documents, generate_text

FIRST, SECOND, REMARK = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
ARTICLE_TEXT = f"Harbour reopens\n{FIRST}\nYes.\n{SECOND}"
LINKS = "<ul><li><a href=/>Home</a><li><a href='/a>b'>World news</a></ul>"

# Synthetic pages that contain the same article in different layouts.
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Example</h1></header><nav>{LINKS}</nav>
        <main><article>{ARTICLE_HTML}<aside>{REMARK}</aside><footer>Filed under ports</footer></article>
        <section id="comments"><article><p>{REMARK} {REMARK} {REMARK}</p></article></section></main>
        <form><label>Your address</label><input><button>Send</button></form>""",
    "class names": f"""<body class="has-sidebar"><div id="cookie-notice"><p>{REMARK}</p></div>
        <div class="post tag-social">{ARTICLE_HTML}<div class="ad-slot">Buy more things today</div></div>
        <div class="sidebar"><p>{REMARK}</p></div><div class="comment-list">{REMARK}</div>""",
    "anonymous": f"""<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><p>{REMARK}</p></div>
        <div>All rights reserved</div>""",
    "a div per paragraph": f"""<div>{LINKS}</div><div><h1>Harbour reopens</h1><div>{FIRST}</div>
        <div>Yes.</div><div>{SECOND}</div></div><div>All rights reserved</div>""",
    "line breaks": f"""<DIV>{LINKS}</DIV><DIV><H1>Harbour reopens</H1>{FIRST}<BR><BR>Yes.<BR>
        {SECOND}</DIV><DIV>All rights reserved</DIV>""",
    "a wrapper named like clutter": f"""<div class="sidebar-right"><div>{LINKS}</div>
        <div class="entry">{ARTICLE_HTML}</div><div id="sidebar">{REMARK}</div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><main>{ARTICLE_HTML}</main><p>{REMARK}</p></form>",
    "wrapped in a layout": f"""<div class="layout-sidebar"><nav>{LINKS}</nav>
        <article>{ARTICLE_HTML}</article><div><p>{REMARK}</p></div></div>""",
    "teasers": f"""<article>{ARTICLE_HTML}</article>
        <div><article><h2><a href=/x>Other story</a></h2><p>A line about it.</p></article></div>""",
    "headline in a header": f"""<article><header><h1>Harbour reopens</h1><p>By Staff</p></header>
        <section><p>{FIRST}</section><section><p>Yes.</section><div><p>{SECOND}</div></article>""",
}


@pytest.fixture(scope="module")
def extractor():
    return MainTextExtractor.pretrained()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(extractor, layout):
    assert extractor.texts([LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_uses_adjacent_blocks_when_page_has_no_containers(extractor):
    page = f"{LINKS}<h1>Harbour reopens</h1><p>{FIRST}<p>{SECOND}<p>Share this{LINKS}<p>Imprint"
    assert extractor.texts([page]) == [f"Harbour reopens\n{FIRST}\n{SECOND}"]


def test_precision_and_recall_on_held_out_layouts(extractor):
    pages, expected_texts = zip(*generate_labelled_pages(range(10_000, 10_150)))
    extracted_words = " ".join(extractor.texts(pages)).split()
    n_correct = extracted_words.count("article")
    assert n_correct > 0.98 * len(extracted_words) and n_correct > 0.98 * len(
        " ".join(expected_texts).split()
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a &amp;lt; &eacute;&#x21;&nbsp;\n b", ["a &lt; é! b"]),
        ("un<b>bro</b>ken <i>words</i><BR>next", ["unbroken words", "next"]),
        ('<title>t</title><script>x = "</p><p>y"</SCRIPT ><style>p{}</style>z', ["z"]),
        ("a<!-- <p>hidden</p> -->b<!-- never closed <p>c", ["ab"]),
        ('<p title="a > b" data-x=it\'s>1 < 2 <3', ["1 < 2 <3"]),
        (
            '<p hidden>a</p><p style="display: none">b</p><svg><text>c</text></svg><svg/>d',
            ["d"],
        ),
        ("</div></p>a<p><b>b<br><p>c</b></span><div", ["a", "b", "c"]),
    ],
)
def test_extracts_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


@pytest.mark.parametrize(
    "piece", ["<div>", "<a href='", "<!--", "</i>", "<script ", "<", "<b x="]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_text_blocks("<p>kept</p>" + piece * 100_000)[0].text == "kept"


def test_extract_handles_edge_case_rows(spark, extractor):
    long_text = generate_text(9, 60_000)
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", f"<nav>{LINKS}</nav><article></article><footer>{REMARK}</footer>", ""),
        (None, "u", LAYOUTS["semantic"], ARTICLE_TEXT),
        (None, "u", LAYOUTS["semantic"], ARTICLE_TEXT),
        (4, "u", f"<article><p>{long_text.replace('\n', '<p>')}", long_text),
    ]
    extracted_df = extractor.extract(
        documents(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert list(map(tuple, extracted_df.collect())) == [
        (*case[:2], case[3]) for case in cases
    ]
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extractor.extract(documents(spark, [], PAGES_SCHEMA)).count() == 0


def test_fit_learns_main_text_from_custom_labels(spark):
    examples = [(f"{LINKS}<p>{FIRST}", "Home\nWorld news")] * 20
    labelled_df = spark.createDataFrame(examples, ["html", "text"])
    assert MainTextExtractor.fit(labelled_df).texts([f"{LINKS}<p>{SECOND}"]) == [
        "Home\nWorld news"
    ]


def test_decision_tree_learns_conjunction():
    features = np.random.default_rng(0).integers(10, size=(2000, 3)).astype(float)
    labels = (features[:, 0] > 2) & (features[:, 2] < 6)
    tree = Tree.fit(features[:1000], labels[:1000], max_depth=2, min_leaf_rows=5)
    assert (tree.predict(features[1000:]) == labels[1000:]).all()
