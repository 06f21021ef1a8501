import numpy as np
import pyarrow as pa
import pytest

from sparseatoms.llm.extraction import extract_main_text, standard_labeller
from sparseatoms.llm.extraction.blocks import extract_leaf_blocks
from sparseatoms.llm.extraction.extract import main_texts
from sparseatoms.llm.extraction.layouts import generate_synthetic_pages
from sparseatoms.llm.extraction.lstm import BiLstmPass
from sparseatoms.llm.extraction.page import Page
from sparseatoms.plans.arrow import report_table
from tests.llm.sites import HELD_OUT_SITES, labelled
from tests.llm.support import collect_sorted, make_prose, with_conflicting_columns

BLOCKS = [
    "A title",
    make_prose(1, 60),
    make_prose(2, 45),
    "A heading",
    make_prose(3, 4),
    make_prose(4, 80),
]
ARTICLE_TEMPLATE = (
    "<h1>{}</h1><p>{}</p><p>{}</p>{{ad}}<h2>{}</h2><p>{}</p><p>{}</p>".format(*BLOCKS)
)
ARTICLE_WITHOUT_AD = ARTICLE_TEMPLATE.format(ad="")
TITLE = ARTICLE_WITHOUT_AD[: ARTICLE_WITHOUT_AD.index("<p>")]
TEXT = ARTICLE_WITHOUT_AD[ARTICLE_WITHOUT_AD.index("<p>") :]
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/">{make_prose(k, 2)[:-1]}</a></li>' for k in range(5))
    + "</ul>"
)
ASIDE = make_prose(5, 14)
REMARK = make_prose(6, 70)

# These sites are synthetic test data.
SITES = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>"
    + ARTICLE_TEMPLATE.format(ad=f'<div class="advert">{ASIDE}</div>')
    + f'</article><section id="comments"><article class="comment"><p>{REMARK}</p></article>'
    f"</section></main><aside><p>{REMARK}</p></aside><footer><p>{ASIDE}</p></footer>",
    "named": f'<div id="cookieNotice"><p>{ASIDE}</p><button>OK</button></div>'
    f'<div class="top-menu">{LINKS}</div><div class="col-8"><div class="postBody">'
    + ARTICLE_TEMPLATE.format(ad=f'<div class="sponsored-box"><p>{ASIDE}</p></div>')
    + f'</div><div class="comment-list"><div><p>{REMARK}</p></div></div></div>'
    f'<div id="sidebar"><h3>More</h3><p>{ASIDE}</p></div><div id="footer">{ASIDE}</div>',
    "nameless": f'<div class="q1">{LINKS}</div><div class="q2">{ARTICLE_TEMPLATE.format(ad="")}</div>'
    f'<div class="q3">{LINKS}</div><form><label>Your email</label><input></form>'
    '<div class="q4">Copyright 2020 Example. All rights reserved.</div>',
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_TEMPLATE.format(ad='')}<tr><td>"
    '<a href="/">Home</a> | <a href="/terms">Terms</a></table>',
    "misleading": f'<div class="page has-sidebar"><nav>{LINKS}</nav><div class="z9 tag-ads">'
    f'{ARTICLE_TEMPLATE.format(ad="")}</div><div class="sidebar">{REMARK}</div></div>',
    "bare": ARTICLE_WITHOUT_AD,
    "wrapper named sidebar": f'<div class="layout sidebar-right"><article>{ARTICLE_WITHOUT_AD}</article></div>',
    "article named comments": f'<article class="post comments-open">{ARTICLE_WITHOUT_AD}</article>',
    "title in a header": f'<article><header class="entry-header">{TITLE}</header>{TEXT}</article>',
    "body named ads": f'<article>{TITLE}<div class="article-body has-ads">{TEXT}</div></article>',
    "title below the site's": '<header><h1>Site</h1></header><article class="post comments-open">'
    f'{ARTICLE_WITHOUT_AD.replace("h1>", "h2>")}</article>',
    "comments like a section": f'<article>{ARTICLE_WITHOUT_AD}<section id="comments"><h2>Comments</h2>'
    f"<p>{REMARK}</p></section></article>",
    "linked title": f'<article><h1><a href="/a">{BLOCKS[0]}</a></h1>{TEXT}</article>',
}
for name in ("discussion", "related-work", "side-effects"):
    sectioned = ARTICLE_WITHOUT_AD.replace("<h2>", f'<section id="{name}"><h2>')
    SITES[f"section {name}"] = f"<article>{sectioned}</section></article>"
for name in ("commentlist", "kommentare"):
    remarks = (
        f'<div class="{name}"><div><p>{REMARK}</p></div><div><p>{ASIDE}</p></div></div>'
    )
    SITES[f"{name} after"] = f"<article>{ARTICLE_WITHOUT_AD}</article>{remarks}"
    SITES[f"{name} within"] = f'<div class="post">{ARTICLE_WITHOUT_AD}{remarks}</div>'
for name in list(SITES)[5:]:
    SITES[f"{name}, framed"] = (
        f"<nav>{LINKS}</nav>{SITES[name]}<footer>{ASIDE}</footer>"
    )
for name in ("semantic", "named", "bare"):
    SITES[f"{name}, in a form"] = f'<form id="aspnetForm">{SITES[name]}</form>'


@pytest.fixture(scope="module")
def labeller():
    return standard_labeller()


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p>f</p>g", ["a bc d e", "f", "g"]),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#xE9; &nosuch; a < b",
            ["<b> &amp; éé &nosuch; a < b"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a>b" data-x=\'<p>\'>c</p><p hidden>d<div style="display: none">e</div>',
            ["c"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></b>d<svg><text>e</text></svg>",
            [*"abcd"],
        ),
        ("<p> </p><p>&nbsp;</p>a<script>never closed", ["a"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
        (
            "<b>a " * 50_000 + "<p>" + "</b>b" * 50_000,
            [" ".join("a" * 50_000), "b" * 50_000],
        ),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=range(9),
)
def test_extract_leaf_blocks_handles_html_edge_cases(html, expected):
    assert [block.text for block in extract_leaf_blocks(html)] == expected


def test_lstm_states_match_reference_loop():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    input_weights, recurrent_weights, inputs = (
        rng.normal(size=shape) for shape in [(2, 3, 8), (2, 2, 8), (7, 3)]
    )
    expected = np.zeros((7, 2, 2))
    for sequence in np.split(np.arange(7), np.cumsum(lengths)):
        for direction, timesteps in enumerate([sequence, sequence[::-1]]):
            hidden = cell = np.zeros(2)
            for t in timesteps:
                preactivations = (
                    inputs[t] @ input_weights[direction]
                    + hidden @ recurrent_weights[direction]
                )
                input_gate, forget_gate, output_gate = 1 / (
                    1 + np.exp(-preactivations[:6].reshape(3, 2))
                )
                cell = forget_gate * cell + input_gate * np.tanh(preactivations[6:])
                expected[t, direction] = hidden = output_gate * np.tanh(cell)
    states = BiLstmPass(input_weights, recurrent_weights, inputs, lengths).states
    assert states == pytest.approx(expected.reshape(7, 4))


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    arrays = [rng.normal(size=shape) for shape in [(2, 3, 8), (2, 2, 8), (7, 3)]]
    state_gradients = rng.normal(size=(7, 4))
    for k, gradient in enumerate(
        BiLstmPass(*arrays, lengths).gradients(state_gradients)
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        states_plus, states_minus = (
            BiLstmPass(
                *arrays[:k], arrays[k] + sign * step, *arrays[k + 1 :], lengths
            ).states
            for sign in (1, -1)
        )
        assert np.vdot(
            states_plus - states_minus, state_gradients
        ) / 2 == pytest.approx(np.vdot(gradient, step))


def test_block_label_accuracy_on_unseen_synthetic_pages(labeller):
    examples = [
        (Page(html), main_text.split("\n\n"))
        for html, main_text in generate_synthetic_pages(300, seed=99)
    ]
    labels = [
        text in main_blocks for page, main_blocks in examples for text in page.texts
    ]
    assert (
        np.mean((labeller.scores([page for page, _ in examples]) > 0) == labels) > 0.99
    )


@pytest.mark.parametrize("site", SITES)
def test_extracts_only_main_content(labeller, site):
    assert (
        main_texts(labeller, pa.array([SITES[site]]))[0].as_py().split("\n\n") == BLOCKS
    )


@pytest.mark.parametrize("site", ["semantic", "named", "misleading"])
def test_extraction_is_independent_of_nesting_depth(labeller, site):
    pages = pa.array(["<div>" * depth + SITES[site] for depth in (10, 260, 5_000)])
    assert main_texts(labeller, pages).to_pylist() == ["\n\n".join(BLOCKS)] * 3


def test_recall_and_precision_on_held_out_sites(labeller):
    pages, page_labels = zip(*map(labelled, HELD_OUT_SITES), strict=True)
    predictions = labeller.scores(list(map(Page, pages))) > 0
    labels = np.concatenate(page_labels)
    assert predictions[labels].mean() >= 0.9 and labels[predictions].mean() >= 0.8


def test_scores_use_bidirectional_context_within_page_only(labeller):
    block_html = "<div>kako mina</div>"
    article = ARTICLE_TEMPLATE.format(ad="")
    pages = [
        Page(html)
        for html in (block_html, block_html + LINKS, LINKS + block_html, article)
    ]
    isolated, before_menu, after_menu = (labeller.scores([page]) for page in pages[:3])
    assert len({isolated[0], before_menu[0], after_menu[-1]}) == 3
    assert labeller.scores(pages[::-1])[-1] == pytest.approx(isolated[0], rel=1e-4)


def test_handles_edge_case_pages_conflicting_columns_and_empty_input(spark, labeller):
    paragraphs = [make_prose(k, 1 + k % 40) for k in range(5_000)]
    html_docs = [None, "", f"<nav>{LINKS}</nav>", "<article><p>😀 Short."]
    html_docs.append("<article><p>" + "<p>".join(paragraphs))
    pages = report_table(
        spark, [*enumerate(html_docs), (0, None)], "page_id bigint, html string"
    )
    rows = collect_sorted(
        extract_main_text(with_conflicting_columns(pages, "text", "n_chars"), labeller),
        "page_id",
    )
    assert [row["text"] for row in rows] == [
        "",
        "",
        "",
        "",
        "😀 Short.",
        "\n\n".join(paragraphs),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert extract_main_text(pages.where("false"), labeller).isEmpty()
