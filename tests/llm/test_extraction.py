from itertools import product
from random import Random

import numpy as np
import pytest

from hemicycle.llm.extraction import extract_main_text, fit_extractor
from hemicycle.llm.page_tree import parse_page
from hemicycle.llm.queries import main_texts
from hemicycle.llm.tree_model import Forest, Tree
from tests.llm.support import prose, with_conflicting_columns
from tests.support import rows_of


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate an HTML page and its main text. Only the container distinguishes comments from the article."""
    random = Random(seed)

    def make_paragraphs() -> list[str]:
        return [
            prose(random, random.randint(2, 80)) for _ in range(random.randint(1, 6))
        ]

    article = make_paragraphs()
    parts = [
        f"<nav><a href='/'>{prose(random, 2)}</a></nav>",
        f"<div class='story'><p>{'<p>'.join(article)}<div class='ad'>{prose(random, 9)}</div></div>",
        f"<div class='comments'><p>{'<p>'.join(make_paragraphs())}</div>",
    ]
    if seed % 2:
        css_class = random.choice(["", "post", "post comments-open"])
        parts[1] = f"<article class='{css_class}'><p>{'<p>'.join(article)}</article>"
    template = random.choice(
        ["{}", "<form>{}</form>", "<div class='layout has-sidebar'>{}</div>"]
    )
    body = "".join(random.sample(parts, 3)) if seed % 5 else parts[1]
    return template.format(body), "\n\n".join(article)


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(made_up_page, range(80)), (None, None), ("<nav>menu</nav>", None)]
    return fit_extractor(spark.createDataFrame(pages, "html string, main_text string"))


def run_extraction(spark, model, pages: list[str]) -> list[tuple]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(pages), "n int, html string"), "text"
    )
    return rows_of(extract_main_text(pages_df, model), "n", "text", "n_chars")


def test_sum_product_matches_brute_force():
    trees = [
        Tree([-1, 0, 1, 1, 0], [0, 1, 2, 2, 1], [[]] * 5),
        Tree([-1, 0], [0, 1], [[]] * 2),
    ]
    forest = Forest(trees, {})
    potentials = np.random.default_rng(0).normal(size=(7, 3, 3))
    expected = np.zeros_like(potentials)
    for states in product(range(3), repeat=7):
        indices = range(7), np.array([*states, 0])[forest.parents], states
        expected[indices] += np.exp(potentials[indices].sum())
    pair_marginals, log_partition = forest.sum_product(potentials)
    assert log_partition == pytest.approx(np.log(expected[0].sum()))
    assert pair_marginals == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p> a\n <b>b</b>c &amp;&#x41;&eacute; <p>d<br>e<br> <br>f",
            ["a bc &Aé", "d e", "f"],
        ),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x", ["x"]),
        (
            "<div>a<div hidden>b<p>c</div><i style='display: none'>d</i>e</div>",
            ["a", "e"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul></div></p>d &am", ["a", "b", "c", "d &am"]),
        (
            "<b><p>a</b> b</p><table><tr><td>c<td>d<tr><th>e</table>",
            ["a b", "c", "d", "e"],
        ),
        (
            f"\N{ZERO WIDTH NO-BREAK SPACE}<![odd[ x ]]>a < b &#{'9' * 5000};<a href='",
            ["a < b �"],
        ),
        (
            "<p hidden>x<p>a<p>b<span hidden>y<p>c<button><p>z</button>d",
            ["a", "b", "cd"],
        ),
        ("<ul><li hidden>x<ul><li>y</ul><li>a<li hidden><p>z<li>b</ul>", ["a", "b"]),
    ],
    ids="text not_text hidden lists misnested broken hidden_paragraphs hidden_items".split(),
)
def test_parses_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_handles_omitted_end_tags():
    nodes = parse_page("<article><p><b>one<p>two<ul><li>a<li>b</ul></article>")
    assert [node.depth for node in nodes if node.text] == [3, 3, 4, 4]


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages, texts = zip(*map(made_up_page, [*range(100, 150), 100]))
    assert run_extraction(spark, model, pages) == [
        (n, text, len(text)) for n, text in enumerate(texts)
    ]


def test_query_extracts_articles_regardless_of_surrounding_markup(spark, tmp_path):
    paragraphs = "<p>The first paragraph.</p><p>And the second.</p>"
    pages = [
        f"<form><article>{paragraphs}</article></form>",
        f"<div class='layout has-sidebar'><article class='post comments-open'>{paragraphs}",
        f"<article><p hidden>x{paragraphs}</article>",
        "<article><p>Hello world.</p></article>",
    ]
    pages_df = spark.createDataFrame(enumerate(pages), "page_id long, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    labelled_df = spark.createDataFrame(
        map(made_up_page, range(80)), ["html", "main_text"]
    )
    actual = rows_of(main_texts(spark, str(tmp_path), labelled_df), "page_id", "text")
    article_text = "The first paragraph.\n\nAnd the second."
    assert actual == list(
        enumerate([article_text, article_text, article_text, "Hello world."])
    )


def test_empty_long_and_deeply_nested_pages(spark, model):
    paragraphs = [f"paragraph {number} 🦜" for number in range(20_000)]
    long_page = f"<div class='story'><p>{'<p>'.join(paragraphs)}"
    actual = run_extraction(
        spark, model, [None, "", "<p> </p>", long_page, "<div>" * 5000]
    )
    assert [text for _, text, _ in actual] == ["", "", "", "\n\n".join(paragraphs), ""]
    assert run_extraction(spark, model, []) == []


def test_untrained_model_extracts_no_text(spark):
    untrained = fit_extractor(
        spark.createDataFrame([], "html string, main_text string")
    )
    assert run_extraction(spark, untrained, ["<p>text"]) == [(0, "", 0)]
