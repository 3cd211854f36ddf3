from itertools import product

import pytest

from repostlens.llm.labelled_pages import BODIES, labelled_pages
from repostlens.llm.pages import leaf_blocks, main_text, train_blocks


@pytest.fixture(scope="module")
def model():
    return train_blocks(labelled_pages())


def share_wrong(model, pages):
    wrong = total = 0
    for page, main in pages:
        blocks = leaf_blocks(page)
        wrong += sum((text in main) != label for (text, _), label in zip(blocks, model.labels(blocks)))
        total += len(blocks)
    return wrong / total


def test_held_out_pages(model):
    assert share_wrong(model, labelled_pages(100, seed=77)) < 0.01


@pytest.mark.parametrize("fold", range(3))
def test_held_out_layouts(fold):
    held_out = BODIES[fold::3]
    model = train_blocks(labelled_pages(bodies=[body for body in BODIES if body not in held_out]))
    assert share_wrong(model, labelled_pages(200, seed=9, bodies=held_out)) < 0.05


# Made up for the test: pages in the style of blogs, plain pages, wikis and old table layouts.
@pytest.mark.parametrize("page", [
    "<div class='topbar'><a href=/>Home</a></div><div class='post-body'>{}</div><div class='side'><h3>Tags</h3><a href=/x>x</a></div>",
    "<ul><li><a href=/>Home</a></li><li><a href=/b>Blog</a></li></ul>{}",
    "<div id='navigation'><ul><li><a href=/>Home</a></li></ul></div><div id='bodyContent'><div class='output'>{}</div></div>"
    "<div id='footer'><p>Text is available under a licence.</p></div>",
    "<table><tr><td><a href=/>Home</a><br><a href=/n>News</a></td><td>{}</td></tr></table>"])
def test_pages_without_an_article_element(model, page):
    text = ["Bridge", "The council met on Tuesday to discuss the bridge. " * 4 + "It will be built.", "Work starts in May.", "All agreed."]
    blocks = leaf_blocks(page.format("<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*text)))
    assert [found for (found, _), main in zip(blocks, model.labels(blocks)) if main] == text


def test_most_likely_labels(model):
    """The labels score as high as the best of all label sequences."""
    def score(blocks, labels):
        evidence = sum(model.weights.get(f, 0.0) for (_, features), main in zip(blocks, labels) if main for f in features)
        return evidence + sum(model.change[int(a), int(b)] for a, b in zip(labels, labels[1:]))

    for page, _ in labelled_pages(40, seed=3):
        blocks = leaf_blocks(page)[-9:]
        best = max(score(blocks, labels) for labels in product([False, True], repeat=len(blocks)))
        assert score(blocks, model.labels(blocks)) == pytest.approx(best)


def test_page(spark, model):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie notice"><p>We use cookies.</p></div><!-- <p>no</p> -->
      <article><h1>Fish &amp;\n chips</h1><p>One<b>t</b>wo &#233;&nbsp; x.<br><p>Short<script>var a="</p>";</script> end.</p></article>
      <section class="comments"><p>First!</p></section><footer>&copy; me</footer></body>"""
    rows = [(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<p" * 1000, "old"), (5, "<nav>" + "<b>x" * 50_000, "old")]
    found = main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model)
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "Fish & chips Onetwo é x. Short end."
    assert texts[2] == texts[3] == "" and len(texts) == 5
    assert main_text(found.limit(0), model).count() == 0


@pytest.mark.parametrize("element", [
    "<svg-icon name=x></svg-icon>", "<title-bar>Home</title-bar>", "<svg/>", "<svg class='a>b' />", "<SVG\nwidth=1 />",
    '<script src="a.js"/>', "<script src=/a/>var a = 1;</script>", "<svg><path d=''/><title>Icon</title></svg>"])
def test_text_after_an_element_without_text_is_kept(element):
    page = f"<body>{element}<article><p>First.</p>{element}<p>Last.</p></article></body>"
    assert [text for text, _ in leaf_blocks(page) if text != "Home"] == ["First.", "Last."]
