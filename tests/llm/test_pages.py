"""Main texts of web pages: given pages, unseen layouts, and broken markup."""

import html
import itertools
import re

import numpy as np
import pytest

from tillroll.llm import pages, queries
from tillroll.llm.page_examples import labelled_pages


@pytest.fixture(scope="module")
def model():
    return pages.train(labelled_pages())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_given_pages_give_their_article(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    given = {}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search("<article>(.*?)</article>", r["html"] or "", re.S)
        given[r["page_id"]] = " ".join(html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article[1]))).split()) if article else ""
    rows = queries.page_texts(spark, folder).collect()
    assert {r["page_id"]: r["text"] for r in rows} == given and all(r["n_chars"] == len(r["text"]) for r in rows)


def test_unseen_layouts(model):
    tree = pages.Tree()
    for page in labelled_pages(300, seed=7):
        tree.add(page)
    content = model.marginals(tree, model.inputs(tree))[0] > 0.5
    assert np.mean([content[node] == tree.labels[node] for node, _ in tree.texts]) > 0.99


def test_messages_give_the_marginals_of_counting_all_states(model):
    tree = pages.Tree()
    tree.add('<div class="menu">one<p>two</p></div><article>three<div class="comments">four</div></article>')
    score = np.zeros(len(tree.parents))
    for node, feature, value in zip(*model.inputs(tree)):
        score[node] += model.weights[feature] * value
    total, content = 0.0, np.zeros(len(score))
    for states in itertools.product([0, 1], repeat=len(score)):
        weight = np.exp(score @ states + sum(model.edges[states[p], s] for p, s in zip(tree.parents, states) if p >= 0))
        total, content = total + weight, content + weight * np.array(states)
    assert model.marginals(tree, model.inputs(tree))[0] == pytest.approx(content / total)


# Made-up pages with broken or unusual markup, and the text wanted.
ODD_PAGES = {
    None: "", "": "", "no markup &amp; 1 < 2": "no markup & 1 < 2", "<p>one<p>two<b>bold</b>er<br>line\n\n \tend": "one twobolder line end",
    "<body><script>if (a < b) '</p>'</script><p>a</p><!-- <p>no</p> --><style>p{}": "a", "<article><p title='a > b'>in &#233;&eacute;&nbsp;x</p></article><footer>no</footer>": "in éé x",
    "<ARTICLE><P>Upper</P></ARTICLE><NAV><A HREF=x>no</A></NAV>": "Upper", "</div></p><p>closed too often</p></body></html>": "closed too often",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>": "a b c d", "<p \"odd' quote>text</p>": "text", "<nav>only a menu</nav>": "",
    "<article><p>story</p><section id='comments'><p>first!</p></section></article>": "story", "<div>" * 40 + "deep": "deep"}


def test_odd_pages(spark, model):
    assert pages.main_texts(list(ODD_PAGES), model) == list(ODD_PAGES.values())
    assert len(pages.main_texts(["<div>" * 20_000 + "very deep"], model)) == 1
    table = spark.createDataFrame([(h, "old", 1) for h in ODD_PAGES], "html string, text string, n_chars int")
    assert {r["html"]: r["text"] for r in pages.extract_text(table, model).collect()} == ODD_PAGES
    assert pages.extract_text(table.where("false"), model).collect() == []
