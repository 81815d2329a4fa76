"""Labelled example pages to learn from: usual page layouts filled with made-up words.

An element with ``data-content="yes"`` or ``"no"`` labels itself and all that stands in it
up to the next such element.
"""

from __future__ import annotations

import random

#: Elements that hold an article, by tag and by class or id words.
CONTENT = ["article", "main", "div", "section", "div content", "div main content", "div post", "div post content", "div entry content", "div article",
           "section article body", "div story", "div story body", "div text", "div page content", "td content", "div blog post", "article post", "article entry", "section"]
#: Elements around an article that don't belong to it.
OTHER = ["nav", "header", "footer", "aside", "form", "button", "select", "fieldset", "label", "nav menu", "header site header", "footer site footer",
         "aside sidebar", "div sidebar", "div side bar", "div menu", "ul menu", "ul nav", "div nav", "div navbar", "div navigation", "div breadcrumb", "ul breadcrumbs", "div pagination", "div pager",
         "div header", "div footer", "div top bar", "div toolbar", "div masthead", "div copyright", "div legal", "div ad", "div ads", "div advert", "div advertisement", "div advertising", "div banner",
         "div sponsor", "div sponsored", "div promo", "div promotion", "aside ad", "section ad", "p ad", "div notice", "p notice", "div cookie", "div cookies", "div cookie notice", "div cookie banner",
         "div consent", "div gdpr", "div alert", "div warning", "div message", "div popup", "div modal", "div overlay", "div newsletter", "div subscribe", "div subscription", "div signup",
         "div login", "div search", "form search", "form comment form", "div comments", "section comments", "div comment", "ol comment list", "li comment", "article comment", "p comment", "div discussion",
         "div replies", "div reply", "div respond", "div disqus", "div reactions", "div related", "section related", "div recommended", "div more", "div share", "div sharing", "div social", "div widget", "div teaser"]
WRAPPERS = ["div", "div wrapper", "div container", "div page", "div row", "div column", "div layout", "div inner"]


def _opened(what: str, label: str = "") -> tuple[str, str]:
    tag, _, names = what.partition(" ")
    return f'<{tag} class="{names}"{label}>' if names else f"<{tag}{label}>", f"</{tag}>"


def labelled_pages(count: int = 600, seed: int = 1) -> list[str]:
    """``count`` pages, each with one article and some of what stands around or inside it."""
    rng = random.Random(seed)

    def words(most: int) -> str:
        return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(1, rng.choice([5, most]))))

    def filled(what: str) -> str:
        start, end = _opened(what, ' data-content="no"')
        own = [words(40), f"<p>{words(60)}</p>" * rng.randint(1, 3), f"<h3>{words(5)}</h3><p>{words(60)}</p>", f"<div>{words(30)}</div>", f"<div><p>{words(60)}</p></div>",
               "<ul>" + "".join(f'<li><a href="/">{words(3)}</a></li>' for _ in range(rng.randint(1, 8))) + "</ul>"]
        return start + rng.choice(own) + end

    def article() -> str:
        blocks = [f"<p>{words(90)}</p>", f"<p>{words(90)}</p>", f"<h2>{words(9)}</h2>", f"<ul><li>{words(20)}</li><li>{words(20)}</li></ul>", f"<blockquote><p>{words(40)}</p></blockquote>",
                  f"<pre>{words(30)}</pre>", f"<table><tr><td>{words(4)}</td><td>{words(4)}</td></tr></table>", f'<p><a href="/">{words(4)}</a> {words(30)}</p>', f"<div>{words(80)}</div>"]
        own = [f"<h1>{words(9)}</h1>"] * rng.randint(0, 1) + [rng.choice(blocks) for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.4:
            own.insert(rng.randint(1, len(own)), filled(rng.choice(OTHER)))
        start, end = _opened(rng.choice(CONTENT))
        return start + "".join(own) + end

    pages = []
    for i in range(count):
        around = [filled(OTHER[(i + 29 * j) % len(OTHER)]) for j in range(rng.randint(1, 5))]
        around.insert(rng.randint(0, len(around)), article())
        wrappers = [_opened(rng.choice(WRAPPERS)) for _ in range(rng.choice([0, 0, 1, 2, 8]))]
        pages.append("<html><body>" + "".join(start for start, _ in wrappers) + "".join(around) + "</div>" * len(wrappers) + "</body></html>")
    return pages
