"""Generated pages in many layouts for training the extraction of main texts.

The words are invented. Texts that belong to the article start with MARK."""

from __future__ import annotations

import numpy as np

MARK = "⁠"  # invisible, in no other text

_SYLLABLES = "ka lo mi ren tu sa vel no dra pi es um tor ai be qua li".split()
_WORDS = _SYLLABLES + [a + b for a in _SYLLABLES for b in _SYLLABLES] + [a + b + a for a in _SYLLABLES for b in _SYLLABLES]
# Layouts: what may stand around and inside an article, as (tag, attribute values).
ARTICLES = (("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "post-body"),
            ("div", "entry-content"), ("section", "story"), ("div", "main-text"), ("div", "article-body"), ("div", ""))
MENUS = (("nav", ""), ("nav", "menu"), ("div", "navbar"), ("ul", "menu"), ("div", "breadcrumbs"), ("div", "top-links"))
HEADERS = (("header", ""), ("header", "site-header"), ("div", "header"), ("div", "masthead"))
FOOTERS = (("footer", ""), ("div", "footer"), ("footer", "site-footer"), ("div", "legal"))
SIDES = (("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "related"), ("section", "recommended-posts"),
         ("div", "widget"))
NOTES = (("div", "ad"), ("div", "advert"), ("div", "cookie-notice"), ("div", "notice"), ("div", "banner"), ("p", "ad"),
         ("div", "newsletter"), ("aside", "promo"), ("div", "sponsored"), ("section", "alert"), ("div", "share"))
COMMENTS = (("section", "comments"), ("div", "comments"), ("ol", "comment-list"), ("div", "discussion"),
            ("section", "reader-comments"), ("div", "replies"))


def training_page(random: np.random.Generator) -> str:
    """One page: an article among menus, notices, side columns and comments."""
    def pick(choices: tuple) -> tuple[str, str]:
        return choices[random.integers(len(choices))]

    def chance(p: float) -> bool:
        return random.random() < p

    def sentence() -> str:
        words = [_WORDS[k] for k in random.integers(0, len(_WORDS), random.integers(1, 16))]
        return ", ".join(filter(None, [" ".join(words[:9]), " ".join(words[9:])])).capitalize() + "."

    def prose(most: int) -> str:
        return " ".join(sentence() for _ in range(random.integers(1, most + 1)))

    def element(kind: tuple[str, str], inner: str) -> str:
        tag, name = kind
        key = "id" if chance(0.3) else "class"
        return f"<{tag} {key}=\"{name}\">{inner}</{tag}>" if name else f"<{tag}>{inner}</{tag}>"

    def links() -> str:
        items = [f"<a href=\"/x\">{sentence()[:random.integers(3, 25)]}</a>" for _ in range(random.integers(2, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if chance(0.7) else " ".join(items)

    def side_text(most: int) -> str:
        text = prose(most)
        return f"<p>{text}</p>" if chance(0.4) else f"<h3>{text[:20]}</h3><p>{text}</p>" if chance(0.3) else text

    def comments() -> str:
        own = [element(("div", "comment") if chance(0.5) else ("li", ""), f"<b>{sentence()[:9]}</b> <p>{prose(5)}</p>")
               for _ in range(random.integers(1, 6))]
        return element(pick(COMMENTS), ("<h3>" + sentence()[:12] + "</h3>") * chance(0.5) + "".join(own))

    def form() -> str:
        return f"<form><label>{sentence()[:20]}</label><input name=\"q\"> {sentence()[:15] * chance(0.5)}</form>"

    def heading(tag: str) -> str:
        text = MARK + sentence()
        return f"<{tag}><a href=\"/z\">{text}</a></{tag}>" if chance(0.2) else f"<{tag}>{text}</{tag}>"

    def paragraph() -> str:
        text = MARK + (prose(12) if chance(0.8) else sentence())
        if chance(0.05):
            return f"<p><a href=\"/y\">{MARK}{prose(2)}</a></p>"
        if chance(0.2):
            cut = text.find(" ", len(text) // 2) + 1
            inner = "a href=\"/y\"" if chance(0.5) else "b"
            text = f"{text[:cut]}<{inner}>{MARK}{text[cut:cut + 20]}</{inner[0]}>{MARK}{text[cut + 20:]}"
        if chance(0.1):
            return "<ul>" + "".join(f"<li>{MARK}{sentence()}</li>" for _ in range(random.integers(2, 5))) + "</ul>"
        if chance(0.06):
            return f"<blockquote>{text}</blockquote>"
        if chance(0.06):
            return f"{heading('h2')}<p>{text}</p>"
        if chance(0.04):
            return f"<table><tr><td>{MARK}{sentence()}</td><td>{text}</td></tr></table>"
        return f"<p>{text}<br>" if chance(0.1) else f"<p>{text}</p>" if chance(0.92) else f"<div>{text}</div>"

    title = heading("h1")
    inner = [paragraph() for _ in range(random.integers(1, 14))]
    for make, p in ((lambda: element(pick(NOTES), side_text(3)), 0.3), (lambda: element(pick(SIDES), links()), 0.15),
                    (form, 0.1), (comments, 0.12)):
        if chance(p):
            inner.insert(random.integers(0, len(inner) + 1), make())
    body = "".join(inner)
    article = element(pick(ARTICLES), title + body if chance(0.8) else f"<header>{title}</header>{body}" if chance(0.3) else body)

    before = [element(pick(HEADERS), side_text(1) + links() * chance(0.4))] * chance(0.5) + [element(pick(MENUS), links())] * chance(0.8)
    after = [comments()] * chance(0.4) + [form()] * chance(0.2) + [element(pick(FOOTERS), side_text(2) + links() * chance(0.4))] * chance(0.85)
    for place, p in ((before, 0.55), (after, 0.4)):
        if chance(p):
            place.insert(random.integers(0, len(place) + 1), element(pick(NOTES), side_text(4)))
        if chance(0.35):
            place.insert(random.integers(0, len(place) + 1), element(pick(SIDES), links() if chance(0.5) else side_text(5)))
    page = "".join([*before, element(("div", "wrapper"), article) if chance(0.25) else article, *after])
    return f"<html><head><title>{sentence()}</title></head><body>{page}</body></html>"
