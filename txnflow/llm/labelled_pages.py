"""Labelled pages for training: common page layouts, made up from parts with known roles.

Every element that holds text is marked with ``data-label``, "main" for the
article and "rest" for all else. The words say nothing; what differs between the
roles is what differs on real pages: the elements around a block and their
names, how long its sentences are, and how much of it is links.
"""

from __future__ import annotations

import random

WORDS = "al bero cani dote emil fora gusta hilo inter joma kanda lure meno nava ostra pelu quero rila santo tevi unda vora welo yani zeta".split()

# Elements (with their usual class names) that hold each part; "{}" is a class name or empty.
ARTICLE = ["article", "main", 'div class="content"', 'div class="post-body"', 'div id="main"', 'section class="entry text"', 'div class="article-content"', 'div class="story"', "div"]
HEADERS = ["header", 'div class="header"', 'div id="masthead"', 'div class="top-bar"']
MENUS = ["nav", 'div class="menu"', 'ul class="navigation"', 'div class="breadcrumbs"', 'div role="navigation"']
SIDEBARS = ["aside", 'div class="sidebar"', 'div id="right-column" class="widget"', 'section class="related"', 'div class="recommended links"']
NOTICES = ['div class="cookie-notice"', 'div class="banner consent"', 'div id="newsletter" class="popup"', 'div class="notice alert"', 'div role="dialog"', 'p class="notice"']
ADVERTS = ['div class="ad"', 'div class="ads sponsored"', 'aside class="advert"', 'div class="promo"', 'section class="advertisement"', 'div id="ad-slot"']
COMMENTS = ['section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="responses discussion"', 'section id="reader-comments"', 'div class="comment"']
FOOTERS = ["footer", 'div class="footer"', 'div id="bottom" class="copyright"', 'div class="site-info legal"']
FORMS = ["form", 'form class="search"', 'form id="subscribe"', 'div class="login form"']


def phrase(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(low, high)))


def sentences(rng: random.Random, low: int, high: int) -> str:
    return " ".join(phrase(rng, 3, 18).capitalize() + rng.choice("...?!") for _ in range(rng.randint(low, high)))


def wrapped(element: str, inside: str, label: str) -> str:
    return f'<{element} data-label="{label}">{inside}</{element.split()[0]}>'


def links(rng: random.Random, low: int, high: int) -> str:
    return "<ul>" + "".join(f'<li><a href="/">{phrase(rng, 1, 4)}</a></li>' for _ in range(rng.randint(low, high))) + "</ul>"


def article(rng: random.Random) -> str:
    parts = [f"<h1>{phrase(rng, 2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 5, 9))):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p>{sentences(rng, 1, 8)}</p>")
        elif kind < 0.85:
            parts.append(f"<h2>{phrase(rng, 1, 6)}</h2>")
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{sentences(rng, 1, 2)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote>{sentences(rng, 1, 3)}</blockquote>")
        else:
            parts.append(f"<table><tr><td>{phrase(rng, 1, 3)}</td><td>{phrase(rng, 1, 3)}</td></tr></table>")
        if rng.random() < 0.1:
            parts.append(wrapped(rng.choice(ADVERTS + SIDEBARS + FORMS + NOTICES), sentences(rng, 1, 2), "rest"))
    return "".join(parts)


def page(rng: random.Random) -> str:
    """One page. Every part but the article is there only sometimes."""
    around = {
        "before": [(HEADERS, lambda: f"<p>{phrase(rng, 1, 6)}</p>"), (MENUS, lambda: links(rng, 2, 9)), (NOTICES, lambda: f"<p>{sentences(rng, 1, 3)}</p>"), (ADVERTS, lambda: sentences(rng, 1, 2))],
        "after": [
            (SIDEBARS, lambda: f"<h3>{phrase(rng, 1, 3)}</h3>" + links(rng, 2, 6)),
            (SIDEBARS, lambda: f"<p>{sentences(rng, 1, 4)}</p>"),
            (COMMENTS, lambda: "".join(f"<p>{sentences(rng, 1, 5)}</p>" for _ in range(rng.randint(1, 4)))),
            (FORMS, lambda: f"<label>{phrase(rng, 1, 3)}</label><p>{phrase(rng, 2, 9)}</p><button>{phrase(rng, 1, 2)}</button>"),
            (ADVERTS, lambda: f"<p>{sentences(rng, 1, 2)}</p>"),
            (FOOTERS, lambda: f"&copy; {phrase(rng, 1, 4)} &middot; {sentences(rng, 1, 2)}"),
        ],
    }
    before, after = ("".join(wrapped(rng.choice(e), made(), "rest") for e, made in around[side] if rng.random() < 0.6) for side in ("before", "after"))
    middle = wrapped(rng.choice(ARTICLE), article(rng), "main")
    body = before + middle + after
    if rng.random() < 0.3:
        body = f'<div class="{rng.choice(("page", "wrapper", "container", "site"))}">{body}</div>'
    return f"<html><head><title>{phrase(rng, 2, 6)}</title></head><body>{body}</body></html>"


def pages(number: int = 400, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    return [page(rng) for _ in range(number)]
