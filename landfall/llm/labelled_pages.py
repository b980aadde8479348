"""Labelled pages to train on: made-up layouts whose main blocks carry the attribute ``data-main``.

The words are invented, so a model can learn from structure, length, links and punctuation alone.
"""

from __future__ import annotations

import random

MAIN = "data-main"


def _text(rng: random.Random, least: int, most: int, stop: str = ".") -> str:
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    for i in range(9, len(words) - 1, rng.randint(8, 16)):
        words[i] += rng.choice([",", ".", ".", ";"])
    return " ".join(words).capitalize() + stop


def _links(rng: random.Random, most: int = 9) -> str:
    return "".join(f'<li><a href="/{i}">{_text(rng, 1, 4, "")}</a></li>' for i in range(rng.randint(2, most)))


def _content(rng: random.Random) -> str:
    """Headings, paragraphs, lists, quotes and tables of an article."""
    parts = [f"<h1 {MAIN}>{_text(rng, 2, 12, '')}</h1>"] if rng.random() < 0.7 else []
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        if kind < 0.62:
            words = (1, 12) if rng.random() < 0.25 else (8, 120)
            text = _text(rng, *words)
            parts.append(f"<p {MAIN}>{text}" + (f' <a href="/x">{_text(rng, 1, 3, "")}</a> {_text(rng, 3, 9)}</p>' if rng.random() < 0.2 else "</p>"))
        elif kind < 0.7:
            parts.append(f"<h2 {MAIN}>{_text(rng, 1, 7, '')}</h2>")
        elif kind < 0.77:
            parts.append("<ul>" + "".join(f"<li {MAIN}>{_text(rng, 2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.81:
            parts.append(f"<blockquote {MAIN}>{_text(rng, 6, 40)}</blockquote>")
        elif kind < 0.84:
            parts.append("<table>" + "".join(f"<tr><td {MAIN}>{_text(rng, 1, 4, '')}</td></tr>" for _ in range(3)) + "</table>")
        else:
            parts.append(_inside(rng))
    return "".join(parts)


def _inside(rng: random.Random) -> str:
    """What interrupts an article without belonging to it."""
    if rng.random() < 0.5:
        return _notice(rng)
    mark = rng.choice(["ad", "advert", "ads", "promo", "share", "social", "related", "newsletter", "sponsored"])
    body = f"<ul>{_links(rng, 5)}</ul>" if mark in ("share", "social", "related") else _text(rng, 2, 25)
    return f'<{(tag := rng.choice(["div", "aside"]))} class="{mark}">{body}</{tag}>'


def _notice(rng: random.Random) -> str:
    mark = rng.choice(["cookie-notice", "notice", "cookie consent", "cookie", "alert banner"])
    return f'<div class="{mark}">{rng.choice(["{}", "<p>{}</p>"]).format(_text(rng, 5, 40))}</div>'


def _before(rng: random.Random) -> list[str]:
    header = f'<header><p>{_text(rng, 1, 8, "")}</p></header>'
    top = f'<div class="{rng.choice(["header", "top banner", "site-header", "masthead"])}">{_text(rng, 1, 8, "")}</div>'
    menu = rng.choice(["<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>', '<ul id="nav">{}</ul>'])
    crumbs = f'<div class="breadcrumb">{_links(rng, 4)}</div>'
    chosen = [rng.choice([header, top]), menu.format(_links(rng)), _notice(rng), crumbs, _inside(rng)]
    return [part for part in chosen if rng.random() < 0.6]


def _after(rng: random.Random) -> list[str]:
    replies = "".join(f'<div class="comment"><p>{_text(rng, 3, 60)}</p></div>' for _ in range(rng.randint(1, 5)))
    comments = rng.choice(['<section id="comments">{}</section>', '<div class="comments">{}</div>']).format("<h3>" + _text(rng, 1, 3, "") + "</h3>" + replies)
    side = rng.choice(["<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="sidebar">{}</div>'])
    side = side.format(f"<h3>{_text(rng, 1, 3, '')}</h3><p>{_text(rng, 3, 50)}</p><ul>{_links(rng)}</ul>")
    form = f"<form><p>{_text(rng, 2, 20)}</p><label>{_text(rng, 1, 3, '')}</label><button>{_text(rng, 1, 2, '')}</button></form>"
    footer = rng.choice(["<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="footer"><p>{}</p></div>'])
    footer = footer.format(f"&copy; {_text(rng, 1, 4, '')} &middot; {_text(rng, 2, 25)}")
    chosen = [part for part in (comments, side, form, _inside(rng)) if rng.random() < 0.45]
    rng.shuffle(chosen)
    return chosen + ([footer] if rng.random() < 0.85 else [])


def pages(count: int, seed: int = 5) -> list[str]:
    """``count`` made-up pages, the same for the same seed."""
    rng = random.Random(seed)
    holders = ["<article>{}</article>"] * 3 + ["<main>{}</main>", "<main><article>{}</article></main>", "{}", "<div>{}</div>"]
    holders += [f'<div class="{name}">{{}}</div>' for name in ("content", "post", "article-body", "entry story", "main text")]
    holders += [f'<div id="{name}">{{}}</div>' for name in ("main", "content", "page")]
    made = []
    for _ in range(count):
        after, holder = _after(rng), rng.choice(holders)
        content = _content(rng)
        if after and "comment" in after[0] and rng.random() < 0.3:
            content += after.pop(0)  # reader comments inside the article's element
        body = "".join([*_before(rng), holder.format(content), *after])
        made.append(f"<html><head><title>{_text(rng, 2, 8, '')}</title></head><body>{body}</body></html>")
    return made
