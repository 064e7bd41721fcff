"""Invented web pages to learn from, on which every block says whether it belongs to the main text.

Pages on the web are built from the same few parts under many names. Each page here draws its parts, their
elements and names and the amount of text at random, the same for the same number. ``data-main`` is 1 on the
article and 0 on what stands inside it but isn't part of it; blocks below inherit it.
"""

from __future__ import annotations

from random import Random

#: Elements and names under which each part is found.
ARTICLE = ("article", "article", "article", "main", "div id=content", "div class=post-content", "div class=entry-content",
           "div class=article-body", "div class=story", "div role=main", "section class=article", "div class=text", "div")
MENU = ("nav", "nav", "ul class=menu", "div class=navbar", "div id=nav", "div role=navigation", "div class=breadcrumb", "ul")
HEADER = ("header", "header", "div id=header", "div class=top", "div class=page-header", "div role=banner")
FOOTER = ("footer", "footer", "div id=footer", "div class=site-footer", "div class=bottom", "div role=contentinfo")
SIDEBAR = ("aside", "aside", "div class=sidebar", "div id=sidebar", "section class=widget", "div class=related", "div class=links")
NOTICE = ("div class=cookie-notice", "div id=cookie-consent", "div class=alert", "div role=alert", "dialog", "div class=modal",
          "div class=popup", "section class=notice", "div class=message")
ADVERT = ("div class=ad", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div id=ad-top",
          "aside class=ad", "div class=sponsored", "section class=promo", "p class=ad")
FORM = ("form", "form class=search", "form class=newsletter", "div class=newsletter", "div class=subscribe", "div class=search")
SHARE = ("div class=share", "div class=social", "ul class=share-links", "div class=tags", "div class=toolbar")
COMMENTS = ("section id=comments", "div class=comments", "div id=comments", "section class=comments", "div class=comment-list")
WRAPPER = ("div", "div id=wrapper", "div class=page", "section", "main", "div class=body", "div class=content")


def _text(random: Random, most: int) -> str:
    """Words of no language; some texts have no full stops, or symbols between words."""
    mark = random.choice((".", ".", ".", "", "###", " |"))
    words = ["".join(random.choice("aeinorst") for _ in range(random.randint(1, 11))) for _ in range(random.randint(1, most))]
    return " ".join(w + (mark if random.random() < 0.12 else "," if random.random() < 0.05 else "") for w in words) + mark


def _in(element: str, inside: str, main: int | None = None) -> str:
    tag, _, attribute = element.partition(" ")
    name, _, value = attribute.partition("=")
    written = f' {name}="{value}"' if name else ""
    label = "" if main is None else f' data-main="{main}"'
    return f"<{tag}{written}{label}>{inside}</{tag}>"


def _links(random: Random, element: str) -> str:
    links = [f'<a href="/{k}">{_text(random, 3)}</a>' for k in range(random.randint(1, 9))]
    if element.startswith("ul"):
        return "".join(f"<li>{a}</li>" for a in links)
    return " ".join(links) if random.random() < 0.4 else "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>"


def _block(random: Random) -> str:
    """A part of an article."""
    longest = random.choice((3, 12, 40, 40, 90))
    draw, text = random.random(), _text(random, longest)
    if draw < 0.72:
        inside = random.choice((text, text, f"<b>{text}</b>", f'{text} <a href="/x">{_text(random, 4)}</a> {_text(random, 9)}'))
        return f"<p>{inside}</p>" if random.random() < 0.85 else f"<p><b>{text}<br>"
    if draw < 0.8:
        return f"<h2>{_text(random, 8)}</h2>"
    if draw < 0.87:
        return "<ul>" + "".join(f"<li>{_text(random, 20)}</li>" for _ in range(random.randint(2, 6))) + "</ul>"
    if draw < 0.91:
        return "<table>" + "".join(f"<tr><td>{_text(random, 4)}</td><td>{_text(random, 4)}</td></tr>" for _ in range(4)) + "</table>"
    return f"<{(tag := random.choice(('blockquote', 'pre', 'div', 'figure')))}>{text}</{tag}>"


def _comments(random: Random) -> str:
    each = random.choice(("div class=comment", "article class=comment", "li", "p", "div"))
    return "<h3>" + _text(random, 3) + "</h3>" + "".join(
        _in(each, _text(random, 40) if each == "p" else f"<p>{_text(random, 40)}</p>") for _ in range(random.randint(1, 8)))


def page(number: int) -> str:
    random = Random(number)

    def maybe(chance: float, elements: tuple[str, ...], inside, main: int | None = None) -> str:
        return _in(element := random.choice(elements), inside(element), main) if random.random() < chance else ""

    def links(element: str) -> str:
        return _links(random, element)

    def few(_: str) -> str:
        text = _text(random, random.choice((6, 25, 50)))
        return random.choice((text, f"<p>{text}</p>", f'{text} <a href="/x">{_text(random, 3)}</a>'))

    parts = [f"<h1>{_text(random, 12)}</h1>"] if random.random() < 0.9 else []
    parts += [_block(random) for _ in range(random.choice((0, 1, 1, 2, 3, 5, 8, 13, 21, 34)))]
    for chance, elements, inside in ((0.12, ADVERT, few), (0.08, SIDEBAR, links), (0.1, SHARE, links), (0.06, FORM, few),
                                     (0.06, COMMENTS, lambda _: _comments(random))):
        parts.insert(random.randint(min(1, len(parts)), len(parts)), maybe(chance, elements, inside, 0))
    article = _in(random.choice(ARTICLE), "".join(parts), 1)
    middle = [maybe(0.25, ADVERT, few), maybe(0.2, MENU, links), article, maybe(0.3, COMMENTS, lambda _: _comments(random)),
              maybe(0.35, SIDEBAR, random.choice((links, few))), maybe(0.1, FORM, few)]
    whole = "".join(middle)
    for _ in range(random.choice((0, 0, 1, 2))):
        whole = _in(random.choice(WRAPPER), whole)
    top = [maybe(0.4, HEADER, lambda _: few(_) + maybe(0.5, MENU, links)), maybe(0.6, MENU, links), maybe(0.3, NOTICE, few),
           maybe(0.35, ADVERT, few)]
    random.shuffle(top)
    end = maybe(0.8, FOOTER, random.choice((few, links))) + maybe(0.15, NOTICE, few)
    return f"<!DOCTYPE html><html><head><title>{_text(random, 8)}</title></head><body>{''.join(top)}{whole}{end}</body></html>"
