"""Labelled web pages for training: common layouts filled with made-up text.

An element's ``data-main`` attribute says whether the text inside it is main text
(``yes`` or ``no``); the innermost one counts.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

#: Parts of a page besides its main text: the elements and the class names they go by.
PARTS = {
    "menu": (["nav", "div", "ul"], ["menu", "nav", "navigation", "navbar", "topbar", "breadcrumb", "pagination", "toc"]),
    "header": (["header", "div"], ["header", "masthead", "logo", "site-title", "tagline", "top"]),
    "footer": (["footer", "div"], ["footer", "bottom", "copyright", "legal", "colophon", "site-info"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "widget", "related", "recommended", "popular", "trending", "rail", "teaser"]),
    "notice": (["div", "section", "dialog"], ["cookie", "notice", "consent", "gdpr", "alert", "popup", "modal", "overlay", "paywall"]),
    "advert": (["div", "aside", "ins", "section"], ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner"]),
    "form": (["form"], ["form", "search", "login", "subscribe", "newsletter", "signup", "contact"]),
    "share": (["div", "ul"], ["share", "social", "follow", "sharing", "tags"]),
    "comments": (["section", "div", "ol"], ["comments", "comment", "replies", "reply", "discussion", "responses"]),
}
MAIN_ELEMENTS = ["article", "main", "div", "section"]
MAIN_NAMES = ["article", "content", "post", "entry", "story", "main", "text", "body", "page-content", "post-body"]
WRAPPERS = ["wrapper", "container", "page", "site", "row", "col", "layout", "inner", "grid"]


class _Page:
    def __init__(self, random: Random):
        self.random = random
        self.bare = random.random() < 0.3

    def words(self, least: int, most: int) -> str:
        r = self.random
        made = ["".join(r.choices("etaoinshrdlu", k=r.randint(1, 9))) for _ in range(r.randint(least, most))]
        return " ".join(made).capitalize()

    def sentences(self, most: int = 6) -> str:
        r = self.random
        return " ".join(self.words(1, 25) + r.choice([".", ".", ".", "?", "!", ""]) for _ in range(r.randint(1, most)))

    def one_of(self, *makers: Callable[[], str]) -> str:
        return self.random.choice(makers)()

    def link(self) -> str:
        return f'<a href="/{self.words(1, 1)}">{self.words(1, 4)}</a>'

    def element(self, tag: str, names: list[str], inside: str, label: str = "") -> str:
        r = self.random
        name = r.choice(names)
        # Element names that say enough often go without a class.
        named = tag in ("div", "section", "ul", "ol", "ins", "dialog") or r.random() < 0.5
        attribute = f' {r.choice(["class", "class", "id"])}="{name}"' if named else ""
        return f"<{tag}{attribute}{label}>{inside}</{tag}>"

    def part(self, kind: str) -> str:
        r = self.random
        tags, names = PARTS[kind]
        tag = r.choice(tags)
        item = lambda: f"<li>{self.link()}</li>"
        links = lambda: "".join(item() for _ in range(r.randint(2, 8)))
        row = lambda: " ".join(self.link() for _ in range(5))
        small = lambda: self.one_of(lambda: self.words(1, 6), lambda: self.sentences(2), lambda: f"<p>{self.sentences(2)}</p>")
        head = lambda: f"<h3>{self.words(1, 4)}</h3>"
        several = lambda: f"<p>{self.sentences(3)}</p>"
        button = lambda: f"<button>{self.words(1, 2)}</button>"
        remark = lambda: self.one_of(
            lambda: f"<div>{self.words(1, 2)}</div><p>{self.sentences()}</p>", lambda: f"<p>{self.sentences()}</p>",
            lambda: f'<div class="comment">{self.sentences()}</div>', lambda: f"<li>{self.sentences()}</li>")
        inside = self.one_of(*{
            "menu": [links] if tag == "ul" else [lambda: f"<ul>{links()}</ul>", row],
            "header": [lambda: f"<h1>{self.words(1, 4)}</h1>", small, self.link],
            "footer": [lambda: f"&copy; {self.words(1, 3)} &middot; {small()}", small, lambda: f"<p>{small()}</p><ul>{links()}</ul>"],
            "sidebar": [lambda: f"{head()}<ul>{links()}</ul>", small, lambda: head() + several()],
            "notice": [lambda: small() + button(), several],
            "advert": [small, self.link, several],
            "form": [lambda: f"<label>{self.words(1, 3)}</label><input><p>{small()}</p>{button()}"],
            "share": [links] if tag == "ul" else [row],
            "comments": [lambda: r.choice(["", head()]) + "".join(remark() for _ in range(r.randint(1, 5)))],
        }[kind])
        return self.element(tag, names, inside, ' data-main="no"')

    def main(self) -> str:
        r = self.random
        title = f"<h1>{self.words(1, 12)}</h1>"
        blocks = [r.choice([title, title, f"<header>{title}</header>", ""])]
        paragraph = lambda: f"<p>{self.sentences(8)}</p>"
        kinds = [paragraph, paragraph, paragraph, paragraph,
                 lambda: f"<p>{self.words(1, 2)}.</p>", lambda: f"<p>{self.sentences()}<br>", lambda: f"<h2>{self.words(1, 8)}</h2>",
                 lambda: f"<ul>{''.join(f'<li>{self.words(1, 12)}</li>' for _ in range(3))}</ul>",
                 lambda: f"<p>{self.sentences(2)} {self.link()} {self.sentences(2)}</p>",
                 lambda: self.one_of(lambda: f"<blockquote>{self.sentences()}</blockquote>", lambda: f"<pre>{self.sentences()}</pre>",
                                     lambda: f"<table><tr><td>{self.words(1, 5)}</td><td>{self.words(1, 3)}</td></tr></table>",
                                     lambda: f"<div>{self.sentences(5)}</div>")]
        blocks += [self.one_of(*kinds) for _ in range(r.randint(1, 12))]
        for kind in r.sample(["advert", "share", "sidebar", "comments", "form", "menu", "notice", "footer"], r.choice([0, 0, 1, 2])):
            place = len(blocks) if kind in ("comments", "footer") else r.randint(1, len(blocks))
            blocks.insert(place, self.part(kind))
        inside = "".join(blocks)
        return f'<div data-main="yes">{inside}</div>' if self.bare else self.element(r.choice(MAIN_ELEMENTS), MAIN_NAMES, inside, ' data-main="yes"')

    def html(self) -> str:
        r = self.random
        before = [self.part(k) for k in r.sample(["header", "menu", "notice", "advert", "form", "share"], r.randint(0, 4))]
        after = [self.part(k) for k in r.sample(["sidebar", "comments", "advert", "notice", "form", "menu", "share"], r.randint(0, 4))]
        body = "".join([*before, self.main(), *after])
        if r.random() < 0.5:
            body = f'<div class="{r.choice(WRAPPERS)}">{body}</div>'
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{body}{self.part('footer') if r.random() < 0.8 else ''}</body></html>"


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` labelled pages; a seed always gives the same ones."""
    return [_Page(Random(f"{seed}-{i}")).html() for i in range(count)]
