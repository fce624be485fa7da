"""Labelled web pages for learning which blocks hold the main text.

Pages are put together from parts as sites name and nest them, filled with
words that mean nothing, so that a model learns layouts and not a language. An
element with ``data-main="1"`` holds main text, one with ``data-main="0"``
holds none; the nearest one around a text counts.
"""

from __future__ import annotations

from random import Random

# Element and names of the boxes that hold an article.
ARTICLES = [
    "article", "article", "article", "article post", "main", "main content", "section story", "div content", "div main-content",
    "div post", "div entry-content", "div article-body", "div articleBody", "div post-body", "div story-text", "div text", "td content",
]
# Element and names of everything around or inside an article that isn't part of it.
MENUS = [
    "nav", "nav", "ul menu", "div navigation", "div navbar", "div nav-links", "div breadcrumbs", "div pagination", "div toc", "nav main-nav",
]
HEADERS = ["header", "header", "div header", "div site-header", "div masthead", "div top-bar", "div branding", "div logo"]
FOOTERS = ["footer", "footer", "div footer", "div site-footer", "div copyright", "div legal", "div bottom", "div colophon"]
SIDEBARS = [
    "aside", "aside", "div sidebar", "div side-column", "div widget", "div related", "div recommended", "div most-read",
    "div trending", "div tags", "section related-posts", "div see-also", "div author-bio",
]
NOTICES = [
    "div cookie-banner", "div cookies", "div consent", "div gdpr", "div notice", "div alert", "div newsletter", "div subscribe",
    "div popup", "div modal", "div overlay", "div paywall", "section privacy", "div disclaimer", "div message",
]
ADVERTS = [
    "div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div sponsor", "div promo", "div promotion", "div banner",
    "aside ad", "div adBox", "div commercial",
]
FORMS = ["form", "form", "div search", "div login", "div signup", "form contact-form", "fieldset"]
COMMENTS = [
    "section comments", "div comments", "div comment", "ol commentlist", "div comment-list", "div replies", "div discussion",
    "article comment", "div respond", "div reader-comments", "div feedback", "div disqus",
]
SHARING = ["div share", "div social", "ul share-buttons", "div follow-us"]
WRAPPERS = ["div", "div wrapper", "div page", "div container", "div row", "div col", "section", "div inner", "div site"]
SYLLABLES = "ba co di fe gu ha ki lo mu ne pa qui ro sa te vi xo yu ze ra on er al in".split()


class PageWriter:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def words(self, n: int) -> str:
        pick = self.random.choices
        return " ".join("".join(pick(SYLLABLES, k=k)) for k in pick((1, 2, 3, 4), k=n))

    def sentences(self, most: int = 5) -> str:
        if self.random.random() < 0.15:
            return self.words(self.random.randint(1, 6))
        ends = self.random.choices(".....!?", k=self.random.randint(1, most))
        return " ".join(self.words(self.random.randint(1, 24)).capitalize() + end for end in ends)

    def element(self, kind: str, inner: str, main: int | None = None) -> str:
        tag, _, names = kind.partition(" ")
        shown = f' {self.random.choice(("class", "class", "id"))}="{names}"' if names else ""
        # Some sites have names that say nothing.
        if not names and self.random.random() < 0.2:
            shown = f' class="{self.words(1)}"'
        mark = "" if main is None else f' data-main="{main}"'
        body = f"<{tag}{shown}{mark}>{inner}</{tag}>"
        return f"<table><tr>{body}</tr></table>" if tag == "td" else body

    def links(self) -> str:
        items = [f'<a href="/">{self.words(self.random.randint(1, 4))}</a>' for _ in range(self.random.randint(2, 8))]
        return "<ul>" + "".join(f"<li>{item}" for item in items) + "</ul>" if self.random.random() < 0.7 else " | ".join(items)

    def prose(self) -> str:
        """What may stand in any part: bare text or paragraphs."""
        text = [self.sentences() for _ in range(self.random.choice((1, 1, 2, 4)))]
        return " ".join(text) if self.random.random() < 0.5 else "".join(f"<p>{t}</p>" for t in text)

    def aside(self, kinds: list[str]) -> str:
        """A part that isn't main text."""
        inner = self.random.choice((self.prose, self.links, self.prose, lambda: f"<h3>{self.words(3)}</h3>" + self.prose()))()
        if kinds is FORMS:
            inner += f"<label>{self.words(2)}</label><input><select><option>{self.words(1)}</select><button>{self.words(1)}</button>"
        if kinds is FOOTERS and self.random.random() < 0.6:
            inner = f"&copy; {self.words(4)} " + inner
        return self.element(self.random.choice(kinds), inner, 0)

    def article(self) -> str:
        title = f"<h1>{self.sentences(1)}</h1>"
        parts = [f"<header>{title}</header>" if self.random.random() < 0.25 else title] if self.random.random() < 0.9 else []
        for _ in range(self.random.choice((1, 2, 4, 8, 16))):
            text = self.sentences(8)
            parts.append(self.random.choices((
                f"<p>{text}</p>", f"<p>{text}", f"<p><b>{self.words(2)}</b> {text}</p>", f'<p>{text} <a href="/">{self.words(3)}</a></p>',
                f"<h2>{self.words(4)}</h2>", f"<ul><li>{text}<li>{self.words(3)}</ul>", f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
                f"<table><tr><td>{self.words(2)}<td>{self.words(1)}</table>", f"<figure><img><figcaption>{text}</figcaption></figure>",
                f"<pre>{text}</pre>", text + "<br>",
            ), (12, 4, 3, 3, 3, 2, 1, 1, 1, 1, 1, 1))[0])
        for kinds in (ADVERTS, SIDEBARS, NOTICES, SHARING, COMMENTS, FORMS, MENUS, FOOTERS):
            if self.random.random() < 0.12:
                parts.insert(self.random.randint(1, len(parts)) if parts else 0, self.aside(kinds))
        return "".join(parts)

    def page(self) -> str:
        before = [self.aside(k) for k in (NOTICES, HEADERS, MENUS, ADVERTS, SIDEBARS) if self.random.random() < 0.5]
        after = [self.aside(k) for k in (SHARING, COMMENTS, SIDEBARS, ADVERTS, FORMS, NOTICES, FOOTERS) if self.random.random() < 0.5]
        held = self.element(self.random.choice(ARTICLES) if self.random.random() < 0.9 else "div", self.article(), 1)
        for _ in range(self.random.choice((0, 0, 1, 2))):
            held = self.element(self.random.choice(WRAPPERS), held)
        return f"<html><head><title>{self.words(3)}</title></head><body>{''.join(before)}{held}{''.join(after)}</body></html>"


def labelled_pages(n: int = 1500, seed: int = 7) -> list[str]:
    writer = PageWriter(seed)
    return [writer.page() for _ in range(n)]
