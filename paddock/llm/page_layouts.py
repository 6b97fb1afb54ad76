"""Labelled web pages to train the main-text model on.

The pages are drawn from common layouts. Elements that belong to the article
carry the attribute ``data-main``; anything else is surroundings. The texts
are filler, since the model looks at structure only.
"""

from __future__ import annotations

from random import Random

#: Tags and class names of page parts around an article, by what they usually hold.
LINK_PARTS = ("nav", "ul menu", "div nav", "div menu", "div navbar", "div breadcrumb", "div pagination", "div related", "div share", "div social", "div tags", "ol breadcrumbs", "section related", "div toc")
TEXT_PARTS = ("header", "footer", "aside", "div header", "div footer", "div sidebar", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div promo", "div sponsored", "div cookie", "div consent", "div notice", "div popup", "div modal", "div newsletter", "div subscribe", "div widget", "div copyright", "div disclaimer", "aside sidebar", "section promo", "dialog notice")
FORM_PARTS = ("form", "form search", "form login", "div form", "fieldset")
COMMENT_PARTS = ("section comments", "div comments", "div comment", "ol comments", "ul replies", "div discussion", "section responses", "div disqus")
ARTICLES = ("article", "main", "div content", "div article", "div post", "div entry", "div story", "section content", "main content", "article post", "div main")


def _open(part: str, mark: str = "") -> tuple[str, str]:
    tag, _, name = part.partition(" ")
    return f"<{tag}{f' class={chr(34)}{name}{chr(34)}' if name else ''}{mark}>", f"</{tag}>"


class _Writer:
    def __init__(self, random: Random) -> None:
        self.random = random

    def words(self, low: int, high: int) -> str:
        return " ".join("word" for _ in range(self.random.randint(low, high)))

    def item(self) -> str:
        text = self.words(1, 15)
        return f"<a href='#'>{text}</a>" if self.random.random() < 0.3 else text

    def paragraphs(self, most: int, low: int = 1, high: int = 90) -> str:
        return "".join(f"<p>{self.words(low, high)}</p>" for _ in range(self.random.randint(1, most)))

    def around(self) -> str:
        """Some part that is not the article."""
        pick = self.random.random()
        if pick < 0.35:
            start, end = _open(self.random.choice(LINK_PARTS))
            links = "".join(f"<li><a href='#'>{self.words(1, 3)}</a></li>" for _ in range(self.random.randint(2, 8)))
            return f"{start}<ul>{links}</ul>{end}"
        if pick < 0.8:
            start, end = _open(self.random.choice(TEXT_PARTS))
            inner = self.words(1, 40) if self.random.random() < 0.6 else self.paragraphs(3, 1, 40)
            return start + (f"<h2>{self.words(1, 4)}</h2>" if self.random.random() < 0.3 else "") + inner + end
        if pick < 0.9:
            start, end = _open(self.random.choice(FORM_PARTS))
            return f"{start}<label>{self.words(1, 4)}</label><p>{self.words(1, 12)}</p>{end}"
        start, end = _open(self.random.choice(COMMENT_PARTS))
        return start + "".join(f"<div class='comment'>{self.paragraphs(2)}</div>" for _ in range(self.random.randint(1, 4))) + end

    def article(self) -> str:
        start, end = _open(self.random.choice(ARTICLES), " data-main")
        body = f"<h1>{self.words(1, 12)}</h1>" if self.random.random() < 0.8 else ""
        longest = self.random.choice((5, 90, 90, 90))  # some articles are many short lines
        for _ in range(self.random.randint(1, 8 if longest > 5 else 40)):
            pick = self.random.random()
            if pick < 0.55:
                body += f"<p>{self.words(1, longest)}</p>"
            elif pick < 0.6:
                body += f"<p><a href='#'>{self.words(1, 30)}</a></p>"
            elif pick < 0.65:
                body += f"<h2>{self.words(1, 8)}</h2>"
            elif pick < 0.84:
                body += "<ul>" + "".join(f"<li>{self.item()}</li>" for _ in range(self.random.randint(1, 6))) + "</ul>"
            elif pick < 0.87:
                body += f"<blockquote><p>{self.words(5, 40)}</p></blockquote>"
            elif pick < 0.9:
                body += f"<table><tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr></table>"
            elif pick < 0.93:
                body += f"<section><h3>{self.words(1, 5)}</h3>{self.paragraphs(3)}</section>"
            elif pick < 0.95:
                body += f"<pre>{self.words(3, 30)}</pre>"
            else:
                body += self.around().replace(">", " data-around>", 1)
        return start + body + end

    def page(self) -> str:
        parts = [self.around() for _ in range(self.random.randint(0, 3))] + [self.article()] + [self.around() for _ in range(self.random.randint(0, 4))]
        body = "".join(parts)
        for _ in range(self.random.randint(0, 2)):
            body = f"<div{self.random.choice(('', ' class=wrapper', ' id=page', ' class=container'))}>{body}</div>"
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 600, seed: int = 0) -> list[str]:
    writer = _Writer(Random(seed))
    return [writer.page() for _ in range(count)]
