"""Generate synthetic labelled HTML pages in varied layouts to train the starter extractor."""

from __future__ import annotations

from random import Random

from tunetrail.llm.made_up import prose, word

# Opening tags that sites commonly use for each page section.
_MARKUP_TEMPLATES = {
    "article": "article, article, article class=post, main, div class=content, div id=main, div class=entry-content, "
    "section class=story, div role=main",
    "body": "div, section, div class=entry-content, div class=article-body, div class=content",
    "frame": "div class=container, div id=page, div class=wrapper, div class=row, main, div id=content, section, "
    "div class='layout has-sidebar'",
    "menu": "nav, nav, div class=menu, div id=navbar, div class=breadcrumbs, div role=navigation",
    "header": "header, header, div class=header, div id=masthead",
    "footer": "footer, footer, div class=footer, div id=copyright",
    "sidebar": "aside, aside, div class=sidebar, div class=related-posts, section class=widget",
    "notice": "div class=cookie-banner, div id=consent, div class=notice, dialog, div role=alert",
    "advert": "div class=ad, div class=ad, div class=advertisement, div class=sponsored, aside class=promo",
    "form": "form, form class=newsletter, form id=search",
    "comments": "section id=comments, div class=comments, div class=comment-list, div id=discussion",
    "comment": "div class=comment, article class=comment-body, div class=reply, article, div",
}


def generate_synthetic_pages(count: int, seed: int) -> list[tuple[str, str]]:
    """Return ``count`` synthetic ``(html, main text)`` pairs."""
    rng = Random(seed)
    return [_PageGenerator(rng).build() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._lines: list[str] = []
        # Some sites use no semantic markup, so their sections can only be distinguished by text features.
        self._unnamed = rng.choices((0, 0.4, 1), (4, 3, 3))[0]
        self._box = rng.choices(("div", "section", "td"), (5, 1, 2))[0]

    def build(self) -> tuple[str, str]:
        if self._random.random() < 0.08:
            fragment = "".join(
                self._content("p", 1, 20) for _ in range(self._random.choice((1, 1, 3)))
            )
            return self._some("menu", chance=0.3) + fragment + self._some(
                "footer", chance=0.2
            ), "\n".join(self._lines)
        main_html = (
            self._some("sidebar", chance=0.2)
            + self._article()
            + self._some("advert", "comments", "sidebar")
        )
        for _ in range(0 if self._box == "td" else self._random.choice((0, 0, 1, 2))):
            main_html = self._wrap("frame", main_html)
        body = (
            self._some("notice", "header", "menu", "advert")
            + main_html
            + self._some("form", "footer", "notice")
        )
        body = f"<table><tr>{body}</tr></table>" if self._box == "td" else body
        return f"<html><body>{body}</body></html>", "\n".join(self._lines)

    def _text(self, min_words: int, max_words: int) -> str:
        return f"{word(self._random)} {prose(self._random, self._random.randint(min_words, max_words) - 1)}".strip()

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        link_text = word(self._random) if self._random.random() < 0.15 else ""
        self._lines.append(f"{text} {link_text}".strip())
        return f"<{tag}>{text} <a href=x>{link_text}</a></{tag}>"

    def _article(self) -> str:
        rng = self._random
        html = (
            self._content(rng.choice(("h1", "h1", "h2")), 1, 10)
            if rng.random() < 0.85
            else ""
        )
        html = f"<header>{html}</header>" if rng.random() < 0.15 else html
        min_words, max_words = (
            (15, 90) if self._unnamed else (1, rng.choice((4, 30, 90, 200)))
        )
        body = self._content("p", min_words, max_words)
        kinds = ("p", "h2", "ul", "blockquote", "table", "div", "br", "foreign")
        weights = (20, 3, 2, 1, 1, 2, 2, 3)
        for kind in rng.choices(
            kinds, weights, k=rng.choice((0, 1, 2, 4, 8, 16)) + 2 * bool(self._unnamed)
        ):
            if kind == "foreign":
                body += self._wrap(
                    section := rng.choice(("advert", "sidebar", "form")),
                    self._inside(section),
                    named=True,
                )
            elif kind == "br":
                body += self._content("span", min_words, max_words) + "<br>"
            elif kind == "ul":
                body += (
                    f"<ul>{''.join(self._content('li', 1, 14) for _ in range(3))}</ul>"
                )
            elif kind == "table":
                body += f"<table><tr>{''.join(self._content('td', 1, 5) for _ in range(3))}</tr></table>"
            else:
                body += (
                    self._content(kind, 1, 8)
                    if kind == "h2"
                    else self._content(kind, min_words, max_words)
                )
        html += self._wrap("body", body) if rng.random() < 0.35 else body
        return self._wrap(
            "article",
            html
            + ("" if self._unnamed else self._some("footer", "comments", chance=0.15)),
        )

    def _some(self, *sections: str, chance: float = 0.55) -> str:
        selected = [section for section in sections if self._random.random() < chance]
        return "".join(
            self._wrap(section, self._inside(section)) for section in selected
        )

    def _inside(self, section: str) -> str:
        rng = self._random
        if section == "comments":
            comments = (
                self._wrap("comment", self._inside("comment"))
                for _ in range(rng.randint(1, 6))
            )
            return f"<h3>{self._text(1, 2)}</h3>" * rng.randint(0, 1) + "".join(
                comments
            )
        if section == "comment":
            author = f"<div><a href=x>{self._text(1, 2)}</a></div>" * rng.randint(0, 1)
            return f"{author}<p>{self._text(3, 30 if self._unnamed == 1 else 90)}</p>"
        if section == "menu":
            return self._links(2)
        text = self._text(2, 18 if self._unnamed else rng.choice((18, 70)))
        text = rng.choice((text, f"<p>{text}</p>"))
        if section == "sidebar":
            return f"<h3>{self._text(1, 3)}</h3>" + rng.choice(
                (text, self._links(8), text + self._links(8))
            )
        if section == "header":
            return rng.choice((text, f"<h1>{self._text(1, 3)}</h1>")) + self._links(
                2
            ) * rng.randint(0, 1)
        return text + self._links(2) * (section == "footer" and rng.random() < 0.5)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=x>{self._text(1, max_words)}</a> "
            for _ in range(self._random.randint(2, 6))
        ]
        return self._random.choice(
            ("".join(links), f"<ul><li>{'<li>'.join(links)}</ul>")
        )

    def _wrap(self, section: str, inner_html: str, named: bool = False) -> str:
        use_semantic_markup = named or self._random.random() >= self._unnamed
        generic_tag = "div" if section in ("body", "comment") else self._box
        opening_tag = (
            self._random.choice(_MARKUP_TEMPLATES[section].split(", "))
            if use_semantic_markup
            else generic_tag
        )
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
