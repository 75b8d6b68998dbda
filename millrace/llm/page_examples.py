"""Synthetic training data for the block decision tree: pages in common layouts, labelled with their main text.

The tree uses structural features rather than vocabulary, so the text is filler. Each page uses one common
markup style: semantic elements, class names, anonymous containers, table cells, or no grouping at all.
Labelled pages from the sites you crawl make better training data and can be added to this dataset.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from millrace.runtime import create_small_dataframe

STYLES = (
    "semantic",
    "semantic",
    "named",
    "named",
    "anonymous",
    "anonymous",
    "table",
    "flat",
)

_FILLER_WORDS = "the of and a river market long said people under between morning report city open with from new".split()
# Relative frequency of each passage type in an article.
_PASSAGE_WEIGHTS = {
    "text": 14,
    "heading": 2,
    "list": 1,
    "quote": 1,
    "cells": 0.5,
    "citation": 0.5,
    "inset": 1.5,
}
# Maps each page section to its semantic element and a typical class name.
_SECTION_MARKUP = {
    "top": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad-slot"),
    "sidebar": ("aside", "sidebar"),
    "related": ("nav", "related"),
    "comments": ('section id="comments"', "comments"),
    "bottom": ("footer", "footer"),
    "middle": ("main", "content"),
    "article": ("article", "post"),
}


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._chance = random.Random(seed)
        self._style = STYLES[seed % len(STYLES)]
        self.lines: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                _FILLER_WORDS, k=self._chance.randint(min_words, max_words)
            )
        )

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate and record a line of main text. A numeric suffix makes it unique among the page's blocks."""
        self.lines.append(f"{self._words(min_words, max_words)}{len(self.lines)}")
        return self.lines[-1]

    def _several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        if self._maybe(0.3):
            return f"<div>{self._several(3, 8, lambda: self._link(max_words) + ' | ')}</div>"
        return f"<ul>{self._several(2, 5, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _prose(self, min_words: int, max_words: int) -> str:
        tag = self._chance.choice(["p", "div"])
        return f"<{tag}>{self._words(min_words, max_words)} {self._link() * self._maybe(0.4)}</{tag}>"

    def _part(self, name: str, content: str, probability: float = 1.0) -> str:
        element, class_name = _SECTION_MARKUP[name]
        if not self._maybe(probability):
            return ""
        if self._style == "flat":
            return content
        if self._style == "table":
            return f"<table><tr><td>{content}</td></tr></table>"
        if self._style == "anonymous" or self._maybe(0.15):
            return f'<div class="c{self._chance.randrange(99)}">{content}</div>'
        # Article-length boilerplate can only be identified by its markup, so add it only to marked-up sections.
        content += self._prose(60, 300) * (
            name not in ("middle", "article") and self._maybe(0.3)
        )
        if self._style == "named":
            return f'<div class="{class_name}">{content}</div>'
        return f"<{element}>{content}</{element.split()[0]}>"

    def _paragraph(self, tag: str) -> str:
        words = self._kept(
            *self._chance.choice([(1, 4), (3, 20), (15, 60), (15, 60), (40, 200)])
        ).split()
        if len(words) > 3 and self._maybe(0.25):
            n_linked = self._chance.randint(1, min(len(words) * 2 // 3, 12))
            words[-n_linked:] = ['<a href="/">', *words[-n_linked:], "</a>"]
        return (
            f"{' '.join(words)}<br><br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _passage(self, tag: str) -> str:
        kind = self._chance.choices(list(_PASSAGE_WEIGHTS), _PASSAGE_WEIGHTS.values())[
            0
        ]
        if kind == "citation":
            return f'<p><a href="/">{self._kept(12, 40)}</a></p>{self._paragraph(tag)}'
        if kind == "heading":
            return f"<h2>{self._kept(1, 8)}</h2>{self._paragraph(tag)}"
        if kind == "list":
            return f"<ul>{self._several(2, 4, lambda: f'<li>{self._kept(1, 14)}</li>')}</ul>"
        if kind == "cells":
            return f"<table><tr>{self._several(2, 4, lambda: f'<td>{self._kept(1, 4)}</td>')}</tr></table>"
        if kind == "inset":
            advert = f'<div class="{_SECTION_MARKUP["advert"][1]}">{self._words(2, 40)}</div>'
            links = self._links(self._chance.choice([2, 8]))
            return self._chance.choice([advert, links, self._part("related", links)])
        return self._paragraph("blockquote" if kind == "quote" else tag)

    def _article(self) -> str:
        heading = self._chance.choice(["h1"] * 5 + ["h2", ""])
        tag = self._chance.choice(["p"] * 5 + ["div", "br"])
        link = '<a href="/">' * self._maybe(0.15)
        content = f"<{heading}>{link}{self._kept(1, 12)}</{heading}>" if heading else ""
        body = self._paragraph(tag) + self._several(
            0, self._chance.choice([1, 5, 12]), lambda: self._passage(tag)
        )
        if self._style != "flat" and self._maybe(0.3):
            content = f"<div>{content}</div>" if self._maybe(0.4) else content
            body = f"<div>{body}</div>"
            body += self._several(
                0,
                2,
                lambda: f"<div>{self._several(2, 4, lambda: self._passage(tag))}</div>",
            )
        return self._part("article", content + body)

    def _comment(self) -> str:
        author = self._chance.choice([self._link(), self._words(1, 6)])
        return f"<div><div>{author}</div><p>{self._words(3, 70)}</p>{f'<p>{self._link()}</p>' * self._maybe(0.4)}</div>"

    def _teaser(self) -> str:
        return f"<div><h3>{self._link(8)}</h3>{self._prose(6, 30)}</div>"

    def page(self) -> str:
        is_grouped = self._style != "flat"
        main = self._article()
        main += self._part(
            "related", f"<h3>{self._words(1, 3)}</h3>{self._links(9)}", 0.4
        )
        comments = f"<h3>{self._words(1, 3)}</h3>{self._several(1, 4, self._comment)}"
        main += self._part("comments", comments, 0.5 * is_grouped)
        form = f"<form><p>{self._words(3, 25)}</p><label>{self._words(1, 2)}<input></label></form>"
        main += form * self._maybe(0.3)
        sidebar = self._chance.choice(
            [self._links(6), self._several(1, 3, self._teaser), self._prose(10, 60)]
        )
        sidebar = self._part(
            "sidebar", f"<h3>{self._words(1, 3)}</h3>{sidebar}", 0.6 * is_grouped
        )
        notice = self._part("notice", self._prose(8, 45), 0.5)
        site_name = self._words(1, 3)
        logo_tag = self._chance.choice(["div", "div", "h1"])
        before = [
            self._part(
                "top",
                f"<{logo_tag}>{site_name}</{logo_tag}>{self._prose(2, 12) * self._maybe(0.5)}",
                0.7,
            )
        ]
        before += [
            self._part("menu", self._links(), 0.9),
            self._part("advert", self._prose(2, 35), 0.6),
        ]
        after = [
            self._part(
                "bottom",
                self._links() * (self._maybe(0.6) or not is_grouped)
                + self._prose(3, 40),
                0.9,
            )
        ]
        for section in (sidebar, notice):
            sections = self._chance.choice([before, after]) if is_grouped else before
            sections.insert(self._chance.randint(0, len(sections)), section)
        title = self._chance.choice(
            [self.lines[0], f"{self.lines[0]} | {site_name}", self._words(2, 9)]
        )
        return f"<title>{title}</title><body>{''.join([*before, self._part('middle', main), *after])}</body>"


def example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page in the style ``STYLES[seed % len(STYLES)]``."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.lines)


def generate_labelled_pages(spark: SparkSession, n_pages: int = 1600) -> DataFrame:
    """Return the first ``n_pages`` example pages as a DataFrame with ``html`` and ``text`` columns."""
    return create_small_dataframe(
        spark, map(example_page, range(n_pages)), "html string, text string"
    )
