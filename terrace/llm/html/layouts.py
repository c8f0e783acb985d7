"""Generate labelled synthetic training pages from common article layouts.

Crawled pages are unlabelled. The features depend only on structure, naming and proportions, so these pages vary those
and use placeholder text. Some use semantic HTML5 elements, some only class names, and some neither.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

from terrace.llm.html.dom import ATTRIBUTE_WORDS, LABEL_ATTRIBUTE

# Probabilities of (semantic element, descriptive class name) per site. Sites with neither are hardest to learn.
_MARKUP_PROFILES = [(1, 0), (1, 1), (1, 0.5), (0, 1), (0.5, 0.8), *[(0, 0)] * 4]

# (container, item) templates for lists, tables and blockquotes. These occur both inside and outside articles.
_LIST_TEMPLATES = [
    ("<ol>{}</ol>", "<li>{}</li>"),
    ("<table>{}</table>", "<tr><td>{}</td></tr>"),
    ("{}", "<blockquote>{}</blockquote>"),
]

_LONG_FORM_PAGE_INTERVAL = 16


class _PageGenerator:
    """Generates one random page from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic, self._named = self._random.choice(_MARKUP_PROFILES)
        self._paragraph_words = self._random.choice([4, 15, 60, 150, 600])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, factory: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _any_of(self, *factories: Callable[[], str], each: float) -> str:
        return "".join(
            factory()
            for factory in self._random.sample(factories, len(factories))
            if self._chance(each)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return "lorem " * self._random.randint(min_words, max_words)

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _box(
        self, inner: str, role: str = "", element: str = "div", *, told: bool = False
    ) -> str:
        """Wrap ``inner`` in a container. If ``told`` is set, the tag or class name always identifies its role."""
        tag = element if self._chance(self._semantic) else "div"
        has_class = role and (
            self._chance(self._named) or told and tag in ("div", "section", "p")
        )
        attr = (
            f' class="{self._random.choice(ATTRIBUTE_WORDS[role].split())}"'
            if has_class
            else ""
        )
        return (
            f"<{tag}{attr}><div>{inner}</div></{tag}>"
            if self._chance(0.1)
            else f"<{tag}{attr}>{inner}</{tag}>"
        )

    def _blurb(self, word_scale: int = 40) -> str:
        text = self._words(
            1, self._random.choice([8, word_scale, 3 * word_scale])
        ) + self._some(self._link, 0, 1)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" if self._chance(0.5) else ""

    def _links(self, max_words: int = 2) -> str:
        template = self._random.choice(
            ["<li>{}</li>", "<li>{}</li>", "{} | ", "{} ", "<div>{}</div>", "<p>{}</p>"]
        )
        items = self._some(lambda: template.format(self._link(max_words)), 1, 8)
        return f"<ul>{items}</ul>" if "li" in template else items

    def _menu(self) -> str:
        return self._box(self._links(), "menu", "nav")

    def _masthead(self) -> str:
        logo_template = self._random.choice(
            ["<div>{}</div>", "{}", "<p>{}</p>", "<h2>{}</h2>", "<h1>{}</h1>"]
        )
        site_name = self._link(3) if self._chance(0.5) else self._words(1, 4)
        extras = self._any_of(self._menu, lambda: self._blurb(8), each=0.5)
        return self._box(logo_template.format(site_name) + extras, "top", "header")

    def _advert(self, told: bool = False) -> str:
        element = self._random.choice(["div", "div", "aside"])
        return self._box(
            self._blurb(), "advert", element, told=told or self._chance(self._semantic)
        )

    def _notice(self, told: bool = False) -> str:
        return self._box(
            self._blurb() + self._some(lambda: "<button>OK</button>", 0, 2),
            "notice",
            told=told,
        )

    def _form(self) -> str:
        form = f"<form>{self._caption()}{self._blurb(15)}<input><button>Send</button></form>"
        return self._box(form, "signup") if self._chance(0.4) else form

    def _teasers(self, told: bool = False) -> str:
        def make_teaser() -> str:
            return self._box(
                f"<h3>{self._link(8)}</h3>{self._blurb(12)}", element="article"
            )

        inner = self._some(make_teaser, 1, 4) if self._chance(0.3) else self._links(8)
        element = self._random.choice(["div", "section", "aside"])
        return self._box(self._caption() + inner, "teaser", element, told=told)

    def _sidebar(self, told: bool = False) -> str:
        widgets = self._any_of(
            self._teasers, self._advert, self._form, self._menu, each=0.3
        )
        container, item = self._random.choice(
            [("{}", "<p>{}</p>")] * 6 + _LIST_TEMPLATES
        )
        about = container.format(
            self._some(lambda: item.format(self._words(5, 90)), 0 if widgets else 1, 2)
        )
        return self._box(self._caption() + about + widgets, "side", "aside", told=told)

    def _comments(self, told: bool = False) -> str:
        element = self._random.choice(["div", "article", "li"])
        author_template = self._random.choice(["<div>{}</div>", "<b>{}</b>", ""])
        container, item = self._random.choice([("{}", "")] * 4 + _LIST_TEMPLATES)
        role = self._random.choice(["comment", "comment", ""])

        def make_comment() -> str:
            author = author_template.format(
                self._link() if self._chance(0.3) else self._words(1, 4)
            )
            text = self._some(lambda: self._blurb(60), 1, 2)
            comment = author + (
                self._box(text, "content") if self._chance(0.2) else text
            )
            return item.format(comment) or self._box(comment, role, element)

        thread = (
            self._caption()
            + container.format(self._some(make_comment, 1, 7))
            + self._any_of(self._form, each=0.3)
        )
        return self._box(thread, "comment", "section", told=told)

    def _footer(self, told: bool = False) -> str:
        inner = self._any_of(self._links, self._blurb, each=0.6) or self._blurb()
        return self._box(inner, "bottom", "footer", told=told)

    def _main_text(self, tag: str, inner: str) -> str:
        return f'<{tag} {LABEL_ATTRIBUTE}="1">{inner}</{tag}>'

    def _prose(self) -> str:
        text = self._words(1, self._paragraph_words)
        return text + self._link(4) + self._words(1, 20) if self._chance(0.15) else text

    def _passage(self, tag: str) -> str:
        if self._chance(0.75):
            return self._main_text(
                tag,
                self._prose() + ("<br>" + self._prose() if self._chance(0.1) else ""),
            )

        def make_row() -> str:
            return (
                f"<tr>{self._some(lambda: f'<td>{self._words(1, 5)}</td>', 2, 3)}</tr>"
            )

        factories = [
            lambda: self._main_text("h2", self._words(1, 9)),
            lambda: self._main_text(
                "ul", self._some(lambda: f"<li>{self._prose()}</li>", 1, 5)
            ),
            lambda: self._main_text(
                "blockquote",
                self._random.choice(["{}", "<p>{}</p>"]).format(self._prose()),
            ),
            lambda: self._main_text("table", self._some(make_row, 1, 3)),
            lambda: self._main_text(
                "figure", f"<img><figcaption>{self._words(2, 15)}</figcaption>"
            ),
            lambda: self._main_text(
                "section",
                self._caption() + self._some(lambda: f"<p>{self._prose()}</p>", 1, 4),
            ),
        ]
        return self._random.choice(factories)()

    def _citation(self) -> str:
        """Generate an article paragraph that consists mostly of a link."""
        return self._main_text(
            "p", self._some(lambda: self._words(1, 4), 0, 1) + self._link(14)
        )

    def _article(self) -> str:
        tag = self._random.choice(["p", "p", "p", "div"])
        passages = [
            self._passage(tag)
            for _ in range(self._random.randint(1, self._random.choice([1, 4, 10, 24])))
        ]
        if self._chance(0.2):
            passages.insert(self._random.randint(1, len(passages)), self._citation())
        if self._chance(0.15):
            passages.insert(
                self._random.randint(0, len(passages)),
                self._box(self._link(10), "advert"),
            )
        for make_boilerplate in (
            self._advert,
            self._teasers,
            self._sidebar,
            self._notice,
        ):
            if self._chance(0.12):
                passages.insert(
                    self._random.randint(0, len(passages)), make_boilerplate(told=True)
                )
        body = "".join(passages)
        if self._chance(0.08):
            body = self._main_text(
                "div", self._some(lambda: self._prose() + "<br>", 1, 8)
            )
        elif self._chance(0.35):
            body = self._box(body, "content")

        headline = self._link(14) if self._chance(0.1) else self._words(1, 14)
        title = self._main_text(self._random.choice(["h1"] * 6 + ["h2"]), headline)
        if self._chance(0.15):
            title = self._box(title, "top", "header")
        trailing_factories = [
            lambda fn=fn: fn(told=True)
            for fn in (self._comments, self._footer, self._teasers)
        ]
        inner = (
            self._any_of(self._menu, each=0.07)
            + (title if self._chance(0.85) else "")
            + body
        )
        inner += self._any_of(*trailing_factories, self._form, each=0.12)
        return self._box(
            inner, "content", self._random.choice(["article", "article", "main"])
        )

    def _wrapped(self, inner: str) -> str:
        """Sites wrap their columns in boxes whose names may mislead, in tables, or in one large form."""
        if self._chance(0.08):
            return self._box(
                inner, self._random.choice(["side", "advert", "menu", "comment", "top"])
            )
        if self._chance(0.25):
            return self._box(inner, "content", self._random.choice(["main", "div"]))
        templates = [
            "{}",
            "<div>{}</div>",
            "<table><tr><td>{}</table>",
            "<form>{}</form>",
        ]
        return self._random.choices(templates, [30, 9, 2, 1])[0].format(inner)

    def _as_table(self, *rows: list[str]) -> str:
        """Render a legacy table layout with content directly in the cells. Empty cells are filled with links."""

        def render_cell(content: str) -> str:
            single_div = re.fullmatch(r"<div([^>]*)>((?:(?!<div).)*)</div>", content)
            return (
                single_div.expand(r"<td\1>\2</td>")
                if single_div
                else f"<td>{content or self._links()}</td>"
            )

        return (
            "<table>"
            + "".join(f"<tr>{''.join(map(render_cell, row))}</tr>" for row in rows)
            + "</table>"
        )

    def html(self) -> str:
        if self._chance(0.04):
            fragment = self._some(lambda: self._passage("p"), 0, 4)
            return fragment or f'<body {LABEL_ATTRIBUTE}="1">{self._prose()}'
        article = self._article() if self._chance(0.96) else ""
        above = self._any_of(self._advert, self._menu, each=0.15)
        column = self._wrapped(
            above
            + article
            + self._any_of(self._comments, self._teasers, self._advert, each=0.3)
        )
        columns = [column, self._any_of(self._sidebar, each=0.5)]
        self._random.shuffle(columns)
        header = self._any_of(self._masthead, self._menu, each=0.6) + self._any_of(
            self._notice, self._advert, each=0.3
        )
        footer = self._any_of(self._form, self._notice, each=0.15) + self._any_of(
            self._footer, each=0.9
        )
        if self._chance(0.08):
            return self._as_table([header], columns, [self._blurb(8)])
        page = header + self._wrapped("".join(columns)) + footer
        return self._wrapped(page) if self._chance(0.3) else page


def _add_label(element: str, label: int) -> str:
    return element.replace(">", f' {LABEL_ATTRIBUTE}="{label}">', 1)


class _LongFormPageGenerator(_PageGenerator):
    """Draws a manual, a report or release notes: chapters of nested sections, lists and listings."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self._paragraph_words = self._random.choice([8, 25, 60, 120])
        self._top_level = self._random.choice([1, 2, 2])
        self._section_form = self._random.choice(
            ["{}", "<div>{}</div>"] * 2 + ["<section>{}</section>"]
        )
        self._title_form = self._random.choice(
            ["{}"] * 3 + ["<div><div><div>{}</div></div></div>"]
        )
        self._share_of_prose = self._random.choice([0.3, 0.6, 0.8])

    def _title(self, level: int) -> str:
        return self._title_form.format(f"<h{level}>{self._words(1, 7)}</h{level}>")

    def _entry(self, depth: int) -> str:
        text = self._random.choice(["{}", "<p>{}</p>"]).format(self._prose())
        return text + (self._block(depth + 1) if self._chance(0.3 / depth) else "")

    def _block(self, depth: int = 1) -> str:
        if depth > 3 or self._chance(self._share_of_prose / depth):
            return f"<p>{self._prose()}</p>"
        container, make_item = self._random.choice(
            [
                *[("<ul>{}</ul>", lambda: f"<li>{self._entry(depth)}</li>")] * 3,
                (
                    "<dl>{}</dl>",
                    lambda: f"<dt>{self._words(1, 5)}</dt><dd>{self._entry(depth)}</dd>",
                ),
                (
                    "<table><tbody>{}</table>",
                    lambda: f"<tr><td>{self._words(1, 3)}<td>{self._entry(3)}",
                ),
                (
                    "<pre>{}</pre>",
                    lambda: self._words(1, self._random.choice([10, 150])),
                ),
                ("<table><tr><td><pre>{}</pre></table>", lambda: self._words(1, 150)),
            ]
        )
        wrapper = self._random.choice(
            ["{}", "{}", "<div>{}</div>", "<div><div>{}</div></div>"]
        )
        return wrapper.format(
            container.format(
                self._some(make_item, 1, self._random.choice([2, 4, 12 // depth]))
            )
        )

    def _section(self, level: int) -> str:
        limit = self._top_level + 3 - level
        nested = (
            self._some(lambda: self._section(level + 1), 1, limit)
            if limit > 1 and self._chance(0.5)
            else ""
        )
        return self._section_form.format(
            self._title(level) + self._some(self._block, 0 if nested else 1, 3) + nested
        )

    def _chapters(self) -> str:
        toc = _add_label(self._box(self._links(6), "menu", "nav"), 0)
        header = self._title(self._random.choice([1, 1, 2, 3])) + (
            toc if self._chance(0.3) else ""
        )
        if self._chance(0.25):
            return header + self._some(self._block, 2, 12)
        sections = self._some(
            lambda: self._section(self._top_level), 2, self._random.choice([4, 9])
        )
        return header + self._some(self._block, 0, 2) + sections

    def _article(self) -> str:
        return _add_label(
            self._box(
                self._chapters(), "content", self._random.choice(["article", "main"])
            ),
            1,
        )

    def html(self) -> str:
        if self._chance(0.55):
            return super().html()
        menu, footer = (
            _add_label(part, 0) if self._chance(0.4) else ""
            for part in (self._menu(), self._footer(True))
        )
        chapters = self._random.choice(["{}", "<div>{}</div>"]).format(self._chapters())
        return _add_label(f"<body>{menu}{chapters}{footer}", 1)


def generate_training_pages(count: int, first_seed: int = 0) -> list[str]:
    """Generate pages with their main text marked by the label attribute. Output is deterministic per seed."""
    seeds = range(first_seed, first_seed + count)
    return [
        (_PageGenerator if seed % _LONG_FORM_PAGE_INTERVAL else _LongFormPageGenerator)(
            seed
        ).html()
        for seed in seeds
    ]
