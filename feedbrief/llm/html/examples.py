"""Training labels without manual annotation: weak labels from article markup, and synthetic pages."""

import random
from collections.abc import Sequence
from html import escape

import numpy as np

from feedbrief.llm.html import paths
from feedbrief.llm.html.paths import Block

# Maps each section of a synthetic page to its semantic HTML tag (if any) and common class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar breadcrumbs main-nav pagination"),
    "header": ("header", "header masthead site-header main-header topbar"),
    "footer": ("footer", "footer site-footer entry-footer copyright"),
    "sidebar": ("aside", "sidebar widget related-posts"),
    "notice": (None, "notice cookie-banner consent modal"),
    "advert": (None, "ad advert sponsored-content promo share"),
    "form": ("form", "newsletter search login"),
    "comments": (None, "comments comment-list replies"),
    "article": ("article", "content post entry-content article-body story"),
}
_MISLEADING_WORDS = sorted(paths.BOILERPLATE_WORDS)
_AMBIGUOUS_WORDS = sorted(paths.AMBIGUOUS_WORDS)


def labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Derive a weak label for each block from the page's markup.

    Returns 1 for blocks in the article element with no boilerplate hints, 0 for blocks beside it that have
    such hints, and NaN (unlabelled) otherwise.
    """

    def infer_label(path: int) -> float:
        hint_flags = path & (paths.ANY_HINT_MASK | paths.IN_RECORDS)
        is_unambiguous = path & (
            paths.BESIDE_BEST_ARTICLE if hint_flags else paths.IN_BEST_ARTICLE
        )
        return float(not hint_flags) if is_unambiguous else np.nan

    return np.array([infer_label(block.path) for block in blocks], np.float32)


class SyntheticPage:
    """A random page built from ``words``, with its markup in ``html`` and its main content, in order, in ``main_blocks``.

    A third of the pages identify their sections with semantic tags, a third with class names and a third not at
    all. On a ``deceptive`` page, wrappers, articles and subsections often have misleading names, and boilerplate
    has ambiguous names or none. The headline may also sit outside the article, and each block may have its own
    wrapper. This keeps the model from relying on names or nesting alone, so it also learns to recognize an article
    from its structure and neighbouring blocks.
    """

    def __init__(self, words: Sequence[str], seed: int, deceptive: bool = False):
        self._words = words
        self._random = random.Random(seed)
        self._deceptive = deceptive
        self._naming = ("elements", "classes", "none")[seed % 3]
        self._boxed = self._deceives(0.1)
        self.main_blocks: list[str] = []
        body = (
            self._bare_text()
            if self._naming == "none" and self._chance(0.25)
            else self._layout()
        )
        self.html = f"<html><body>{body}</body></html>"

    def _bare_text(self) -> str:
        """Generate a minimal body: a few blocks with no article container and optional boilerplate, or boilerplate only."""
        self._naming = "elements"
        if self._chance(0.3):
            teaser = f"<aside><article><p>{self._text(1, 12)}{'<button>Share</button>' * self._chance(0.5)}"
            return self._random.choice(
                [teaser, *map(self._furniture, ("menu", "sidebar", "footer"))]
            )
        tags = self._random.choices(
            ["p", "p", "div", "span", "h1"], k=self._random.choice([1, 1, 2, 5])
        )
        text = "<br>".join(
            self._main(tag, 1, self._random.choice([4, 20, 120])) for tag in tags
        )
        return (
            self._some(0.3, "menu", "advert")
            + self._maybe_wrapped(text)
            + self._some(0.3, "footer")
        )

    def _layout(self) -> str:
        boilerplate_density = self._random.choice([0.2, 1, 1])
        content = self._stray() + self._wrapped(self._article(), 0.25)
        content += self._some(0.35 * boilerplate_density, "comments", "sidebar")
        content = (
            self._teasers(0.15)
            + content
            + self._stray()
            + self._teasers(0.3 * boilerplate_density)
        )
        if self._chance(0.4) and "<main>" not in content:
            content = (
                f"<main>{content}</main>"
                if self._naming == "elements"
                else self._wrapped(content, 1)
            )
        wrap_in_form = self._naming != "none" and self._chance(0.1)
        # Some pages use semantic tags or class names only for the article.
        self._naming = "none" if self._chance(0.2) else self._naming
        top = self._some(0.7 * boilerplate_density, "header") + self._some(0.7, "menu")
        top += self._some(0.3 * boilerplate_density, "notice", "advert", "sidebar")
        bottom = self._some(0.3 * boilerplate_density, "advert", "form") + self._some(
            0.8 * boilerplate_density, "footer"
        )
        page = (
            f"<table><tr><td>{top}<td>{content}</table>"
            if self._chance(0.1)
            else top + content
        ) + bottom
        return self._wrapped(f"<form>{page}</form>" if wrap_in_form else page, 0.4)

    def _article(self) -> str:
        has_hints = self._naming != "none"
        heading_tag = self._random.choice(["h1"] * 8 + ["h2", None, None])
        outer_headline = (
            self._headline_apart()
            if heading_tag == "h1" and self._deceives(0.15)
            else ""
        )
        header = (
            self._main(heading_tag, 1, 14, linked=has_hints and self._chance(0.15))
            if heading_tag and not outer_headline
            else ""
        )
        if header and has_hints and self._chance(0.25):
            header += f"<p>{self._text(2, 6)}</p>" * self._chance(0.5)
            header = (
                f"<header>{header}</header>"
                if self._naming == "elements"
                else self._plain(header, "entry-header")
            )
        paragraphs = (
            self._main("p", 1, 8)
            if has_hints and self._chance(0.15)
            else self._main("p", 15, 120)
        )
        for _ in range(self._random.choice([0, 0, 1, 2, 2, 4, 7, 12, 20])):
            paragraphs += self._passage(has_hints)
            if has_hints:
                paragraphs += self._some(
                    0.03, "advert", "sidebar", "form", "menu", "notice", "hidden"
                )
        footer = self._some(
            0.1 * has_hints, "footer", "form", "advert", "sidebar", "hidden"
        ) + self._some(0.3, "comments")
        if self._deceives(0.08):
            footer = (
                self._plain(f"<h2>{self._text(1, 3)}</h2>{self._links(8)}") + footer
            )
        if self._deceives(0.08):
            paragraphs = self._plain(paragraphs, self._doubtful_name())
        inner_html = (
            header
            + self._maybe_wrapped(
                paragraphs, "entry-content" * has_hints * self._chance(0.5)
            )
            + footer
        )
        if self._naming == "elements" and self._chance(0.15):
            return f"{outer_headline}<main>{inner_html}</main>"
        return outer_headline + self._part(
            "article", inner_html, self._misleading_name() * self._deceives(0.3)
        )

    def _headline_apart(self) -> str:
        headline = self._maybe_wrapped(
            self._main("h1", 4, 14), self._doubtful_name() * self._chance(0.5)
        )
        return headline + self._part("advert", self._links(1)) * self._chance(0.25)

    def _passage(self, has_hints: bool) -> str:
        kind_weights = {
            "long": 10,
            "short": 4,
            "other": 3,
            "chapter": 3,
            "list": 1.5,
            "table": 0.7,
            "link": 0.5,
        }
        kind = self._random.choices(list(kind_weights), kind_weights.values())[0]
        if kind == "other":
            return self._main(
                self._random.choice(
                    ["h2", "h3", "h4", "blockquote", "pre", "div", "figure"]
                ),
                1,
                20,
            )
        if kind == "list":
            tag = self._random.choice(["ul", "ol"])
            max_words = self._random.choice([4, 15, 40])
            n_items = self._random.randint(2, 4)
            items = (
                self._main("li", 1, max_words, has_hints and self._chance(0.2))
                for _ in range(n_items)
            )
            return f"<{tag}>{''.join(items)}</{tag}>"
        if kind == "table":
            rows = (
                f"<tr>{self._main('td', 1, 4)}{self._main('td', 1, 9)}"
                for _ in range(self._random.randint(1, 3))
            )
            return f"<table>{''.join(rows)}</table>"
        if kind == "link":
            return self._main("p", 1, 12, linked=has_hints)
        return (
            self._chapter()
            if kind == "chapter"
            else self._main("p", *((20, 160) if kind == "long" else (1, 20)))
        )

    def _chapter(self) -> str:
        """Generate an article subsection in its own element, whose id or class may contain a boilerplate keyword."""
        has_heading = self._chance(0.8)
        inner_html = (
            self._main(self._random.choice(["h2", "h3"]), 1, 6) if has_heading else ""
        )
        inner_html += "".join(
            self._main("p", 14, 120) for _ in range(self._random.randint(1, 3))
        )
        attribute = "class" if has_heading and self._chance(0.2) else "id"
        tag = "div" if has_heading and self._chance(0.4) else "section"
        name = self._doubtful_name() * self._deceives(0.7)
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def _furniture(self, section: str) -> str:
        max_words = 12 if self._naming == "none" else self._random.choice([12, 25, 90])
        line = (
            f"<p>{self._text(1, max_words)}</p>"
            if self._chance(0.5)
            else self._text(1, max_words)
        )
        if section == "hidden":
            return f"<p hidden>{self._text(1, max_words)}</p>"
        if section == "comments":
            return self._comments()
        if section == "menu":
            return self._part(section, self._links(2))
        if section == "header":
            site_title = self._random.choice([f"<h1>{self._text(1, 3)}</h1>", line])
            return self._part(section, site_title + self._some(0.5, "menu"))
        if section == "sidebar":
            heading = f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.7)
            has_links = self._chance(0.5)
            line = (
                f"<article>{line}</article>"
                if self._naming == "elements" and self._chance(0.4)
                else line
            )
            return self._part(
                section,
                heading + (self._links(8) if has_links else line),
                may_be_doubtful=has_links,
            )
        if section == "form":
            controls = (
                f"<label>{self._text(1, 3)}</label><button>{self._text(1, 2)}</button>"
                * self._chance(0.7)
            )
            return self._part(
                section,
                self._maybe_wrapped(line, "content" * (self._naming != "none"))
                + controls,
            )
        return self._part(section, line + (self._links(2) if self._chance(0.2) else ""))

    def _comments(self) -> str:
        """Generate a comment section. The less informative its class name, the more distinctive its structure."""
        class_names = (
            [self._random.choice(_AMBIGUOUS_WORDS), ""]
            if self._deceives(0.6)
            else _PAGE_SECTIONS["comments"][1].split()
        )
        class_name = self._random.choice(class_names) * (self._naming != "none")
        has_author = not class_name or self._chance(0.5)
        max_words = self._random.choice([12, 40, 150])
        outer_tag, item_tag = self._random.choice(
            [("ol", "li"), ("ul", "li"), ("div", "div"), ("section", "div")]
        )
        item_tag = (
            "article" if self._naming == "elements" and self._chance(0.25) else item_tag
        )
        templates = [
            "<div><a>{}</a></div><p>{}</p>",
            "<b>{}</b><p>{}</p>",
            "<p>{}</p><p>{}</p><a>Reply</a>",
        ]
        template = f"<{item_tag}>{self._random.choice(templates) if has_author else '<p>{1}</p>'}</{item_tag}>"
        template = "<p>{1}</p>" if not has_author and self._chance(0.4) else template
        n_posts = self._random.randint(2 - bool(class_name), 4)
        resembles_subsection = class_name in _AMBIGUOUS_WORDS and not has_author
        posts = (
            template.format(self._text(1, 4), self._text(3, max_words))
            for _ in range(n_posts)
        )
        heading = (
            f"<h3>{self._text(1, 3)}</h3>"
            * (item_tag == "li" or not resembles_subsection)
            * self._chance(0.5)
        )
        return f'<{outer_tag} class="{class_name or self._meaningless_name()}">{heading}{"".join(posts)}</{outer_tag}>'

    def _part(
        self,
        section: str,
        inner_html: str,
        extra_class: str = "",
        may_be_doubtful: bool = True,
    ) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        name = self._random.choice(class_names.split())
        name += f"-{self._meaningless_name()}x" * (
            may_be_doubtful and self._deceives(0.3)
        )
        if self._naming == "elements" and tag:
            return f'<{tag} class="{name * self._chance(0.4)} {extra_class}">{inner_html}</{tag}>'
        if self._naming == "classes" and self._chance(0.3):
            return f'<div id="{name}" class="{extra_class}">{inner_html}</div>'
        return self._plain(
            inner_html,
            f"{name * (self._naming != 'none')} {extra_class or self._meaningless_name()}",
        )

    def _plain(self, inner_html: str, class_name: str = "") -> str:
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{class_name or self._meaningless_name()}">{inner_html}</{tag}>'

    def _meaningless_name(self) -> str:
        return "".join(
            self._random.choices("bcdfgklmxz--", k=self._random.choice([0, 0, 3, 12]))
        )

    def _doubtful_name(self) -> str:
        return f"{self._random.choice(_MISLEADING_WORDS)}-{self._meaningless_name()}x"

    def _misleading_name(self) -> str:
        word = self._random.choice(
            ["header", "sidebar", *self._random.sample(_MISLEADING_WORDS, 3)]
        )
        return f"{word}-{self._random.choice(['content-wrap', 'site', *[self._meaningless_name() + 'x'] * 3])}"

    def _maybe_wrapped(self, inner_html: str, class_name: str = "") -> str:
        return self._plain(inner_html, class_name) if self._chance(0.4) else inner_html

    def _wrapped(self, inner_html: str, probability: float) -> str:
        """Add a wrapper with the given probability. On deceptive pages, half of them get a boilerplate class name."""
        return (
            self._plain(inner_html, self._misleading_name() * self._deceives(0.5))
            if self._chance(probability)
            else inner_html
        )

    def _stray(self) -> str:
        """Occasionally generate text with no markup hints, to place next to an article that has them."""
        return (
            self._plain(f"<p>{self._text(2, 30)}</p>")
            if self._naming != "none" and self._chance(0.15)
            else ""
        )

    def _teasers(self, probability: float) -> str:
        """With the given probability, generate headlines linking to other pages, each in its own ``<article>``."""
        if self._naming != "elements" or not self._chance(probability):
            return ""
        tag = self._random.choice(["h2", "h3", "h4"])
        count = self._random.randint(2, 4)
        has_summary = self._chance(0.5)
        has_link = self._chance(0.3)
        teasers = (
            f"<{tag}><a>{self._text(3, 10)}</a></{tag}>"
            + f"<p>{self._text(5, 25)}</p>" * has_summary
            + f"<a>{self._text(1, 3)}</a>" * has_link
            for _ in range(count)
        )
        return self._plain(
            "".join(f"<article>{teaser}</article>" for teaser in teasers)
        )

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._furniture(section)
            for section in sections
            if self._chance(probability)
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._text(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            " ".join(links)
            if self._chance(0.4)
            else "<ul><li>" + "<li>".join(links) + "</ul>"
        )

    def _main(
        self, tag: str, min_words: int, max_words: int, linked: bool = False
    ) -> str:
        words = self._sentence(min_words, max_words)
        self.main_blocks.append(" ".join(words))
        words = escape(self.main_blocks[-1]).split(" ")
        if self._chance(0.2):
            link_index = self._random.randrange(len(words))
            control = self._random.choice(
                ["<button>Share</button>", '<span class="ad">Buy</span>']
            )
            words[link_index] = f"<a>{words[link_index]}</a>" + control * self._chance(
                0.2
            )
        block = (
            f"<{tag}><a>{' '.join(words)}</a></{tag}>"
            if linked
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )
        return self._plain(block) if self._boxed and tag not in ("li", "td") else block

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self._sentence(min_words, max_words)))

    def _sentence(self, min_words: int, max_words: int) -> list[str]:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return [
            *words[:-1],
            words[-1] + "." * self._chance(0.85 if len(words) > 8 else 0.3),
        ]

    def _deceives(self, probability: float) -> bool:
        return self._deceptive and self._chance(probability)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
