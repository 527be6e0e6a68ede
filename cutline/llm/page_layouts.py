"""A small synthetic training set of HTML pages, for use when no hand-labelled pages exist.

Block features depend only on markup and word counts, so filler words work as well as prose. Each
page combines common site components in one of four markup styles, from most to least informative.
"""

from collections.abc import Callable, Iterator
from random import Random

N_PAGES = 1600
STYLES = ("semantic elements", "class names", "anonymous containers", "no containers")

_SEMANTIC_TAGS = {
    "footer": "footer",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}


class _SyntheticPage:
    def __init__(self, number: int) -> None:
        self._random = Random(number)
        self._style = STYLES[number % len(STYLES)]
        self._is_marked = self._style in STYLES[:2]
        self._paragraph = self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format
        self._fullness = self._random.uniform(0.2, 1)
        self._lines: list[str] = []

    def build(self) -> tuple[str, str]:
        paragraph = self._paragraph
        filler = self._filler
        link = self._link
        top_parts = {
            "cookie": paragraph(f"{filler(8, 30)} {link(0, 3)}"),
            "header": paragraph(link(1, 3))
            + self._heading([1, 2, 2, 2], filler(1, 14)),
            "menu": self._several(lambda: self._links(1, 2), 1, 6),
            "breadcrumb": paragraph(" &gt; ".join(link(1, 3) for _ in range(3))),
            "ad": paragraph(filler(3, 25)),
        }
        article_footer_parts = {
            "share": paragraph(" ".join(link(1, 1) for _ in range(4))),
            "comments": self._heading([2, 3, 4], filler(1, 6))
            + self._several(self._comment, 1, 5),
        }
        bottom_parts = {
            "related": self._heading([2, 3, 4], filler(1, 6)) + self._links(4, 12),
            "sidebar": paragraph(filler(8, 50)) + self._links(1, 5),
            "footer": paragraph(filler(4, 25)) + paragraph(link(0, 4)),
        }
        if self._style != "no containers":
            bottom_parts["promo"] = self._random.choice([paragraph, str])(filler(3, 80))
        if self._is_marked:
            top_parts["notice"] = filler(20, 300)
        content = self._maybe_wrapped(
            self._article() + self._some(article_footer_parts)
        )
        return self._some(top_parts) + content + self._some(bottom_parts), "\n".join(
            self._lines
        )

    def _article(self) -> str:
        """Generate an article of random length. Only informative markup allows an empty body."""
        headline = self._heading([1, 1, 1, 2], self._article_text(1, 14))
        n_parts = self._random.choice(
            [0, 1, 2, 5, 12] if self._is_marked else [2, 3, 5, 8, 12]
        )
        body = self._several(self._article_part, n_parts, n_parts)
        if self._random.random() < 0.3:
            body += self._several(self._article_section, 1, 4)
        inner_html = headline + self._maybe_wrapped(body)
        templates = (
            "<article>{}</article>",
            '<div class="post">{}</div>',
            "<div>{}</div>",
            "{}",
        )
        return templates[STYLES.index(self._style)].format(inner_html)

    def _article_section(self) -> str:
        heading = f"<h2>{self._article_text(1, 8)}</h2>"
        return self._part("section", heading + self._several(self._article_part, 1, 4))

    def _article_part(self) -> str:
        kind = self._random.randrange(24)
        if kind == 0:
            heading = f"<h3>{self._article_text(1, 8)}</h3>"
            return heading + self._paragraph(self._article_text(10, 80))
        if kind == 1:
            return f"<ul>{self._several(lambda: f'<li>{self._article_text(1, 15)}', 2, 4)}</ul>"
        if kind == 2:
            return f'<div class="ad">{self._filler(1, 90)}</div>'
        if kind == 3 and self._is_marked:
            return self._paragraph(f"{self._filler(0, 2)} {self._link(5, 12)}")
        return self._paragraph(
            self._article_text(*((1, 12) if kind < 9 else (12, 120)))
        )

    def _article_text(self, min_words: int, max_words: int) -> str:
        words = ["article"] * self._random.randint(min_words, max_words)
        self._lines.append(" ".join(words))
        n_linked = min(self._random.choice([0, 0, 0, 0, 1, 3, 6]), len(words) // 2)
        return " ".join(
            [*words[n_linked:], *[f"<a>{word}</a>" for word in words[:n_linked]]]
        )

    def _heading(self, levels: list[int], text: str) -> str:
        level = self._random.choice(levels)
        return f"<h{level}>{text}</h{level}>"

    def _comment(self) -> str:
        author = self._paragraph(f"{self._link(0, 2)} {self._filler(1, 4)}")
        body = self._paragraph(self._filler(3, self._random.choice([25, 50, 120])))
        return self._part("comment", author + body)

    def _part(self, role: str, inner_html: str) -> str:
        if self._style == "no containers":
            return inner_html
        if self._style == "semantic elements" and role in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        # Even well-structured sites use some uninformative class names.
        use_role_class = self._is_marked and self._random.random() < 0.7
        return f'<div class="{role if use_role_class else "box"}">{inner_html}</div>'

    def _maybe_wrapped(self, inner_html: str) -> str:
        return self._random.choice([inner_html, self._part("box", inner_html)])

    def _some(self, parts: dict[str, str]) -> str:
        sampled_roles = [
            role for role in parts if self._random.random() < self._fullness
        ]
        self._random.shuffle(sampled_roles)
        return "".join(self._part(role, parts[role]) for role in sampled_roles)

    def _several(
        self, generate: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{self._several(lambda: f'<li>{self._link(min_words, max_words)}</li>', 2, 6)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._filler(min_words, max_words)}</a>"

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join(["clutter"] * self._random.randint(min_words, max_words))


def generate_labelled_pages(seeds: range = range(N_PAGES)) -> Iterator[tuple[str, str]]:
    """Generate one deterministic ``(html, main_text)`` pair per seed."""
    return (_SyntheticPage(seed).build() for seed in seeds)
