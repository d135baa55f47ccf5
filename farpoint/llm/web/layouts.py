"""Synthetic page layouts, labelled by construction and including misleading class names."""

from __future__ import annotations

import html
import random
import string
from collections.abc import Sequence

# An HTML fragment and whether its text belongs to the article.
LabelledFragment = tuple[str, bool]

# Tags and class name keywords that sites commonly use for each page role.
_TAGS_BY_ROLE = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "notice": ("dialog",),
    "form": ("form",),
}
_CLASS_WORDS_BY_ROLE = {
    "comment": "comment comments comments reply replies respond responses discussion disqus",
    "advert": "ad ad ads advert advertisement sponsor sponsored promo",
    "notice": "cookie cookies consent notice banner alert popup modal disclaimer gdpr",
    "menu": "nav navbar navigation menu breadcrumb pagination toolbar",
    "sidebar": "sidebar sidebar side aside widget related recommended complementary share social",
    "form": "form search login signup subscribe newsletter",
    "footer": "footer footer foot contentinfo copyright legal",
    "header": "header masthead topbar byline",
    "content": "article main content post entry story body text",
}
_BOILERPLATE_ROLES = [role for role in _CLASS_WORDS_BY_ROLE if role != "content"]
# Keyword prefixes and suffixes, layout-only classes, and modifiers that change a keyword's meaning.
_CLASS_PREFIXES = "site page main top post entry article js inline user".split()
_CLASS_SUFFIXES = "box area list wrapper container section bar block slot thread links content".split()
_LAYOUT_CLASSES = (
    "row col container wrapper clearfix flex layout page inner grid".split()
)
_MODIFIER_PREFIXES = "has with no tag category".split()
_STATE_SUFFIXES = "open closed left right enabled layout".split()
_TITLE_CLASSES = (
    "title headline heading post-title entry-title article-title page-title".split()
)
_ROLES_ABOVE_ARTICLE = ("notice", "header", "menu", "advert", "sidebar")
_ROLES_BELOW_ARTICLE = ("comment", "sidebar", "form", "advert", "notice")
_HIDDEN_ATTRIBUTES = ("hidden", 'style="display: none"', 'aria-hidden="true"')
_CONTENT_TEMPLATES = (
    "<h2>{0}</h2>",
    '<h3 id="{3}">{0}</h3>',
    "<ul><li>{0}<li>{1}</ul>",
    "<ol><li>{2}<li>{1}</ol>",
    "<dl><dt>{0}<dd>{2}</dl>",
    "<blockquote><p>{2}</p></blockquote>",
    "<blockquote>{2}</blockquote>",
    "<pre>{2}</pre>",
    "<div>{2}</div>",
    '<div class="{4}"><p>{2}</p></div>',
    '<p class="{4}">{2}</p>',
    "<figure><figcaption>{1}</figcaption></figure>",
    "<section><h2>{0}</h2><p>{2}</p></section>",
    '<section id="{3}"><h2>{0}</h2><p>{2}</p></section>',
    '<section id="{3}"><h2>{0}</h2><p>{2}</p><p>{1}</p></section>',
    '<section id="{3}"><p>{2}</p></section>',
    "<table><thead><tr><th>{0}<tbody><tr><td>{1}</table>",
    '<p>{2} <a href="/">{0}</a> {1}</p>',
)


class Layout:
    """Generates one page, whose sections are marked by tags, classes, a mix of both, or neither."""

    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self.paragraphs, self.draws = paragraphs, rng
        style_options = (
            ["tag"],
            ["class"],
            ["tag", "class"],
            ["none"],
            ["tag", "class", "none"],
        )
        self.namings = rng.choice(style_options)
        self.has_tables = rng.random() < 0.15

    def compose(self) -> list[LabelledFragment]:
        """Generate an article with surrounding and inline boilerplate, or occasionally a stub."""
        rng = self.draws
        if self._at(0.02):
            return _wrap(self._tags("content", ["tag"]), [(self._words(2), True)])
        article = (
            self._article() if rng.random() < 0.97 or "none" in self.namings else []
        )
        if rng.random() < 0.5:
            naming_styles = (
                ["class", "none"]
                if article and "<article" in article[0][0]
                else ["class"]
            )
            article.append(
                self._furniture(rng.choice(_ROLES_BELOW_ARTICLE), naming_styles)
            )
        main_column = _wrap(
            rng.choice([self._box(), ("<main>", "</main>"), ("", "")]), article
        )
        leading_fragments = map(
            self._furniture, rng.sample(_ROLES_ABOVE_ARTICLE, rng.randint(0, 4))
        )
        trailing_roles = [
            *rng.sample(_ROLES_BELOW_ARTICLE, rng.randint(0, 3)),
            *["footer"] * self._at(0.8),
        ]
        if self._at(0.1):
            return main_column
        fragments = [
            *leading_fragments,
            *main_column,
            *self._teasers(),
            *map(self._furniture, trailing_roles),
        ]
        if self._at(0.4):
            fragments = _wrap(
                (f'<div class="{self._misleading()}">', "</div>"), fragments
            )
        return (
            _wrap(('<form id="form1">', "</form>"), fragments)
            if self._at(0.15)
            else fragments
        )

    def _article(self) -> list[LabelledFragment]:
        rng, body = self.draws, []
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8])):
            body.append(
                (
                    f"<p>{self._words(9) if self._at(0.1) else self._paragraph()}</p>",
                    True,
                )
            )
            if self._at(0.4):
                slug = "-".join(rng.sample([self._any_word(), self._made_up()], 2))
                template_args = (
                    self._words(5),
                    self._words(12),
                    self._paragraph(),
                    slug,
                    self._made_up(),
                )
                body.append(
                    (rng.choice(_CONTENT_TEMPLATES).format(*template_args), True)
                )
            if self._at(0.2):
                role = rng.choice(_BOILERPLATE_ROLES)
                body.append(self._furniture(role, ["tag", "class", "class"], "p"))
            if self._at(0.04):
                body.append(
                    (
                        f"<p {rng.choice(_HIDDEN_ATTRIBUTES)}>{self._paragraph()}</p>",
                        False,
                    )
                )
        if self._at(0.12):
            lines = "<br>".join(self._paragraph() for _ in range(rng.randint(2, 4)))
            body = _wrap(self._tags("content", ["class"]), [(lines, True)])
        elif self._at(0.25):
            body = _wrap(self._tags("content", ["class"]), body)
        if self._at(0.1):
            body.append(self._furniture("footer", ["tag", "class"]))
        if self._at(0.2):
            body.append(self._furniture("comment", ["class"]))

        title = rng.choice(
            ["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>"] * 2 + ["<h3>{}</h3>", ""]
        )
        if self._at(0.3):
            title = title.replace(">", f' class="{rng.choice(_TITLE_CLASSES)}">', 1)
        open_tag, close_tag = self._tags("content")
        if open_tag.startswith("<article") and self._at(0.3):
            title = f"<header{rng.choice(['', ' class=entry-header'])}>{title}</header>"
        if open_tag == "<article>" and self._at(0.4):
            open_tag = f'<article class="post {self._misleading()}">'
        if open_tag == "<article>" and self._at(0.15):
            title = ""
            body = [(self._words(rng.choice([2, 40])), True)]
        return _wrap(
            (open_tag, close_tag), [(title.format(self._words(12)), True), *body]
        )

    def _teasers(self) -> list[LabelledFragment]:
        if not self._at(0.25):
            return []
        template = self.draws.choice(
            [
                '<article><h3><a href="/">{}</a></h3><p>{}</p></article>',
                '<article><h2>{}</h2><p>{} <a href="/">More</a></p></article>',
                '<article class="teaser card"><h3>{}</h3><p>{}</p></article>',
                "<article><h3>{}</h3><p>{}</p></article>",
                '<article><a href="/">{}</a> {}</article>',
            ]
        )
        count = self.draws.randint(1, 3)
        return [
            (template.format(self._words(6), self._words(14)), False)
            for _ in range(count)
        ]

    def _furniture(
        self, role: str, naming_styles: Sequence[str] = (), title_tag: str = "h1"
    ) -> LabelledFragment:
        rng = self.draws
        links = [f'<a href="/">{self._words(3)}</a>' for _ in range(rng.randint(1, 6))]
        menu = rng.choice([f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)])
        naming_style = rng.choice(naming_styles or self.namings)
        has_long_text = naming_style != "none" and self._at(0.4)
        text = rng.choice(["{}", "<p>{}</p>"]).format(
            self._words(200 if has_long_text else 20)
        )
        comments = (
            f"<b>{self._words(2)}</b><p>{self._remark()}</p>" for _ in links[:3]
        )
        comment_template = rng.choice(
            ["<div>{}</div>", "<ol><li>{}</li></ol>", "<article>{}</article>"]
        )
        heading = rng.choice(["<h2>{}</h2>", "<h3>{}</h3>", ""]).format(self._words(3))
        comment_thread = "".join(map(comment_template.format, comments))
        site_class = rng.choice(
            ["", "", " class=title", " class=site-title", " class=logo"]
        )
        site_title = f"<{title_tag}{site_class}>{self._words(3)}</{title_tag}>"
        inner_html_by_role = {
            "menu": menu,
            "header": rng.choice(
                [
                    text + menu,
                    site_title + menu,
                    site_title + menu * (naming_style == "none"),
                ]
            ),
            "footer": rng.choice([f"&copy; {text}", text + menu, text]),
            "sidebar": heading + rng.choice([menu, text]),
            "form": f"{text}<label>{self._words(2)}</label><button>{self._words(2)}</button>",
            "comment": heading
            + (f"<p>{self._paragraph()}</p>" if has_long_text else comment_thread),
        }
        open_tag, close_tag = self._tags(role, [naming_style])
        return (
            open_tag
            + inner_html_by_role.get(role, text + rng.choice(["", links[0]]))
            + close_tag,
            False,
        )

    def _tags(self, role: str, naming_styles: Sequence[str] = ()) -> tuple[str, str]:
        rng = self.draws
        naming_style = rng.choice(naming_styles or self.namings)
        if naming_style == "none":
            return self._box()
        if naming_style == "tag" and role in _TAGS_BY_ROLE:
            tag = rng.choice(_TAGS_BY_ROLE[role])
            return f"<{tag}>", f"</{tag}>"
        keyword = rng.choice(_CLASS_WORDS_BY_ROLE[role].split())
        suffix = rng.choice([*_CLASS_SUFFIXES, self._made_up()])
        compound_names = (
            f"{rng.choice(_CLASS_PREFIXES)}-{keyword}",
            f"{keyword}_{suffix}",
            keyword + suffix.title(),
        )
        name = rng.choice([keyword] * 3 + [*compound_names])
        attribute_template = rng.choice(
            ['class="{0}"'] * 3 + ['id="{0}"'] * 2 + ['class="{1} {0}"']
        )
        tag = rng.choice(["div"] * 4 + ["section", *["ol", "ul"] * (role == "comment")])
        extra_class = rng.choice([*_LAYOUT_CLASSES, self._made_up()])
        return f"<{tag} {attribute_template.format(name, extra_class)}>", f"</{tag}>"

    def _box(self) -> tuple[str, str]:
        if self.has_tables:
            return "<table><tr><td>", "</table>"
        class_name = self.draws.choice(
            [self._made_up(), self.draws.choice(_LAYOUT_CLASSES)]
        )
        return self.draws.choice(["<div>", f'<div class="{class_name}">']), "</div>"

    def _misleading(self) -> str:
        rng, keyword = self.draws, self._any_word()
        class_names = [f"{rng.choice(_MODIFIER_PREFIXES)}-{keyword}"] * 3 + [
            f"{keyword}-{rng.choice(_STATE_SUFFIXES)}"
        ]
        return f"{rng.choice(['', *_LAYOUT_CLASSES])} {rng.choice(class_names)}"

    def _any_word(self) -> str:
        return self.draws.choice(
            _CLASS_WORDS_BY_ROLE[self.draws.choice(_BOILERPLATE_ROLES)].split()
        )

    def _made_up(self) -> str:
        return "".join(self.draws.choices(string.ascii_lowercase, k=5))

    def _paragraph(self) -> str:
        return html.escape(self.draws.choice(self.paragraphs))

    def _remark(self) -> str:
        """Generate a reader comment, which is occasionally longer than the article."""
        return " ".join(self._paragraph() for _ in range(12 if self._at(0.06) else 1))

    def _words(self, max_words: int) -> str:
        return " ".join(self._paragraph().split()[: self.draws.randint(1, max_words)])

    def _at(self, probability: float) -> bool:
        return self.draws.random() < probability


def _wrap(
    tags: tuple[str, str], fragments: Sequence[LabelledFragment]
) -> list[LabelledFragment]:
    return [(tags[0], False), *fragments, (tags[1], False)]
