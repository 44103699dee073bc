"""Synthetic websites in several markup styles, with the expected article text for each page."""

import random

from tests.llm.corpus import generate_text

_TAGS = {
    "top": "header",
    "menu": "nav",
    "side": "aside",
    "post": "article",
    "end": "footer",
}
_NAMES = {
    "top": "site-header",
    "menu": "menu",
    "side": "sidebar",
    "end": "footer",
    "note": "cookie-notice",
    "offer": "ad",
    "talk": "comments",
}
_BLOCKS = ["<p>{}</p>"] * 6 + [
    "<h3>{}</h3>",
    "<blockquote>{}</blockquote>",
    "<ul><li>{}</ul>",
]
STYLES = ["semantic", "named", "numbered", "bare", "table"]


def generate_site(style: str, seed: int, n_pages: int) -> list[tuple[str, list[str]]]:
    """Generate (HTML, article blocks) pairs for pages sharing a layout determined by the seed."""
    rng, class_ids = random.Random(seed), {}
    heading_tag, wrap_body, sidebar_first = rng.choice(["h1", "h2"]), *rng.choices(
        [True, False], k=2
    )
    cookie_notice = generate_text(rng, 40)
    footer = generate_text(rng, 60)
    ads = [generate_text(rng, 9), generate_text(rng, 12)]

    def render_section(section: str, *content: str) -> str:
        tag, css_class = "div", ""
        if style == "semantic" and section in _TAGS:
            tag = _TAGS[section]
        elif style in ("semantic", "named"):
            css_class = _NAMES.get(section, section)
        elif style == "numbered":
            css_class = f"c{class_ids.setdefault(section, len(class_ids))}"
        elif style == "table":
            tag = {"row": "table", "side": "td", "centre": "td"}.get(section, "div")
        return f"<{tag}{f' class={css_class}' * bool(css_class)}>{''.join(content)}</{tag}>"

    def render_links(n_links: int) -> str:
        return f"<ul>{''.join(f'<li><a href=/>{generate_text(rng, 4)}</a>' for _ in range(n_links))}</ul>"

    def generate_page() -> tuple[str, list[str]]:
        title = generate_text(rng, 5)
        blocks = [
            generate_text(rng, rng.randint(8, 70)) for _ in range(rng.randint(3, 9))
        ]
        html_blocks = map(
            str.format, _BLOCKS[:2] + rng.choices(_BLOCKS, k=len(blocks)), blocks
        )
        body = (
            render_section("text", *html_blocks) if wrap_body else "".join(html_blocks)
        )
        comments = (
            render_section(
                "said",
                f"<b>{generate_text(rng, 2)}</b><p>{generate_text(rng, rng.randint(5, 80))}</p>",
            )
            for _ in range(rng.randrange(12))
        )
        main_column = render_section(
            "centre",
            render_section("post", f"<{heading_tag}>{title}</{heading_tag}>", body),
            render_section("offer", rng.choice(ads)),
            render_section("talk", "<h3>Replies</h3>", *comments),
        )
        sidebar = render_section(
            "side", f"<p>{generate_text(rng, 25)}</p>", render_links(4)
        )
        header = (
            render_section("note", cookie_notice) * rng.randrange(2)
            + render_section("top", "Site")
            + render_section("menu", render_links(6))
        )
        columns = render_section(
            "row",
            *([sidebar, main_column] if sidebar_first else [main_column, sidebar]),
        )
        html = f"<title>{title} | Site</title>{header}{columns}{render_section('end', footer)}"
        return html, [title, *blocks]

    return [generate_page() for _ in range(n_pages)]
