"""Web pages in common layouts with their main text marked, to train the extractor on.

The layouts are written by hand and filled with invented words by a seeded generator.  An
element with ``data-label="main"`` holds main text, except for what a nearer
``data-label="other"`` marks.
"""

from __future__ import annotations

import random
import re

# {t}: a heading, {p}: paragraphs of main text, perhaps with a box between them, {s}: a sentence that is
# no main text, {l}: list items with links.
LAYOUTS = (
    '<nav><ul>{l}</ul></nav><div class="ad">{s}</div><article data-label="main"><h1>{t}</h1>{p}</article>'
    '<footer>&copy; {s}</footer>',
    '<header><div class="logo">{s}</div><nav>{l}</nav></header><main><article data-label="main"><h1>{t}</h1>{p}'
    '<div class="share" data-label="other">{l}</div></article></main><aside class="sidebar"><h3>{s}</h3><ul>{l}</ul>'
    '</aside><footer><p>{s}</p><ul>{l}</ul></footer>',
    '<div id="header"><ul class="menu">{l}</ul></div><div id="content" class="post" data-label="main"><h1>{t}</h1>{p}'
    '</div><div id="sidebar"><p>{s}</p><ul>{l}</ul></div><div id="comments"><h3>{s}</h3><p>{s}</p><p>{s}</p></div>'
    '<div id="footer">{s}</div>',
    '<div class="cookie-notice"><p>{s}</p><button>{s}</button></div><div class="navbar">{l}</div>'
    '<div class="entry-content" data-label="main"><h2>{t}</h2>{p}<blockquote>{s}</blockquote>{p}</div>'
    '<form class="newsletter"><label>{s}</label><p>{s}</p></form><div class="footer">{s}</div>',
    '<header><h2>{s}</h2></header><div class="banner"><p>{s}</p></div><section class="article-body" '
    'data-label="main"><h1>{t}</h1>{p}<div class="ad" data-label="other"><p>{s}</p></div>{p}</section>'
    '<section class="comments"><article class="comment"><p>{s}</p><p>{s}</p></article><article class="comment"><p>{s}'
    '</p></article><form><p>{s}</p></form></section><footer>{s}</footer>',
    '<nav>{l}</nav><article data-label="main"><header><h1>{t}</h1></header>{p}<section class="comments" '
    'data-label="other"><h2>{s}</h2><p>{s}</p><p>{s}</p></section></article><aside><p>{s}</p></aside>'
    '<footer><p>{s}</p></footer>',
    '<div class="alert">{s}</div><ul class="breadcrumbs">{l}</ul><div class="story" data-label="main"><h1>{t}</h1>{p}'
    '<ul><li>{t}</li><li>{t}</li></ul>{p}</div><div class="related"><h4>{s}</h4>{l}</div><div class="copyright">{s}'
    '</div>',
    '<table><tr><td class="menu">{l}</td><td class="text" data-label="main"><h1>{t}</h1>{p}</td></tr></table>'
    '<div class="legal">{s}</div>',
    '<div>{l}</div><div data-label="main"><h1>{t}</h1>{p}{p}</div><div>{s}</div><div>{l}</div>',
    '<aside class="notice"><p>{s}</p></aside><main data-label="main"><h1>{t}</h1>{p}<table><tr><td>{t}</td><td>{t}</td>'
    '</tr></table>{p}</main><div class="comment-list"><div class="comment"><p>{s}</p></div><div class="comment"><p>{s}'
    '</p></div></div><footer>{s}</footer>',
)

# What stands in the middle of an article, or beside it, and doesn't belong to it.
BOXES = (
    '<nav><ul>{l}</ul></nav>', '<nav>{s}</nav>', '<div class="menu"><ul>{l}</ul></div>',
    '<form><label>{s}</label><input name="q"><button>{s}</button></form>', '<form><p>{s}</p></form>', '<button>{s}</button>',
    '<aside><p>{s}</p></aside>', '<aside>{s}</aside>', '<aside><h4>{s}</h4><ul>{l}</ul></aside>', '<div class="sidebar"><p>{s}</p></div>',
    '<div class="advert"><p>{s}</p></div>', '<div class="ad">{s}</div>', '<p class="sponsored">{s}</p>',
    '<footer>{s}</footer>', '<footer><p>{s}</p></footer>', '<header>{s}</header>', '<header><p>{s}</p></header>',
    '<div class="cookie-notice"><p>{s}</p></div>', '<div class="newsletter">{s}</div>', '<div id="comments"><p>{s}</p><p>{s}</p></div>',
    '<div class="comment"><p>{s}</p></div>', '<div class="related"><ul>{l}</ul></div>', '<div class="share">{l}</div>',
)
FRAMES = ("{}", "<html><body>{}</body></html>", "<body>{}", "<!DOCTYPE html><html><head><title>Title</title></head><body>{}</body></html>")


def labelled_pages(number: int = 400, seed: int = 0) -> list[str]:
    """``number`` pages, the layouts in turn, with boxes in and around the articles and with or without the
    tags that HTML lets a page leave out."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        text = " ".join("".join(draw.choices("aeioulnrstdm", k=draw.randint(2, 9)))
                        for _ in range(draw.randint(least, most)))
        return text.capitalize() + draw.choice(".....!?")

    def links(_: str) -> str:
        return "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 7)))

    def box() -> str:
        return re.sub(r"^<(\w+)", r'<\1 data-label="other"', draw.choice(BOXES)) if draw.random() < 0.8 else ""

    def paragraphs(_: str) -> str:
        tag = draw.choice(("p", "p", "p", "div"))
        found = [f"<{tag}>{words(1, draw.choice((3, 20, 90)))}</{tag}>" for _ in range(draw.randint(1, 6))]
        found.insert(draw.randint(0, len(found)), box())
        return "".join(found)

    makers = {"{p}": paragraphs, "{t}": lambda _: words(2, 12), "{s}": lambda _: words(1, 25), "{l}": links}
    pages = []
    for at in range(number):
        page = box() + LAYOUTS[at % len(LAYOUTS)] + box()
        for mark, maker in makers.items():
            while mark in page:
                page = page.replace(mark, maker(mark), 1)
        pages.append(draw.choice(FRAMES).format(page))
    return pages
