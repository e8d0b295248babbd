"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

A page is cut into blocks of text between block-level tags.  Each block has features of its
ancestors (tags, and what their class and id words hint at) and of its text (length, share
of links, punctuation).  The field scores every block as main text or not, and every pair of
neighbours, since main text comes in runs; Viterbi decoding picks the best labelling of the
whole page.  It is trained on labelled pages by gradient ascent on their likelihood.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from avialytics.llm.columns import text_or_empty

_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_REST_OF_TAG = re.compile(r"(?:[^\"'<>]|\"[^\"<]*\"|'[^'<]*')*>")
# Elements that hold no text of the page.
_UNREAD = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
           for name in ("script", "style", "template", "noscript", "iframe", "svg", "title", "textarea", "select")}
# What can stand in a head.  An element left open there ends with the head.
_IN_HEAD = re.compile(
    r"\s+|<!--.*?-->|<(script|style|template|noscript|noframes|title)(?=[\s/>])[^>]*>[^<]*(?:<(?!/(?:\1|head)\s*>)[^<]*)*"
    r"(?:</\1\s*>)?|<[!?][^>]*>|</?(?:base|basefont|bgsound|link|meta)(?=[\s/>])[^>]*>", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_LABEL = re.compile(r"""\bdata-label\s*=\s*["']?(\w+)""")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd mark q s samp small span "
                    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end when another of their kind begins beside them.
_SIBLINGS = {"p": "p", "li": "li", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd",
             "option": "option"}
# Elements that say what their content is for.
_PURPOSES = frozenset(f"in {tag}" for tag in "article aside button footer form header main nav".split())
# What words in class, id and role names hint at.
_HINTS = {word: hint for hint, words in {
    "advert": "ad ads advert advertisement sponsor sponsored promo banner",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toc",
    "side": "sidebar side aside widget rail related recommended popular trending",
    "footer": "footer foot copyright legal colophon",
    "header": "header masthead topbar logo",
    "notice": "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup paywall",
    "comment": "comment comments commentlist discussion disqus reply replies respond",
    "share": "share sharing social follow",
    "main": "article content post entry story main body text",
}.items() for word in words.split()}


@lru_cache(maxsize=20_000)
def _element(tag: str, attributes: str) -> frozenset[str]:
    # Pages can leave these two out, so they say nothing.
    if tag in ("html", "body"):
        return frozenset()
    names = " ".join("".join(found) for found in _NAMED.findall(_LABEL.sub("", attributes)))
    hints = {_HINTS[word] for word in re.split(r"[^a-z]+", names.lower()) if word in _HINTS}
    # A comment list is about comments, whatever else its name says.
    return frozenset({f"in {tag}", *(f"like {hint}" for hint in (hints - {"main"} or hints))})


@lru_cache(maxsize=20_000)
def _around(outer: frozenset[str], own: frozenset[str]) -> frozenset[str]:
    """What an element's text is surrounded by: everything around the element, what it adds, and separately what the
    innermost element says that has a purpose."""
    purposes = own & _PURPOSES or {name for name in own if name.startswith("like ")}
    if not purposes:
        return outer | own
    return frozenset(name for name in outer if not name.startswith("nearest ")) | own | {f"nearest {name}" for name in purposes}


def _markup(page: str, at: int, close: int) -> tuple[int, int, str, str, str, int] | None:
    """The next markup from ``at`` on: where it starts and stops, ``/`` for an end tag, the name (empty for comments and
    for elements that are skipped whole) and the attributes.  ``close`` is a ``>`` found earlier and is
    returned anew, so that damaged pages are read once and not again for every tag."""
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            stop = page.find("-->", start + 4)
            return start, len(page) if stop < 0 else stop + 3, "", "", "", close
        if close < start:
            close = page.find(">", start)
            if close < 0:
                return None
        if page.startswith(("<!", "<?"), start):
            return start, close + 1, "", "", "", close
        if found := _TAG.match(page, start):
            rest = _REST_OF_TAG.match(page, found.end())
            stop, name = rest.end() if rest else close + 1, found[2].lower()
            attributes = page[found.end():stop - 1]
            if name in _UNREAD:
                if not found[1] and not (name == "svg" and attributes.endswith("/")):
                    end = _UNREAD[name].search(page, stop)
                    stop = end.end() if end else len(page)
                name = ""
            return start, stop, found[1], name, attributes, close
        at = start + 1
    return None


def blocks(page: str) -> list[tuple[str, frozenset[str], int]]:
    """The page's non-empty text blocks in order: text, features and label.

    The label is 1 inside ``data-label="main"`` and 0 elsewhere.  Character references are
    decoded and runs of white space are one space.  Damaged markup never fails: unclosed
    elements end with their parent, stray end tags are skipped.
    """
    found: list[tuple[str, frozenset[str], int]] = []
    stack: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]
    parts: list[str] = []
    linked, in_link = 0, False

    def close_block() -> None:
        nonlocal linked
        # Bytes split at ASCII white space only.
        text = b" ".join(html.unescape("".join(parts)).encode().split()).decode()
        if text:
            _, around, label = stack[-1]
            found.append((text, around | _text_features(text, linked), label))
        parts.clear()
        linked = 0

    at, close, open_ = 0, -1, Counter()
    while markup := _markup(page, at, close):
        start, stop, ending, tag, attributes, close = markup
        if start > at:
            parts.append(page[at:start])
            linked += in_link * (start - at)
        at = stop
        if not tag:
            continue
        if tag == "head" and not ending:
            # The end tag can be left out: a head ends before the first thing that can't stand in it.
            while inside := _IN_HEAD.match(page, at):
                at = inside.end()
        elif tag in _INLINE:
            in_link = not ending if tag == "a" else in_link
        elif tag == "br":
            parts.append(" ")
        elif ending:
            close_block()
            if open_[tag]:
                ended = ""
                while ended != tag:
                    ended = stack.pop()[0]
                    open_[ended] -= 1
        else:
            close_block()
            in_link = False
            if tag not in _VOID:
                if stack[-1][0] in _SIBLINGS.get(tag, "").split():
                    open_[stack.pop()[0]] -= 1
                label = _LABEL.search(attributes)
                open_[tag] += 1
                stack.append((tag, _around(stack[-1][1], _element(tag, attributes)),
                              int(label[1] == "main") if label else stack[-1][2]))
    parts.append(page[at:])
    close_block()
    return found


def _text_features(text: str, linked: int) -> frozenset[str]:
    return frozenset({"any", f"length {min(len(text), 2000).bit_length() // 2}", f"links {min(4, 4 * linked // len(text))}",
                      "sentence" if text[-1] in ".!?…\"'" else "no sentence"})


class BlockLabeller:
    """A two-label linear-chain conditional random field."""

    def __init__(self, weights: dict[str, float], follow: np.ndarray):
        self.weights = weights
        self.follow = follow.tolist()

    @classmethod
    def train(cls, pages: Iterable[str], steps: int = 300, rate: float = 0.1, ridge: float = 1e-4) -> "BlockLabeller":
        """Fits the field to labelled pages; the number of pages bounds memory."""
        pages = [page for page in map(blocks, pages) if page]
        names = sorted({name for page in pages for _, features, _ in page for name in features})
        number = {name: at for at, name in enumerate(names)}
        longest = max(map(len, pages))
        x = np.zeros((len(pages), longest, len(names)))
        y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
        for i, page in enumerate(pages):
            for j, (_, features, label) in enumerate(page):
                x[i, j, [number[name] for name in features]] = 1
                y[i, j], real[i, j] = label, True
        both = real[:, 1:] & real[:, :-1]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)

        parameters = np.zeros(len(names) + 4)
        mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, steps + 1):
            single, pair = cls._expected(x @ parameters[:-4], parameters[-4:].reshape(2, 2), real)
            slope = np.r_[np.einsum("ijf,ij->f", x, (y - single) * real), (seen - pair).ravel()] / real.sum()
            slope -= ridge * parameters
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            parameters += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        return cls(dict(zip(names, parameters[:-4].tolist())), parameters[-4:].reshape(2, 2))

    @staticmethod
    def _expected(score: np.ndarray, follow: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each block's probability of label 1, and expected label pairs."""
        own = np.stack([np.zeros_like(score), score], axis=-1)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for j in range(1, score.shape[1]):
            ahead[:, j] = np.logaddexp.reduce(ahead[:, j - 1, :, None] + follow, axis=1) + own[:, j]
        for j in range(score.shape[1] - 2, -1, -1):
            step = np.logaddexp.reduce(follow + (own + behind)[:, j + 1, None, :], axis=2)
            behind[:, j] = np.where(real[:, j + 1, None], step, 0)
        joint = ahead + behind
        single = np.exp(joint[..., 1] - np.logaddexp.reduce(joint, axis=-1))
        pair = ahead[:, :-1, :, None] + follow + (own + behind)[:, 1:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair, axis=(2, 3), keepdims=True))
        return single, pair[real[:, 1:]].sum(axis=0)

    def labels(self, features: list[frozenset[str]]) -> list[int]:
        """The most likely labelling, by Viterbi; unknown features count nothing."""
        (oo, om), (mo, mm) = self.follow
        other, main, back = 0.0, 0.0, []
        for at, names in enumerate(features):
            score = sum(self.weights.get(name, 0.0) for name in names)
            if at:
                back.append((mo + main > oo + other, mm + main > om + other))
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
            main += score
        label = int(main > other)
        path = [label]
        for choice in reversed(back):
            label = int(choice[label])
            path.append(label)
        return path[::-1] if features else []

    def text(self, page: str) -> str:
        """The page's main blocks in order, joined by a space."""
        found = blocks(page)
        return " ".join(text for (text, _, _), label in zip(found, self.labels([x for _, x, _ in found])) if label)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Adds ``text``, the main text of each row's ``html``.

    A null or empty page, and one without main text, gives an empty text.  Whole pages are
    read, whatever their length; rows are independent of each other, so repeated ones agree.
    A column named ``text`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf(StringType())
    def main_text(page: pd.Series) -> pd.Series:
        return page.map(model.value.text)

    return pages.withColumn("text", main_text(text_or_empty("html")))
