"""Split web pages into text blocks, and make labelled pages to learn from."""

from __future__ import annotations

import html
import random
import re
import zlib
from functools import lru_cache

#: A comment, an element whose content is no text, or any tag.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|svg)\b.*?(?:</\1\s*>|\Z)|<!\[CDATA\[|\]\]>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[a-z]+", re.I)

#: Elements that run inside a line of text; all others start a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math "
             "meter nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that such a start tag ends, as their end tags may be left out.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}

#: Sizes of the hashed vocabularies of path names and of words.
PATH_SLOTS, WORD_SLOTS = 1024, 1024


@lru_cache(maxsize=1 << 18)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode()) % slots


class Block:
    __slots__ = ("path", "text", "linked", "main")

    def __init__(self, path: list[int], text: str, linked: float, main: bool):
        self.path, self.text, self.linked, self.main = path, text, linked, main


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with its hashed tag path.

    Character references are decoded and white space within a block becomes one
    space.  ``main`` is only set on pages that mark their own text.
    """
    found: list[Block] = []
    stack: list[tuple[str, list[int], bool]] = []
    pieces: list[str] = []
    in_link = linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            path = sorted({x for _, names, _ in stack for x in names})
            found.append(Block(path, text, min(linked / len(text), 1.0), any(x[2] for x in stack)))
        pieces.clear()
        linked = 0

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            pieces.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                in_link = int(not tag[2])
            continue
        end_block()
        if tag[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        in_link = 0
        while stack and (stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(name, ())):
            stack.pop()
        if name not in VOID:
            names = [name]
            for value in _ATTRIBUTE.findall(tag[4]):
                names += [f".{x.lower()}" for x in _NAME_PART.findall(" ".join(value))]
            stack.append((name, [_slot(x, PATH_SLOTS) for x in names], "data-main" in tag[4]))
    pieces.append(page[at:])
    end_block()
    return found


def features(block: Block) -> tuple[list[int], list[int], tuple[float, ...]]:
    """Slots of the block's path and of all its different words, and a few plain numbers."""
    said = {_slot(x.strip(".,:;!?()"), WORD_SLOTS) for x in set(block.text.lower().split())}
    size = len(block.text)
    return (block.path, sorted(said),
            (min(size, 400) / 400, block.linked, float(size < 30), float(block.text[-1] in ".!?:;\"")))


#: Names that sites give to the parts around an article, and words found there.
_AROUND = {
    "nav": ("nav menu navbar navigation breadcrumb topnav links tabs", "Home About Contact Products News Blog Search"),
    "header": ("header masthead top banner branding site-header logo", "Welcome Home Sign in Search"),
    "aside": ("sidebar aside widget related rail secondary popular", "Related Popular Recent More Read Trending Tags"),
    "footer": ("footer bottom copyright site-footer legal colophon", "© Copyright 2024 All rights reserved Privacy Terms Imprint"),
    "section": ("comments comment replies responses discussion comment-list", "Comments Reply said says wrote ago Like Report"),
    "form": ("form search login newsletter signup subscribe contact", "Email Subscribe Name Password Send Submit Sign up"),
    "div": ("ad ads advert advertisement sponsor promo sponsored banner-ad", "Advertisement Sponsored Buy now Offer"),
    "dialog": ("cookie notice consent alert popup gdpr message modal", "We use cookies Accept Settings Notice OK"),
}
_ARTICLE = "article content post entry story main text body post-content entry-content article-body".split()
_WRAPPERS = "page wrapper container layout row main content site inner column".split()


def training_page(draw: random.Random) -> str:
    """A made-up page whose main text is marked with ``data-main``.

    Words are random syllables, so only the layout and the few words that sites
    put around their articles can be learned.
    """
    syllables = [a + b for a in "b d f g k l m n r s t v th st".split() for b in "a e i o u en er on".split()]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    # Some pages are oddly written throughout: lists, signs, no capitals.
    odd = draw.random() < 0.35
    signs = draw.choice([["###", "$$$", "&amp;&amp;", "***"], ["!!"], [" |"], [","], [""]])

    def text(least: int, most: int) -> str:
        said = [word() for _ in range(draw.randint(least, most))]
        if odd and draw.random() < 0.8:
            return " ".join(x + draw.choice(signs) for x in said)
        for i in range(0, len(said), 9):
            said[i] = f"<{t}>{said[i]}</{t}>" if draw.random() < 0.1 and (t := draw.choice("b i a em".split())) else said[i].title()
        return " ".join(said) + draw.choice([".", ".", ".", "", "?"])

    def around(kind: str) -> str:
        names, said = _AROUND[kind]
        tag = kind if draw.random() < 0.5 else draw.choice(["div", "div", "section", "ul"])
        name = draw.choice(names.split())
        mark = "" if tag not in ("div", "section", "ul") and draw.random() < 0.5 else \
            f' {draw.choice(["class", "class", "id"])}="{name}"'
        own = lambda: " ".join(draw.sample(said.split(), 2)) if draw.random() < 0.4 else ""
        if kind == "nav" or kind in ("header", "aside") and draw.random() < 0.5:
            inner = "<ul>" + "".join(f'<li><a href="/">{own() or text(1, 2)}</a></li>' for _ in range(draw.randint(2, 9))) + "</ul>"
        elif kind == "form":
            inner = f"<label>{own() or text(1, 3)}</label><input><button>{own() or text(1, 2)}</button>"
        elif kind in ("section", "aside"):
            block = draw.choice(["p", "div", "li"])
            inner = f"<h3>{own() or text(1, 3)}</h3>" + "".join(
                f"<{block}>{own()} {text(3, 40)}</{block}>" for _ in range(draw.randint(1, 6)))
        else:
            inner = draw.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(f"{own()} {text(2, 16)}")
        return f"<{tag}{mark}>{inner}</{tag}>"

    def article() -> str:
        parts = [f"<h1>{text(1, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 14)):
            kind = draw.choice("p p p p p p p b h2 ul blockquote pre table div".split())
            if kind == "b":
                parts.append(f"<p><b>{text(1, 60)}<br><p>{text(1, 60)}</p>")
            elif kind == "ul":
                parts.append("<ul>" + "".join(f"<li>{text(2, 20)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
            elif kind == "table":
                parts.append(f"<table><tr><td>{text(1, 4)}</td><td>{text(1, 4)}</td></tr></table>")
            elif kind == "p" and draw.random() < 0.1:  # one word again and again
                parts.append(f"<p>{' '.join([word()] * draw.randint(2, 90))}</p>")
            else:
                parts.append(f"<{kind}>{text(1, 8) if kind == 'h2' or draw.random() < 0.2 else text(1, 90)}</{kind}>")
        if draw.random() < 0.3:  # articles often end with a few words
            said = draw.choice(list(_AROUND.values()))[1].split()
            first = draw.randrange(len(said))
            own = " ".join(said[first:first + draw.randint(1, 4)])  # also with words of the parts around
            parts.append(f"<p>{own + '.' if draw.random() < 0.3 else text(1, 5)}</p>")
        parts = [re.sub(r"<(p|h1|h2|ul|blockquote|pre|table|div)\b", r"<\1 data-main", x) for x in parts]
        if draw.random() < 0.3:
            parts.insert(draw.randint(1, len(parts)), around(draw.choice(["div", "form", "aside"])))
        if draw.random() < 0.2:
            parts.append(around("section"))
        tag = draw.choice(["article", "article", "main", "div", "section"])
        mark = f' {draw.choice(["class", "id"])}="{draw.choice(_ARTICLE)}"' if tag in ("div", "section") or draw.random() < 0.4 else ""
        return f"<{tag}{mark}>{''.join(parts)}</{tag}>"

    before = [around(x) for x in ("dialog", "header", "nav", "div", "form", "aside") if draw.random() < 0.45]
    after = [around(x) for x in ("section", "div", "aside", "form", "nav") if draw.random() < 0.35]
    after += [around("footer")] if draw.random() < 0.85 else []
    body = "".join([*before, article(), *after])
    for _ in range(draw.randint(0, 2)):
        body = f'<div class="{draw.choice(_WRAPPERS)}">{body}</div>'
    return f"<html><head><title>{text(1, 10)}</title></head><body>{body}</body></html>"
