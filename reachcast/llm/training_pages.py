"""Made-up web pages with known main text, to train the block classifier on.

Each page draws its own layout: which blocks surround the article, how they are
named, and which ones stand inside it. Texts are nonsense; only their lengths,
links and punctuation matter.
"""

from __future__ import annotations

from random import Random

from reachcast.llm.dom import MARK

_SYLLABLES = "an be co di en fo ga he in ka lo mi no or pa re si to un ver".split()
_MAIN = ("article", "main", "section", "div class='content'", "div class='post'", "div id='story'", "div class='entry-content'",
         "div class='article-body'", "div role='main'", "div", "div class='x1'")
_AROUND = {
    "menu": ("nav", "div class='menu'", "div id='navbar'", "ul class='nav'", "div class='breadcrumbs'", "div"),
    "head": ("header", "div class='header'", "div id='masthead'", "div class='site-head'"),
    "foot": ("footer", "div class='footer'", "div id='copyright'", "div class='legal'"),
    "side": ("aside", "div class='sidebar'", "div class='widget'", "div class='related'", "section class='trending'"),
    "ad": ("div class='ad'", "div class='ads'", "div class='promo'", "aside class='sponsored'", "p class='advert'"),
    "notice": ("div class='cookie-notice'", "div id='consent'", "div class='alert'", "div class='popup'", "p class='notice'"),
    "form": ("form", "div class='newsletter'", "form class='search'", "div class='subscribe'"),
    "comments": ("section class='comments'", "div id='comments'", "div class='discussion'", "ol class='comment-list'", "div id='disqus'"),
    "share": ("div class='share'", "ul class='social'", "div class='tags'", "p class='byline'"),
}

# How often each kind stands before and after the main text.
_ABOVE = {"head": 0.5, "menu": 0.8, "notice": 0.3, "ad": 0.4, "form": 0.2}
_BELOW = {"comments": 0.4, "side": 0.5, "ad": 0.3, "form": 0.2, "notice": 0.2, "menu": 0.2, "foot": 0.8}


def _text(random: Random, words: int) -> str:
    made = ["".join(random.choices(_SYLLABLES, k=random.randint(1, 4))) for _ in range(words)]
    for at in range(len(made)):
        if at == len(made) - 1 or random.random() < 0.1:
            made[at] += random.choice(".,.")
    return " ".join(made).capitalize()


def _tagged(opening: str, inner: str, mark: str = "") -> str:
    return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"


def _extra(random: Random, kind: str) -> str:
    opening = random.choice(_AROUND[kind])
    item = "li" if opening.startswith(("ul", "ol")) else "div"
    if kind == "comments":
        inner = "".join(_tagged(item, f"<p>{_text(random, random.randint(3, 80))}</p>") for _ in range(random.randint(1, 8)))
        inner = inner if item == "li" else f"<h3>{_text(random, 1)}</h3>{inner}"
    elif kind in ("menu", "share") or kind in ("side", "foot") and random.random() < 0.6:
        links = [f"<a href='/'>{_text(random, random.randint(1, 4))}</a>" for _ in range(random.randint(2, 12))]
        listed = "".join(f"<li>{x}</li>" for x in links)
        if item == "li":
            inner = listed
        else:
            inner = f"<ul>{listed}</ul>" if random.random() < 0.6 else " ".join(links)
    elif kind == "head":
        inner = f"<h1>{_text(random, 2)}</h1><p>{_text(random, random.randint(2, 8))}</p>"
    else:
        inner = _text(random, random.randint(2, 40))
        if random.random() < 0.4 and not opening.startswith("p"):
            inner = f"<p>{inner}</p><p>{_text(random, random.randint(2, 25))}</p>"
    return _tagged(opening, inner)


def training_page(seed: int) -> str:
    """The page of this number; blocks of its main text carry the attribute `MARK`."""
    random = Random(seed)
    mark = f" {MARK}"
    parts = [_tagged(random.choice(("h1", "h1", "h2")), _text(random, random.randint(3, 12)), mark)] if random.random() < 0.8 else []
    for _ in range(random.choice((1, 1, 2, 3, 5, 8, 14, 25))):
        kind, words = random.random(), random.choice((1, 2, 5, 15, 40, 80, 150))
        if kind < 0.8:
            parts.append(_tagged("p", _text(random, words), mark))
        elif kind < 0.86:
            parts.append(_tagged("h3", _text(random, random.randint(1, 8)), mark))
        elif kind < 0.92:
            parts.append(_tagged("ul", "".join(_tagged("li", _text(random, random.randint(2, 25)), mark) for _ in range(random.randint(2, 6)))))
        elif kind < 0.96:
            parts.append(_tagged("blockquote", _text(random, words), mark))
        else:
            cells = "".join(_tagged("tr", "".join(_tagged("td", _text(random, 2), mark) for _ in range(3))) for _ in range(3))
            parts.append(_tagged("table", cells))
    for kind, chance in (("ad", 0.3), ("share", 0.3), ("side", 0.15), ("form", 0.15), ("notice", 0.1)):
        if random.random() < chance:
            parts.insert(random.randint(0, len(parts)), _extra(random, kind))
    main = _tagged(random.choice(_MAIN), "".join(parts))
    if random.random() < 0.3:
        main = _tagged(random.choice(("div", "main", "div class='wrapper'", "div class='container'")), main)
    top = [_extra(random, kind) for kind, chance in _ABOVE.items() if random.random() < chance]
    end = [_extra(random, kind) for kind, chance in _BELOW.items() if random.random() < chance]
    random.shuffle(top)
    return f"<html><head><title>{_text(random, 4)}</title></head><body>{''.join(top)}{main}{''.join(end)}</body></html>"
