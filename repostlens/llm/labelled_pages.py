"""Labelled web pages for training the block model, composed from common page parts.

The words are invented; only the markup around them carries information.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

# Parts around the main text. {s}: a short text, {t}: a sentence, {i}: list items with links,
# {r}: a random name, as many sites use names that say nothing.
BEFORE = [
    "<nav><ul>{i}</ul></nav>",
    "<header><h1>{s}</h1><p>{t}</p></header>",
    "<div class='menu'>{i}</div>",
    "<div id='cookie-notice'><p>{t}</p><button>{s}</button></div>",
    "<div class='ad'>{t}</div>",
    "<div class='advert banner'><p>{t} {t}</p></div>",
    "<form action='/search'><label>{s}</label><input name='q'></form>",
    "<div class='breadcrumb'><a href='/'>{s}</a> › <a href='/x'>{s}</a></div>",
    "<div class='alert notice' role='alert'>{t}</div>",
    "<div class='{r}'><ul>{i}</ul></div>",
    "<ul>{i}</ul>",
    "<div id='{r}'><a href='/'>{s}</a> <a href='/x'>{s}</a></div>",
]
AFTER = [
    "<footer>&copy; {s} &middot; {t}</footer>",
    "<aside class='sidebar'><h3>{s}</h3><p>{t}</p><ul>{i}</ul></aside>",
    "<section id='comments' class='comments'><h2>{s}</h2><div class='comment'><p>{t} {t}</p></div>"
    "<div class='comment'><p>{t}</p></div></section>",
    "<div class='comments'><h3>{s}</h3><p>{t} {t}</p><p>{t}</p><p>{t} {t} {t}</p><p>{t} {t}</p><p>{t}</p></div>",
    "<div id='comments'><p>{t} {t} {t}</p><p>{t} {t} {t} {t}</p><p>{t} {t} {t}</p><p>{t} {t} {t} {t}</p></div>",
    "<div class='related'><h4>{s}</h4>{i}</div>",
    "<div class='share social'>{i}</div>",
    "<form class='newsletter subscribe'><p>{t}</p><input type='email'></form>",
    "<div class='promo sponsored'>{t}</div>",
    "<div class='footer'><p>{t}</p></div>",
    "<div class='{r}'><h3>{s}</h3><ul>{i}</ul></div>",
    "<div id='{r}'>&copy; {s}</div>",
    "<div class='{r} widget tags'><h3>{s}</h3>{i}</div>",
]
# Elements that hold the main text: articles, blogs, news, wikis, manuals, tables, and none at all.
BODIES = ["<article>{m}</article>", "<main>{m}</main>", "<main><article class='post'>{m}</article></main>",
          "<div class='content'>{m}</div>", "<div id='main' class='article body'>{m}</div>",
          "<div class='entry text'>{m}</div>", "<div class='post-body'>{m}</div>",
          "<div class='{r}'><div class='story'>{m}</div></div>", "<div id='content'><div class='{r}'>{m}</div></div>",
          "<div class='document'><section>{m}</section></div>", "<table><tr><td>{i}</td><td>{m}</td></tr></table>",
          "<div class='{r}'>{m}</div>", "<div>{m}</div>", "{m}"]
# Parts inside that element which are not main text.
INSIDE = ["<div class='ad'>{t}</div>", "<aside>{t}</aside>", "<div class='share'>{i}</div>",
          "<section class='comments'><div class='comment'><p>{t} {t}</p></div></section>",
          "<nav>{i}</nav>", "<form><p>{t}</p></form>", "<footer><p>{t}</p></footer>"]


def labelled_pages(count: int = 480, seed: int = 5, bodies: Sequence[str] = BODIES) -> list[tuple[str, set[str]]]:
    """Pages as (html, texts of their main blocks); the same for equal arguments."""
    rng = random.Random(seed)
    used: set[str] = set()

    def words(least: int, most: int) -> str:
        # No text occurs twice, so a text identifies its block. Short ones matter: main text has them too.
        while True:
            made = " ".join("".join(rng.choices("aeiorstnlm", k=rng.randint(1, 8)))
                            for _ in range(rng.randint(least, most) + 1)).capitalize()
            if made not in used:
                used.add(made)
                return made

    def fill(part: str) -> str:
        while "{" in part:
            item = "".join(f"<li><a href='/{n}'>{words(0, 2)}</a></li>" for n in range(rng.randint(2, 6)))
            name = "".join(rng.choices("bcdfghjkpquvwxyz", k=6))
            part = part.replace("{r}", name, 1).replace("{i}", item, 1).replace("{s}", words(0, 4), 1).replace("{t}", f"{words(1, 25)}.", 1)
        return part

    pages = []
    for _ in range(count):
        main, inner = set(), []
        for n in range(rng.randint(1, 12)):
            text = words(0, 6) if n == 0 and rng.random() < 0.7 else words(*rng.choice(((0, 3), (5, 30), (30, 120)))) + rng.choice("..!|*")
            main.add(text := text if rng.random() < 0.9 else f"© {text}")
            inner.append(f"<h1>{text}</h1>" if n == 0 else rng.choice(
                ("<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<li>{}</li>", "<p><a href='/'>{}</a></p>", "<h2>{}</h2>", "<blockquote>{}</blockquote>")).format(text))
        if rng.random() < 0.4:
            inner.insert(rng.randint(1, len(inner)), fill(rng.choice(INSIDE)))
        before = [fill(part) for part in rng.sample(BEFORE, rng.randint(1, 4))]
        # Now and then other parts hold more text than the article.
        after = [fill(part * rng.choice((1, 1, 1, 1, 5))) for part in rng.sample(AFTER, rng.randint(1, 4))]
        start, end = rng.choice(bodies).split("{m}")
        body = fill(start) + "".join(inner) + end
        pages.append((f"<html><body>{''.join(before)}{body}{''.join(after)}</body></html>", main))
    return pages
