"""Web pages made up for training: every part of a page is known to be article or not."""

from __future__ import annotations

import random

from paddock.llm.dom import measure, parse

ARTICLES = ['<article>{}</article>', '<main>{}</main>', '<div class="content">{}</div>', '<div id="post-7" class="entry-content">{}</div>',
            '<section class="story">{}</section>', '<div class="article-body">{}</div>', '<article class="post">{}</article>',
            '<div>{}</div>', '<main><article>{}</article></main>', '<div id="main"><div class="text">{}</div></div>', '<td>{}</td>']
LISTS = ['<nav><ul>{}</ul></nav>', '<div class="menu"><ul>{}</ul></div>', '<ul id="navigation">{}</ul>', '<div class="breadcrumbs"><ul>{}</ul></div>',
         '<aside class="related"><ul>{}</ul></aside>', '<div class="share-buttons"><ul>{}</ul></div>', '<footer><ul>{}</ul></footer>']
ASIDES = ['<header><div>{}</div></header>', '<div class="ad">{}</div>', '<div class="advert-top"><p>{}</p></div>', '<aside>{}</aside>', '<aside class="sidebar"><p>{}</p></aside>',
          '<div class="cookie-notice"><p>{}</p></div>', '<footer>{}</footer>', '<footer><p>{}</p></footer>', '<form action="/s"><p>{}</p></form>',
          '<noscript>{}</noscript>', '<noscript><div><p>{}</p></div></noscript>', '<div id="sidebar"><p>{}</p></div>', '<div class="promo banner">{}</div>', '<div role="alert">{}</div>', '<div class="newsletter"><p>{}</p></div>', '<div id="header">{}</div>']
COMMENTS = ['<section class="comments">{}</section>', '<div id="comments">{}</div>', '<div class="reader-comments">{}</div>', '<ol class="comment-list">{}</ol>']


def _prose(chance: random.Random, least: int, most: int) -> str:
    words = ["".join(chance.choice(["ta", "re", "on", "is", "mel", "ku", "es", "ri", "an", "do"]) for _ in range(chance.randint(1, 4))) for _ in range(chance.randint(least, most))]
    return "".join(w + chance.choice([" ", " ", " ", " ", " ", " ", ", ", ". "]) for w in words).strip().capitalize() + "."


def _article(chance: random.Random) -> str:
    parts = [f"<h1>{_prose(chance, 3, 12)}</h1>"] if chance.random() < 0.8 else []
    for _ in range(chance.randint(1, 12)):
        text = _prose(chance, *chance.choice([(1, 6), (10, 60), (40, 150)]))
        parts.append(chance.choice(["<p>{}</p>"] * 8 + ["<p>{}", "<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<div>{}</div>", "<noscript><p>{}</p></noscript>",
                                                        "<p><a href='/x'>{}</a></p>", "<table><tr><td>{}</td></tr></table>"]).format(text))
    return "".join(parts)


def make_page(chance: random.Random) -> list[tuple[str, bool]]:
    """Parts of a page in order, each with whether it is the article."""
    links = lambda: "".join(f"<li><a href='/{i}'>{_prose(chance, 1, 4)[:-1]}</a></li>" for i in range(chance.randint(2, 9)))
    other = lambda: chance.choice(LISTS).format(links()) if chance.random() < 0.4 else chance.choice(ASIDES).format(_prose(chance, 3, 50))
    talk = [(chance.choice(COMMENTS).format("".join(f"<div><p>{_prose(chance, 4, 60)}</p></div>" for _ in range(chance.randint(1, 5)))), False)] if chance.random() < 0.4 else []
    return [*((other(), False) for _ in range(chance.randint(0, 4))), (chance.choice(ARTICLES).format(_article(chance)), True),
            *talk, *((other(), False) for _ in range(chance.randint(0, 4)))]


def labelled_nodes(pages: int, seed: int = 9) -> list[tuple[float, ...]]:
    """Measures of every node of made-up pages, each row ending in 1.0 for parts of the article."""
    chance, rows = random.Random(seed), []
    for _ in range(pages):
        parts = make_page(chance)
        wrapped = chance.random() < 0.5
        nodes = parse(("<div class='wrap'>{}</div>" if wrapped else "{}").format("".join(text for text, _ in parts)))
        tops = nodes[1 if wrapped else 0].children
        main = next(i for i, (_, own) in enumerate(parts) if own)
        article = {0, tops[main]} | ({1} if wrapped else set())
        for i, (node, values) in enumerate(zip(nodes, measure(nodes), strict=True)):
            if node.parent in article and i not in tops and node.parent >= tops[main]:
                article.add(i)
            rows.append((*values, float(i in article)))
    return rows
