"""Web pages made by rule, with known main text, to train the block labeller on."""

from __future__ import annotations

import html
import random

# Class words of containers that hold an article, and of those that never do.
MAIN_NAMES = ["article", "body", "content", "entry", "main", "post", "story", "text"]
OTHER_NAMES = [
    "ad", "ads", "advert", "advertisement", "alert", "author", "banner", "bar", "breadcrumb",
    "breadcrumbs", "colophon", "comment", "comments", "consent", "cookie", "cookies",
    "disclaimer", "discussion", "disqus", "footer", "form", "gdpr", "header", "imprint", "links",
    "login", "masthead", "menu", "meta", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pager", "pagination", "popup", "promo", "recommended", "related", "replies",
    "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "tags", "thread", "toolbar", "topbar", "trending", "widget"]
PLAIN_NAMES = ["box", "col", "container", "inner", "left", "page", "row", "section", "site",
               "wrap", "wrapper"]
OTHER_TAGS = ["nav", "header", "footer", "aside", "form"]
BOILERPLATE = [
    "accept", "advertisement", "all rights reserved", "comments", "cookies", "copyright", "home",
    "log in", "menu", "newsletter", "privacy", "read more", "reply", "search", "share",
    "sign up", "subscribe", "terms", "we use cookies"]


class PageMaker:
    """Makes (html, blocks of main text) pairs; the same seed makes the same pages.

    ``invented`` is the share of named containers whose names are random
    letters, so that only structure and neighbours tell what they hold.
    """

    def __init__(self, seed: int, invented: float = 0.4) -> None:
        self.rng = random.Random(seed)
        self.invented = invented

    def name(self, known: list[str]) -> str:
        rng = self.rng
        if rng.random() < self.invented:
            return "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9)))
        return rng.choice(known)

    def words(self, low: int, high: int) -> str:
        """Words of random letters, so that only their place tells what they are."""
        rng = self.rng
        return " ".join("".join(rng.choices("abcdeghilmnoprstuvé", k=rng.randint(1, 9)))
                        for _ in range(rng.randint(low, high))).capitalize() + rng.choice("..,&!")

    def opened(self, tag: str, names: list[str]) -> str:
        if not names:
            return f"<{tag}>"
        value = self.rng.choice(["-", " ", "_"]).join(names)
        return f'<{tag} {self.rng.choice(["class", "class", "id"])}="{value}">'

    def discussion(self) -> str:
        """What readers wrote under an article."""
        rng = self.rng
        name = self.name(OTHER_NAMES)
        notes = "".join(
            f"{self.opened('div', [name])}<b>{self.words(1, 2)}</b><p>{self.words(2, 50)}</p>"
            f"{rng.choice(['', '<a href=#>Reply</a>'])}</div>" for _ in range(rng.randint(1, 5)))
        head = rng.choice([f"{rng.randint(1, 99)} comments", "Comments", "Leave a reply"])
        tag = rng.choice(["h2", "h3", "h4", "p"])
        return f"<{tag}>{head}</{tag}>{notes}"

    def other(self, depth: int = 0, within: bool = False) -> str:
        """Anything that is not main text: menus, adverts, notices, forms, comments.

        ``within`` an article an invented name is only given to what its inside tells.
        """
        rng = self.rng
        kind = rng.random()
        if kind < 0.3:
            items = [f'<li><a href="/{i}">{self.words(1, 3)}</a></li>'
                     for i in range(rng.randint(2, 9))]
            inside = f"<ul>{''.join(items)}</ul>"
        elif kind < 0.4:
            inside = f"<label>{self.words(1, 3)}</label><button>{self.words(1, 2)}</button>"
        elif kind < 0.5:
            inside = self.discussion()
        elif kind < 0.7:
            inside = "".join(f"<p>{html.escape(self.words(3, 60))}</p>"
                             for _ in range(rng.randint(1, 4)))
        elif kind < 0.78 and depth < 2:
            inside = f"<div>{self.other(depth + 1, within)}</div><h3>{self.words(1, 5)}</h3>"
        else:
            inside = html.escape(self.words(2, 25))
        if rng.random() < 0.3:
            inside += f"<p>{rng.choice(BOILERPLATE)} {self.words(0, 4)}</p>"
        tag = rng.choice([*OTHER_TAGS, "div", "div", "section"])
        names = []
        if tag not in OTHER_TAGS or rng.random() < 0.4:
            names = [rng.choice(OTHER_NAMES) if within and kind >= 0.5 else self.name(OTHER_NAMES)]
            if rng.random() < 0.3:
                names.insert(rng.randint(0, 1), self.name(PLAIN_NAMES))
        return f"{self.opened(tag, names)}{inside}</{tag}>"

    def page(self) -> tuple[str, list[str]]:
        rng = self.rng
        main: list[str] = []
        inside = []

        def add(tag: str, low: int, high: int) -> None:
            text = self.words(low, high)
            if rng.random() < 0.15:
                # Articles say such things too: their place decides, not the words.
                text = f"{rng.choice(BOILERPLATE).capitalize()} {self.words(1, 2)}"
            main.append(text)
            inside.append(f"<{tag}>{html.escape(text)}</{tag}>")

        titled = rng.random() < 0.9
        if titled:
            add("h1", 1, 14)
        for _ in range(rng.choice([0, 1, 2, 5, 12, 25])):
            kind = rng.random()
            if kind < 0.75:
                add("p", 1, rng.choice([2, 90, 90, 90]))
            elif kind < 0.85:
                add(rng.choice(["h2", "h3", "blockquote", "pre", "figcaption"]), 1, 12)
            elif kind < 0.92:
                inside.append("<ul>")
                for _ in range(rng.randint(1, 5)):
                    add("li", 1, 20)
                inside.append("</ul>")
            else:
                inside.append(self.other(within=True))
        if rng.random() < 0.25:
            # The text below the heading in a container of its own.
            names = [self.name([*MAIN_NAMES, *PLAIN_NAMES])] if rng.random() < 0.8 else []
            inside[titled:] = [self.opened("div", names), *inside[titled:], "</div>"]
        # Without a title only the tag can tell it from the rest.
        tag = rng.choice(["article", "article", "article", "main", *["div", "section"] * titled])
        names = [self.name(MAIN_NAMES)] if tag in ("div", "section") or rng.random() < 0.2 else []
        body = f"{self.opened(tag, names)}{''.join(inside)}</{tag}>"
        if rng.random() < 0.4:
            body = f"{self.opened('div', [self.name(PLAIN_NAMES)])}{body}{self.other()}</div>"
        around = [[self.other() for _ in range(rng.randint(0, 3))] for _ in range(2)]
        return f"<html><body>{''.join(around[0])}{body}{''.join(around[1])}</body></html>", main
