"""Reference implementation of the crawl jobs that parses each page into a full element tree."""

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from html.parser import HTMLParser

from tests.plain.text import WHITE_SPACE

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
PAGE_SIZES = {"keyed": 18, "flat": 20}
CARD_SELECTORS = {
    "keyed": "li class=browse-recipe-item",
    "flat": "li class=ranked-list__item",
}


class Element:
    def __init__(
        self, tag: str | None, attributes: list[tuple], parent: "Element | None"
    ):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def is_at(self, *path: str) -> bool:
        """Return whether this element matches a parent-to-child path of `tag` or `tag name=value` selectors."""
        tag, _, condition = path[-1].partition(" ")
        name, _, value = condition.partition("=")
        is_match = self.tag == tag and (not name or self.attributes.get(name) == value)
        return is_match and (len(path) == 1 or self.parent.is_at(*path[:-1]))

    def all(self, *path: str) -> list["Element"]:
        return [element for element in self.descendants() if element.is_at(*path)]

    def first(self, *path: str, attribute: str | None = None) -> str | None:
        matches = self.all(*path)
        return (
            (matches[0].attributes.get(attribute) if attribute else matches[0].text)
            if matches
            else None
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = self.current = Element(None, [], None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.current.children.append(Element(tag, attrs, self.current))
        if tag not in VOID_TAGS:
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        self.current.children.append(data)


def _remove_characters(characters: str, text: str | None) -> str | None:
    return text and "".join(char for char in text if char not in characters)


def _clean_text(text: str | None) -> str | None:
    return text and text.replace("\n", "").strip(WHITE_SPACE)


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def _default_to_zero(text: str | None) -> str:
    return "0" if text is None else text


def _number_steps(elements: list[Element]) -> list[str]:
    return [f"{number}. {element.text}" for number, element in enumerate(elements, 1)]


def _deduplicate(rows: list[dict]) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def _parse_keyed_recipe(page: Element) -> tuple[dict, dict]:
    containers = page.all("div class=ingredients-groups")[:1]
    names = [
        name.text.replace(".", "、")
        for container in containers
        for name in container.all("a class=ingredient-search")
    ]
    amounts_by_name = dict(
        zip(
            names,
            [
                amount.text
                for container in containers
                for amount in container.all("div class=ingredient-unit")
            ],
        )
    )
    author_link = page.first("div class=author-name", "a", attribute="href")
    fields = {
        "description": page.first("section class=description", "p"),
        "author_id": author_link and author_link.split("/")[-1],
        "author": page.first("div class=author-name", "a"),
        "servings": _remove_characters(
            "\n",
            page.first("div class=servings-info info-block", "div class=info-content"),
        ),
        "cooking_time": _remove_characters(
            "\n", page.first("div class=time-info info-block", "div class=info-content")
        ),
        "ingredient_names": list(amounts_by_name),
        "ingredient_amounts": list(amounts_by_name.values()),
        "steps": _number_steps(page.all("li", "figure", "figcaption", "p")),
        "likes_text": _default_to_zero(page.first("span class=stat-content")),
        "published": page.first(
            "div class=recipe-detail-metas", "time", attribute="datetime"
        ),
        "views_text": _default_to_zero(
            _clean_text(page.first("div class=recipe-detail-meta-item"))
        ),
        "image_url": page.first("a data-gallery=recipe-imgs", attribute="href"),
    }
    return fields, {
        "ingredients": containers or None,
        "servings": fields["servings"],
        "time": fields["cooking_time"],
    }


def _parse_flat_recipe(page: Element) -> tuple[dict, dict]:
    title = _clean_text(
        page.first("section class=intro-container document-section", "h1")
    )
    fields = {
        "recipe_name": title and title.replace("/", "_"),
        "description": _clean_text(page.first("div data-collapse-target=content")),
        "author_id": _clean_text(
            page.first("div class=media my-sm", attribute="data-hidden-from")
        ),
        "author": _clean_text(page.first("div class=media my-sm", "a", "span", "span")),
        "servings": page.first("div class=servings mt-sm", "span"),
        "cooking_time": page.first("div", "span", "span class=mise-icon-text"),
        "ingredients": [
            _clean_text(line.text) for line in page.all("div itemprop=ingredients")
        ],
        "steps": _number_steps(page.all("p class=mb-sm inline")),
        "published": page.first("div class=py-xs", "time"),
        "image_url": page.first(
            "div class=tofu_image", "picture", "img", attribute="src"
        ),
    }
    return fields, {"title": title}


class Crawl:
    def __init__(self, fetches: list[dict]):
        self.fetches = sorted(
            fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )

    def pages(self, site: str, kind: str) -> list[tuple[dict, Element]]:
        fetches = (
            fetch
            for fetch in self.fetches
            if (fetch["site"], fetch["kind"]) == (site, kind)
        )
        latest_by_url = {
            fetch["url"]: fetch for fetch in fetches if fetch["html"] is not None
        }
        return [
            (fetch, TreeBuilder(fetch["html"]).root) for fetch in latest_by_url.values()
        ]

    @cached_property
    def categories(self) -> dict:
        keyed, flat = [], []
        for _, page in self.pages("keyed", "index"):
            for parent in page.all("li class=categories-all-parents")[1:-1]:
                for link in parent.all("ul", "li", "a class=categories-all-child-link"):
                    href = link.attributes.get("href", "")
                    ids = {
                        "category": _clean_text(parent.first("h3")),
                        "subcategory_id": _parse_int(f"{href}//".split("/")[2]),
                    }
                    if None not in ids.values():
                        name = _remove_characters("\n", link.text)
                        keyed.append(
                            {
                                **ids,
                                "subcategory": name,
                                "url": f"https://keyed.example{href}",
                            }
                        )
        for _, page in self.pages("flat", "index"):
            for link in page.all("div class=flex flex-wrap links", "div", "a"):
                if (href := link.attributes.get("href")) is not None:
                    flat.append(
                        {
                            "subcategory": _remove_characters(" \n", link.text),
                            "url": f"https://flat.example{href}",
                        }
                    )
        return {"keyed": _deduplicate(keyed), "flat": _deduplicate(flat)}

    @cached_property
    def listings(self) -> dict:
        """Recipe cards keyed by (site, listing URL), then by page number."""
        listings = {}
        for site, selector in CARD_SELECTORS.items():
            for fetch, page in self.pages(site, "listing"):
                if url_match := re.fullmatch(
                    r"(.*)\?page=([1-9][0-9]{0,8})", fetch["url"], re.DOTALL
                ):
                    listings.setdefault((site, url_match[1]), {})[int(url_match[2])] = (
                        page.all(selector)
                    )
        return listings

    @cached_property
    def cards(self) -> list[dict]:
        rows = []
        for (site, listing_url), pages in self.listings.items():
            for page, cards in pages.items():
                is_past_end = any(
                    number < page and len(page_cards) < PAGE_SIZES[site]
                    for number, page_cards in pages.items()
                )
                for pos, card in enumerate(cards, 1):
                    href = card.first(
                        "a" if site == "keyed" else "a class=media", attribute="href"
                    )
                    if href is None:
                        continue
                    row = {
                        "site": site,
                        "listing_url": listing_url,
                        "page": page,
                        "pos": pos,
                        "in_range": not is_past_end,
                    }
                    row.update(
                        recipe_url=f"https://{site}.example{href}",
                        recipe_id=None,
                        recipe_name=None,
                    )
                    if site == "keyed":
                        row["recipe_id"] = _parse_int(
                            card.first("a", "article", attribute="data-recipe-id")
                        )
                        row["recipe_name"] = _remove_characters(
                            " \n", card.first("h2 class=browse-recipe-name")
                        )
                    rows.append(row)
        return rows

    @cached_property
    def frontier(self) -> list[dict]:
        rows = []
        for site, url in {
            (site, row["url"])
            for site, categories in self.categories.items()
            for row in categories
        }:
            pages = self.listings.get((site, url), {})
            last_page = min(
                (
                    number
                    for number, cards in pages.items()
                    if len(cards) < PAGE_SIZES[site]
                ),
                default=None,
            )
            first_missing_page = next(
                number for number in itertools.count(1) if number not in pages
            )
            next_url = (
                None
                if last_page is not None and last_page < first_missing_page
                else f"{url}?page={first_missing_page}"
            )
            rows.append(
                {
                    "site": site,
                    "listing_url": url,
                    "n_pages": len(pages),
                    "last_page": last_page,
                    "next_url": next_url,
                }
            )
        return rows

    @cached_property
    def recipe_pages(self) -> list[dict]:
        """The latest version of each recipe page, with its parsed `fields` and `missing` required fields."""
        rows = []
        for site, parse_recipe in {
            "keyed": _parse_keyed_recipe,
            "flat": _parse_flat_recipe,
        }.items():
            for fetch, page in self.pages(site, "recipe"):
                fields, required = parse_recipe(page)
                required.update(
                    date=fields["published"],
                    description=fields["description"],
                    image=fields["image_url"],
                )
                required["author"] = (
                    None if fields["author_id"] is None else fields["author"]
                )
                missing = sorted(
                    name for name, value in required.items() if value is None
                )
                ids = {"site": site, "url": fetch["url"], "fetch_id": fetch["fetch_id"]}
                rows.append(
                    {
                        **ids,
                        "missing": missing,
                        "fields": {"url": fetch["url"], **fields},
                    }
                )
        return rows

    def recipes(self, site: str) -> dict:
        return {
            row["url"]: row["fields"]
            for row in self.recipe_pages
            if row["site"] == site and not row["missing"]
        }

    def documents(self, site: str) -> list[dict]:
        recipes, documents = self.recipes(site), []
        card_fields = [
            "listing_url",
            "page",
            "pos",
            *(["recipe_id", "recipe_name"] if site == "keyed" else []),
        ]
        for category, card in itertools.product(self.categories[site], self.cards):
            is_listed = (card["site"], card["listing_url"]) == (
                site,
                category["url"],
            ) and card["in_range"]
            if (
                is_listed
                and card["recipe_url"] in recipes
                and all(card[name] is not None for name in card_fields)
            ):
                listing_metadata = {
                    **category,
                    **{name: card[name] for name in card_fields},
                }
                documents.append(listing_metadata | recipes[card["recipe_url"]])
        return documents

    @cached_property
    def images(self) -> dict:
        """The earliest successful image fetch for each (site, directory, file name)."""
        files = {}
        for document in self.documents("keyed"):
            file = (
                "keyed",
                str(document["subcategory_id"]),
                f"{document['recipe_id']}.jpg",
            )
            files.setdefault(("keyed", document["image_url"]), []).append(file)
        for document in self.documents("flat"):
            file = (
                "flat",
                document["subcategory"],
                document["image_url"].split("/")[-1],
            )
            files.setdefault(("flat", document["image_url"]), []).append(file)
        image_fetches = [
            fetch
            for fetch in self.fetches
            if fetch["kind"] == "image" and fetch["image_bytes"] is not None
        ]
        return {
            file: fetch
            for fetch in reversed(image_fetches)
            for file in files.get((fetch["site"], fetch["url"]), [])
        }

    @cached_property
    def pending(self) -> list[dict]:
        listings = {(row["site"], row["listing_url"]) for row in self.frontier}
        cards = [
            card
            for card in self.cards
            if card["in_range"] and (card["site"], card["listing_url"]) in listings
        ]
        pending_keys = {
            (row["site"], "listing", row["next_url"])
            for row in self.frontier
            if row["next_url"]
        }
        pending_keys |= {(card["site"], "recipe", card["recipe_url"]) for card in cards}
        pending_keys |= {
            (site, "image", document["image_url"])
            for site in CARD_SELECTORS
            for document in self.documents(site)
        }
        attempts = Counter()
        for fetch in self.fetches:
            fetch_key = fetch["site"], fetch["kind"], fetch["url"]
            attempts[fetch_key] += 1
            if fetch["image_bytes" if fetch["kind"] == "image" else "html"] is not None:
                pending_keys.discard(fetch_key)
        return [
            {
                "site": site,
                "kind": kind,
                "url": url,
                "n_failed": attempts[site, kind, url],
            }
            for site, kind, url in pending_keys
        ]
