"""Minimal synthetic HTML pages that follow the markup of the two crawled sites."""

from collections.abc import Iterable

from tests.support.tables import march_timestamp


def make_fetch_record(
    fetch_id: int,
    site: str,
    kind: str,
    path: str,
    body: str | bytes | None,
    day: int = 10,
) -> dict:
    content = {"image_bytes": body} if isinstance(body, bytes) else {"html": body}
    page_key = {"site": site, "kind": kind, "url": f"https://{site}.example{path}"}
    return {
        "fetch_id": fetch_id,
        **page_key,
        "fetched_at": march_timestamp(day),
        "html": None,
        "image_bytes": None,
        **content,
    }


def render_keyed_index(*parents: str) -> str:
    return "".join(
        f'<li class="categories-all-parents">{parent}</li>'
        for parent in ["first", *parents, "last"]
    )


def render_keyed_parent(heading: str, *hrefs: str) -> str:
    links = "".join(
        f'<li><a class="categories-all-child-link" href="{href}"> 小\n菜</a></li>'
        for href in hrefs
    )
    return f"{heading}<ul>{links}</ul>"


def render_keyed_listing(recipe_ids: Iterable) -> str:
    return "".join(
        f'<li class="browse-recipe-item"><a href="/recipes/{recipe_id}"><article data-recipe-id="{recipe_id}">'
        f'<h2 class="browse-recipe-name"> 菜\n{recipe_id}\t</h2></article></a></li>'
        for recipe_id in recipe_ids
    )


def render_keyed_recipe(
    description: str = "好吃", image_path: str = "/a.jpg", extra: str = ""
) -> str:
    return f"""{extra}
        <a data-gallery="recipe-imgs" href="https://keyed.example{image_path}"></a>
        <section class="description"><p>{description}</section>
        <div class="author-name"><a href="/users/cook">阿明</a></div>
        <div class="ingredients-groups">
            <a class="ingredient-search">鹽.糖</a><div class="ingredient-unit">1匙</div>
            <a class="ingredient-search">蛋</a><div class="ingredient-unit">2顆</div>
            <a class="ingredient-search">鹽、糖</a><div class="ingredient-unit">少許</div>
            <a class="ingredient-search">油</a>
        </div>
        <ol><li><figure><figcaption><p>切<br>丁</li><li><figure><figcaption><p></p></figcaption></figure></ol>
        <div class="servings-info info-block"><div class="info-content">\n2\n人份</div></div>
        <div class="time-info info-block"><div class="info-content"></div></div>
        <div class="recipe-detail-metas"><time datetime="2024-01-02"></time></div>"""


def render_flat_index(links: dict[str, str]) -> str:
    anchors = "".join(
        f'<div><a href="{href}">{name}</a></div>' for href, name in links.items()
    )
    return (
        f'<div class="flex flex-wrap links">{anchors}<div><a>no address</a></div></div>'
    )


def render_flat_listing(slugs: Iterable) -> str:
    return "".join(
        f'<li class="ranked-list__item"><a class="media" href="/recipes/{slug}"></a></li>'
        for slug in slugs
    )


def render_flat_recipe(
    description: str = "好吃",
    image_path: str = "/a.jpg",
    ingredient_lines: Iterable[str] = ("2顆 蛋",),
) -> str:
    ingredients = "".join(
        f"<div itemprop=ingredients>\n {line}&nbsp;</div>" for line in ingredient_lines
    )
    return f"""
        <SECTION CLASS='intro-container document-section'><H1>\u3000湯/麵\n</H1></SECTION>
        <div class=tofu_image><picture><source><img src="https://flat.example{image_path}"></picture></div>
        <div data-collapse-target="content">{description}</div>
        <div class="media my-sm" data-hidden-from=" 7 "><a><span><span>阿花</span></span></a></div>
        {ingredients}<p class="mb-sm inline">煮 &amp; 吃</p><div class="py-xs"><time> 昨天</time></div>"""
