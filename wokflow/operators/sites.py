"""Base URLs, page sizes and CSS selectors for the two crawled sites.

Site `keyed` has numeric recipe IDs and separates ingredient names from amounts. Site `flat` does neither.
"""

from wokflow.operators.markup import Layout, Pick

KEYED = "keyed"
FLAT = "flat"
SITES = (KEYED, FLAT)

BASE_URLS = {KEYED: "https://keyed.example", FLAT: "https://flat.example"}

# A listing page with fewer cards than this is the last page.
CARDS_PER_PAGE = {KEYED: 18, FLAT: 20}

# Field selectors, keyed by site and page type.
LAYOUTS = {
    (KEYED, "index"): Layout(
        block='li[class="categories-all-parents"]',
        block_fields={
            "category": Pick("h3"),
            "name": Pick('ul > li > a[class="categories-all-child-link"]'),
            "href": Pick('ul > li > a[class="categories-all-child-link"]', "href"),
        },
    ),
    (KEYED, "listing"): Layout(
        block='li[class="browse-recipe-item"]',
        block_fields={
            "href": Pick("a", "href"),
            "id": Pick("a > article", "data-recipe-id"),
            "name": Pick('h2[class="browse-recipe-name"]'),
        },
    ),
    (KEYED, "recipe"): Layout(
        fields={
            "image": Pick('a[data-gallery="recipe-imgs"]', "href"),
            "description": Pick('section[class="description"] > p'),
            "author": Pick('div[class="author-name"] > a'),
            "author_key": Pick('div[class="author-name"] > a', "href"),
            "steps": Pick("li > figure > figcaption > p"),
            "servings": Pick(
                'div[class="servings-info info-block"] > div[class="info-content"]'
            ),
            "time": Pick(
                'div[class="time-info info-block"] > div[class="info-content"]'
            ),
            "date": Pick('div[class="recipe-detail-metas"] > time', "datetime"),
            "likes": Pick('span[class="stat-content"]'),
            "views": Pick('div[class="recipe-detail-meta-item"]'),
        },
        block='div[class="ingredients-groups"]',
        block_fields={
            "names": Pick('a[class="ingredient-search"]'),
            "amounts": Pick('div[class="ingredient-unit"]'),
        },
    ),
    (FLAT, "index"): Layout(
        fields={
            "name": Pick('div[class="flex flex-wrap links"] > div > a'),
            "href": Pick('div[class="flex flex-wrap links"] > div > a', "href"),
        },
    ),
    (FLAT, "listing"): Layout(
        block='li[class="ranked-list__item"]',
        block_fields={"href": Pick('a[class="media"]', "href")},
    ),
    (FLAT, "recipe"): Layout(
        fields={
            "title": Pick('section[class="intro-container document-section"] > h1'),
            "image": Pick('div[class="tofu_image"] > picture > img', "src"),
            "description": Pick('div[data-collapse-target="content"]'),
            "author": Pick('div[class="media my-sm"] > a > span > span'),
            "author_key": Pick('div[class="media my-sm"]', "data-hidden-from"),
            "ingredients": Pick('div[itemprop="ingredients"]'),
            "steps": Pick('p[class="mb-sm inline"]'),
            "servings": Pick('div[class="servings mt-sm"] > span'),
            "time": Pick('div > span > span[class="mise-icon-text"]'),
            "date": Pick('div[class="py-xs"] > time'),
        },
    ),
}
