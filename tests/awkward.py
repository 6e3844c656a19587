"""Small input tables consisting mostly of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
"""

import math
import random
from html import escape

from tests.support import day, make_timestamp

NBSP = "\N{NO-BREAK SPACE}"


def selector(
    tag, match_kind, class_value, attr_name=None, spacing="keep", fallback=None
):
    return tag, match_kind, class_value, attr_name, spacing, fallback


RETAILER_SPECS = [
    (
        "ashvane",
        "https://a.example/en/{category}?&page={page}",
        "zip",
        True,
        "first_digits",
        "fail",
        None,
        selector("a", "exact", "p name", "title"),
        selector("span", "token", "price"),
        selector("div", "token", "size"),
        selector("p", "token", "count"),
    ),
    (
        "brackmoor",
        "https://b.example/shop/{category}/all?page={page}",
        "tile",
        True,
        "last_whole",
        "fail",
        selector("li", "exact", "tile-box wide"),
        selector("a", "exact", "p name", None, "trim", "N/A"),
        selector("span", "token", "price", None, "trim", "Out of Stock"),
        None,
        selector("p", "token", "count"),
    ),
    (
        "corvelle",
        "https://c.example/browse/{category}?display=2400",
        "tile",
        False,
        "first_digits",
        "skip",
        selector("li", "contains", "tile-"),
        selector("a", "token", "name", "title", "trim", "N/A"),
        selector("span", "token", "price", None, "collapse", "N/A"),
        selector("div", "token", "size", None, "collapse", "N/A"),
        selector("p", "token", "count"),
    ),
]
RETAILERS = ["ashvane", "brackmoor", "corvelle", "007 & Söns 50%+ [x]"]
CATEGORIES = ["tea", "Tea", "caf%C3%A9", "{page}"]
BRANDS = [
    "Oak",
    "Oak Farm",
    "Oak",
    "M&S (UK)",
    "A+|B.",
    " Hill",
    "ea",
    "\\E",
    "🌶",
    "Éclair",
    "OAK",
    "",
    None,
]
WORDS = [
    "Oak",
    "Oak Farm",
    "OOakak",
    "M&S (UK)",
    "A+|B.",
    "Hill",
    "Tea",
    "tea",
    "Green",
    "Mint",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "🌶",
    "7Up",
    "３",
    '"Best"',
    "a,b",
    "back\\",
    "x\r\ny",
    "z\rz",
    "#1",
]
NAMES = [
    "Green Tea",
    "Oak Green Tea",
    f" Green{NBSP} Tea\n",
    "tea green",
    "Mint",
    "Oak Mint 250g",
    "N/A",
    " N/A ",
    "",
    " ",
]
PRICES = [
    "£1.00",
    "£0.90",
    "£1.10",
    "1.29",
    "£2",
    "89p",
    "2 for £3",
    "0 for £3",
    "Now £1.50 each",
    "£1,299.00",
    "£0.00",
    "-£1.00",
    "££1.00",
    f"£1.25{NBSP}",
    "\n £ 3.10\n",
    "£2.10/kg",
    "1,29",
    "1e2",
    "1e999",
    ".5",
    "5.",
    "NaN",
    "Infinity",
    "1.0f",
    "0x10",
    "١٢",
    "N/A",
    "n/a",
    "Out of Stock",
    " Out of Stock ",
    "",
]
WEIGHTS = [
    "500g",
    "500g",
    "400g",
    "250 G",
    "0.5kg",
    "1.5L",
    "75cl",
    "2 litres",
    "6 x 330ml",
    "6×330ML",
    "1,000g",
    "4 per pack",
    "4pk",
    " Each ",
    "per kg",
    "x2",
    "0g",
    "70gé",
    "12 large",
    "1.2.5kg",
    "400g (£2.10 per 100g)",
    "N/A",
    "",
]


def tile(name, price="£1.00", weight="500g"):
    """Return a well-formed HTML product tile that all three retailer specs can parse."""
    return (
        f'<li class="tile-box wide"><a class="p name" title="{escape(name)}">{escape(name)}</a>'
        f'<span class="big price">{price}</span><div class="size">{weight}</div></li>'
    )


def listing(*tiles, count="1"):
    return f'<html><body><p class="count">{count}</p><ul>{"".join(tiles)}</ul></body></html>'


def make_fetch_row(page_id, retailer, html, category="tea", page_no=1, on=0):
    url = f"https://x.example/en/{category}?page={page_no}"
    return page_id, retailer, day(on), make_timestamp(on, minutes=page_id), url, html


def _random_name(rng):
    return (
        rng.choice(NAMES)
        if rng.random() < 0.5
        else " ".join(rng.choices(WORDS, k=rng.randint(1, 4)))
    )


def _maybe_corrupt_html(rng, html):
    corruptions = [
        ("</li>", ""),
        ("</span>", ""),
        ("title=", "alt="),
        ("title=", "title=x TITLE="),
        ("big price", "Price"),
        ("p name", "name p"),
        ("p name", " p\n name"),
        ('<div class="size">', "<DIV CLASS=size>"),
        ("</a>", "</em><br></a>"),
        ("<span", '<span class="price"/><span'),
        ("<span", '<!-- <span class="price">£9</span> --><span'),
        ("</div>", '<script>"</div><li class=tile-x>"</script> &amp; 1 < 2</div>'),
        ("<a ", "<a data-x='a>b' href=/p/ hidden "),
        ("tile-box", "tile-offer"),
    ]
    return html.replace(*rng.choice(corruptions), 1) if rng.random() < 0.2 else html


def _random_html(rng):
    if rng.random() < 0.2:
        return rng.choice([None, None, None, "", "busy"])
    facets = [
        f'<h6 class="facet-checkbox">{text}</h6>'
        for text in (" Oak (3) ", "Vegan (1)", "Te(2)a (1234567890)", "(4)", "Mint")
    ]
    facets.append(
        f'<span class="align-left text-capitalize">{rng.choice([" Brand", " Brand", "Brand"])}</span>'
    )
    tiles = [
        _maybe_corrupt_html(
            rng,
            tile(
                rng.choice(NAMES),
                rng.choice(PRICES),
                rng.choice(WEIGHTS[: rng.choice([3, 99])]),
            ),
        )
        for _ in range(rng.randint(0, 7))
    ]
    count = rng.choice(
        ["6", "6", "6", " 5 ", "of 4", "2,400 products", "0", "many", "1234567890"]
    )
    html = listing(*rng.sample(facets, len(facets)), *tiles, count=count)
    return rng.choice(
        [
            html,
            html,
            html.replace("</html>", "</HTML>"),
            html.removesuffix("</ul></body></html>"),
        ]
    )


def _random_url(rng):
    base_url = f"https://x.example/en/{rng.choice([*CATEGORIES, 'tea', 'tea', 'tea', 'unasked'])}"
    suffixes = [
        "",
        "/all?perpage=3",
        "?page=0",
        "?page=x&page=2",
        "?page&page=2",
        "#?page=2",
        "?&page=02#top",
        "?page=1234567890",
    ]
    edge_case_urls = [base_url + suffix for suffix in suffixes] + [
        "about:blank",
        "https://x.example/en",
        "https://x.example/en//a",
        base_url + "#a b",
    ]
    return (
        rng.choice(edge_case_urls)
        if rng.random() < 0.3
        else f"{base_url}?page={rng.randint(1, 7)}"
    )


def _random_fetch_row(rng, page_id):
    retailer = rng.choice(RETAILERS)
    day_offset = rng.choice([900, 901, 904])
    html = _random_html(rng)
    if html and day_offset == 904 and retailer != "ashvane":
        html = html.replace("big price", "big cost")
    return (
        page_id,
        retailer,
        day(day_offset),
        make_timestamp(900, minutes=15 * rng.randint(0, 40)),
        _random_url(rng),
        html,
    )


def _random_csv(rng):
    headers = [
        "product_name,price,weight,category",
        'category,"price",product_name',
        "\N{BYTE ORDER MARK}price,product_name,category",
    ]
    header = rng.choice(
        [*headers * 3, "product_name,price,price,category", "name,price,category", ""]
    )
    fields = [
        "Tea",
        " Tea ",
        "",
        '""',
        '"a,b"',
        '"a""b"',
        '"a\r\n\nb"',
        '"a"b"c',
        'a"b',
        "a\rb",
        "N/A",
        "£1",
        '""""',
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([0, 1, 3, 3, 3, 4, 4, 5])))
        for _ in range(rng.randint(0, 8))
    ]
    return rng.choice(["\n", "\r\n"]).join([header, *lines]) + rng.choice(
        ["", "\n", "\n\n", '\na,b,"open\nc,d,e']
    )


def _random_observations(rng):
    prices = [1.0] * 6 + [
        0.9,
        0.9,
        0.95,
        1.1,
        0.8,
        0.2,
        5.0,
        None,
        None,
        None,
        0.0,
        -1.0,
        math.nan,
        math.inf,
    ]
    rows = []
    for product_id in range(1, 70):
        for retailer in rng.sample(RETAILERS, rng.choice([1, 1, 2])):
            day_offset = rng.choice([0, 0, 35, 70, 105, 366])
            for _ in range(rng.choice([1, 2, 6, 30])):
                landed_at = make_timestamp(
                    day_offset + rng.choice([0] * 8 + [1, 14, 60]),
                    microseconds=rng.choice([0, 0, 0, 1, -1]),
                )
                observation_id = len(rows) * 7919 % 10007
                observation = (
                    observation_id,
                    retailer,
                    product_id,
                    day(day_offset),
                    rng.choice(prices),
                    landed_at,
                )
                rows += [observation] * rng.choice([1, 1, 2])
                day_offset += rng.choice([0, 1, 7, 7, 7, 14, 15, 28, 28, 42, 100])
    return rows


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    key_templates = [
        "a/{}_20240101.csv",
        "{}_20240102.csv",
        "b/c/{}_x_20240229.csv",
        "{}_20230229.csv",
        "{}/_20240101.csv",
        "{}_20240101.CSV",
    ]
    return {
        "retailer_specs": RETAILER_SPECS,
        "brand_names": [(brand,) for brand in BRANDS],
        "requested_categories": [
            (retailer, category)
            for retailer in RETAILERS[:3]
            for category in (*CATEGORIES, "tea", "never")
        ],
        "listing_pages": [_random_fetch_row(rng, page_id) for page_id in range(400)],
        "pages": [
            (1, None, None),
            (
                2,
                "u",
                "<nav><a href>x</a><nav></nav><a href='/a?b=1&amp;c'> A\n<b>B</nav>"
                "<a>no</a><a href=c>C<h1>One <i>h</h1><h1>Two",
            ),
        ],
        "export_files": [
            (
                file_id,
                f"{rng.randint(0, 9)}/"
                + rng.choice(key_templates[:3] * 3 + key_templates).format(
                    rng.choice(RETAILERS)
                ),
                make_timestamp(rng.randint(0, 1)),
                maybe_null(_random_csv(rng)),
            )
            for file_id in range(120)
        ],
        "raw_products": [
            (
                row_id,
                rng.choice(RETAILERS),
                day(rng.choice([0, 1, 7])),
                make_timestamp(rng.randint(0, 1)),
                rng.choice([*CATEGORIES, ""]),
            )
            + (
                maybe_null(_random_name(rng)),
                maybe_null(rng.choice(PRICES[: rng.choice([4, 99])])),
                maybe_null(rng.choice(WEIGHTS[: rng.choice([2, 99])])),
            )
            for row_id in range(600)
        ],
        "product_catalog": [
            (
                product_id,
                rng.choice(RETAILERS),
                rng.choice(CATEGORIES),
                maybe_null(
                    _random_name(rng) if product_id > 70 else rng.choice(NAMES[:6])
                ),
            )
            + (
                maybe_null(rng.choice(WEIGHTS[: 5 if product_id < 70 else 99])),
                maybe_null(rng.choice(["drinks", "pantry", "unknown"])),
            )
            for product_id in range(3, 250)
        ],
        "price_history": _random_observations(rng),
        "price_watches": [
            (
                watch_id,
                rng.randint(1, 3),
                rng.randint(0, 40),
                rng.choice([None, math.nan, 0.0, -1.0, 0.1, 0.5, math.inf]),
            )
            + (day(rng.choice([0, 70, 400])), rng.choice([None, day(70), day(500)]))
            for watch_id in range(150)
        ],
        "match_labels": [
            (
                label_id,
                rng.randint(0, 250),
                rng.randint(0, 250),
                rng.choice([True, False, None]),
            )
            for label_id in range(90)
        ],
    }
