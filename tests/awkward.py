"""Small edge-case tables covering boundary values, ties and malformed data.

All data, including the passwords, addresses and corrupted text, is synthetic.
"""

import json
from datetime import date, datetime

parse_ts = datetime.fromisoformat
MAX_LONG = 2**63 - 1


def _with_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def _make_profile(registered_at):
    return {
        "email": "someone@example.com",
        "registration_date": registered_at and parse_ts(registered_at),
    }


USER_EVENTS = [
    (1, "login", 0, parse_ts("2024-01-01 23:59:59"), _make_profile("2024-01-01")),
    (1, "login", 0, parse_ts("2024-01-01 23:59:59"), _make_profile("2024-01-01")),
    (
        1,
        "purchase",
        2**32 - 1,
        parse_ts("2024-01-02 00:00:00"),
        _make_profile("2024-07-30"),
    ),
    (2, "login", 0, parse_ts("2024-01-01 00:00:00"), None),
    (2, "Login", 5, parse_ts("2024-01-08 23:59:59"), _make_profile("2023-01-01")),
    (3, "", 0, parse_ts("2024-01-01 12:00:00"), _make_profile(None)),
    (
        3,
        " login",
        0,
        parse_ts("2024-01-01 12:00:00"),
        _make_profile("2024-07-01 23:59:59"),
    ),
    (3, "login", 0, parse_ts("2024-01-01 12:00:00"), _make_profile("2024-07-20")),
    (3, "login", 0, parse_ts("2024-01-09 00:00:00"), None),
    (63, "view", 1, parse_ts("2024-02-03 23:59:59"), _make_profile("2024-07-02")),
    (64, "view", 1, parse_ts("2024-02-04 00:00:00"), _make_profile("2024-01-01")),
    (64, "view", 1, parse_ts("2024-07-18 00:00:00"), _make_profile("2024-01-01")),
    (-1, "view", 1, parse_ts("2024-03-10 02:30:00"), _make_profile("2024-01-01")),
    (-1, "view", 1, parse_ts("2024-07-02 00:00:00"), _make_profile("2024-01-01")),
    (-65, "view", 1, parse_ts("2024-07-02 00:00:01"), _make_profile("2024-01-01")),
    (MAX_LONG, "view", 2, parse_ts("2024-07-02 00:00:01"), _make_profile("2024-01-01")),
    (
        MAX_LONG,
        "purchase",
        2,
        parse_ts("2024-07-17 23:59:59"),
        _make_profile("2024-01-01"),
    ),
    (-MAX_LONG - 1, "view", 3, parse_ts("2024-07-31 10:00:00"), None),
    (0, "view", 3, parse_ts("2024-08-05 10:00:00"), _make_profile("2020-01-01")),
    (0, "view", 3, parse_ts("1969-12-31 23:59:59"), _make_profile("2020-01-01")),
]

LOGIN_OUTBOX = _with_row_ids(
    [
        ("ann", "login", parse_ts("2024-03-10 02:30:00.999999"), True),
        ("bob", "login", parse_ts("2024-01-01"), True),
        ("cat", "login", parse_ts("2024-01-01"), None),
        (' "q"\\ \n😀 ', "", parse_ts("2024-11-03 01:30:00.000001"), False),
        (None, None, parse_ts("1970-01-01"), False),
        ("early", "login", parse_ts("1969-12-31 23:59:59.500000"), False),
        ("last", "login", parse_ts("2106-02-07 06:28:15.999999"), False),
        ("beyond", "login", parse_ts("2106-02-07 06:28:16"), False),
        ("timeless", "login", None, False),
        ("lost", "login", parse_ts("2024-01-01 00:00:00.750000"), True),
        ("stuck", "login", parse_ts("2024-01-01"), None),
        ("gap", "login", parse_ts("2024-03-10 02:30:00.999999"), False),
    ]
)

SESSION_LOG = [
    (1, 1, "a", "10-Mar-2024 02:30", "purchase", 10.005),
    (1, 1, "a", "10-MAR-2024 03:31", "purchase", -3.0),
    (None, 1, "a", "10-mar-2024 23:59", "purchase", float("nan")),
    (3, 2, "a", "29-Feb-2024 00:00", "purchase", float("inf")),
    (4, 2, "A", "29-Feb-2023 00:00", "Purchase", 7.0),
    (5, None, "b", "01-Jan-2024 24:00", "purchase", 0.0),
    (6, None, None, "1-Jan-2024 10:00", "view", 9.0),
    (7, 3, None, "01-Jan-2024 10:00 ", "purchase", None),
    (None, 3, None, "02-Jan-2024 10:00", None, None),
    (9, 4, "", "01-January-2024 10:00", "view", None),
    (10, 4, "", "01-Jan-2024 10:00\n", "view", None),
    (11, 4, "c", None, "view", None),
]

USER_ACTIVITY = [
    (
        1,
        date(2024, 1, 1),
        {"mobile": 2**31 - 1, "desktop": 2**31 - 1},
        ["/a", "/a", None],
        3.5,
    ),
    (1, date(2024, 1, 1), {"Mobile": 5, "tv": 1, "tablet": 2}, ["", "/A"], 3.51),
    (2, None, {"mobile": None}, [], float("nan")),
    (None, date(2024, 1, 2), None, None, 5.0),
    (None, date(2024, 1, 2), None, None, 5.0),
    (3, date(2024, 1, 3), {}, [None], None),
]


def _make_version(
    version_id,
    user_id,
    op,
    name,
    email,
    role="member",
    time="2024-07-15 12:00:00.123456",
):
    return version_id, user_id, op, name, email, role, "app", parse_ts(time)


ACCOUNT_VERSIONS = [
    _make_version(1, 1, "INSERT", "Ann", "a@example.com", time="2024-01-01"),
    _make_version(
        5, 1, "UPDATE", "", " A@Example.com ", None, time="2024-07-15 00:00:00"
    ),
    _make_version(
        5, 1, "UPDATE", "", " A@Example.com ", None, time="2024-07-15 00:00:00"
    ),
    _make_version(3, 1, "UPDATE", "Ann", "a@example.com", time="2024-07-20"),
    _make_version(7, 1, "UPDATE", None, "b@example.com", None),
    _make_version(
        8,
        1,
        "UPDATE",
        ' x,"y"\r\n\\ё ',
        "b@example.com",
        "",
        time="2024-07-15 23:59:59.999",
    ),
    _make_version(9, 1, "UPDATE", "Ann", "b@example.com", time="2024-07-16"),
    _make_version(
        10, 2, "UPDATE", "No insert", "B@example.com", time="2024-03-31 23:59:59"
    ),
    _make_version(11, 2, "DELETE", None, None, None),
    _make_version(12, 2, "UPDATE", "Revived", "c@example.com"),
    _make_version(13, 2, "update", "Lower case op", "c@example.com"),
    _make_version(14, 3, "INSERT", "Gone", "c@example.com", time="2024-02-01"),
    _make_version(15, 3, "DELETE", None, None, None),
    _make_version(16, 4, "INSERT", "Blank", "  ", time="2024-04-01"),
    _make_version(17, 5, "INSERT", "Blank", "  "),
    _make_version(18, 6, "INSERT", "Accent", "É@example.com"),
    _make_version(19, -7, "INSERT", "Accent", "é@example.com"),
    _make_version(
        MAX_LONG, -7, "UPDATE", "accent", "\ta@example.com", time="2024-08-01"
    ),
]


def _make_sale(
    item, price, quantity, total, sale="T1", category="Tea", day="2024-07-07", flag=None
):
    return (
        sale,
        f"K-{category}",
        category,
        item,
        price,
        quantity,
        total,
        "Cash",
        "Shop",
        day,
        flag,
    )


RETAIL_TRANSACTIONS = [
    _make_sale("Green", "2.45", "3", "7.35", flag=" YES "),
    _make_sale("Green", " +2.445 ", "3.9", "7.35", flag="0"),
    _make_sale(" NaN ", "2.45", "1", None, flag="maybe"),
    _make_sale("Green", "none", "-1", "", sale="T2"),
    _make_sale("Green", "2.45", None, "6.125", sale="T3"),
    _make_sale("Green", None, None, None, sale="T3"),
    _make_sale("Green", "2.45", None, "2.45", sale="T4"),
    _make_sale("Green", "2.45", None, "4.90", sale="T4"),
    _make_sale("Black", "4", "1", "4"),
    _make_sale("Black", "5", "1", None),
    _make_sale("White", "4", "1", "4"),
    _make_sale(None, "4", "1", "4"),
    _make_sale(None, None, "2", "4.90"),
    _make_sale("Rare", None, "2", "19"),
    _make_sale(None, "9.5", "1", None),
    _make_sale("Rare", None, "3", None),
    _make_sale("Free", "0", None, "0", sale="T5"),
    _make_sale("Free", None, "0", "0"),
    _make_sale("Dust", "0.01", None, "9999999999999999.99", sale="T6", category="tea"),
    _make_sale("Gold", None, "1", "100000000", category="tea"),
    _make_sale("Vault", "99999999.99", "2147483647", None, category="tea"),
    _make_sale(" Pad ", "1e2", "2147483648", ".5", category=" Tea"),
    _make_sale("Half", "1.00", "1", "1.00", category="Ёлки", day="2023-01-01"),
    _make_sale("Half", "1.00", "-0.9", "-1.01", category="Ёлки", day=" 2023-12-31 "),
    _make_sale("Green", "9", "1", "9", day="2024-02-30"),
    _make_sale("Green", "9", "1", "9", sale="null"),
    _make_sale("Green", "9", "1", "9", category="\tNA"),
]


def _make_product_file_rows(day, file_name, *rows):
    return [(file_name, date(2024, 7, day), *row) for row in rows]


PRODUCT_FEED = _with_row_ids(
    [
        *_make_product_file_rows(
            5,
            "a.csv",
            ("007", "Newest", None, ""),
            ("1", " ", "999.995", " "),
            ("2", "Edge", "5000.004", "Unknown"),
            ("3", "Over", "5000.005", "Lamps"),
            ("-4", "Tiny", "0.004", "Lamps"),
            ("5", "First", "1", "Lamps"),
            ("+5", "Second", "", "Lamps"),
            ("6", "Refund", " -10.005 ", "Lamps"),
            (str(MAX_LONG), "Priceless", None, "Art"),
        ),
        *_make_product_file_rows(3, "a.csv", (" 7 ", "Late file", "1", "Old")),
        *_make_product_file_rows(
            1, "a.csv", ("7", "Refused", "1", None), ("8", "", "1", None)
        ),
        *_make_product_file_rows(6, "b.csv", ("1", "Refused", "99999999.995", None)),
        *_make_product_file_rows(6, "c.csv", ("2", "Refused", " ", None)),
        *_make_product_file_rows(6, "d.csv", ("3.0", "Refused", "1", None)),
        *_make_product_file_rows(6, "e.csv", (str(MAX_LONG + 1), "Refused", "1", None)),
    ]
)

FILM_TITLES = _with_row_ids(
    [
        ("A", "movie", None, "2000", "x", "9", "1", "XA"),
        ("A", "movie", "Drama", " +2000", "x", "9", "1", "XA"),
        ("B", "movie", "Drama, Drama, ", "2000", "", "1.005", "2147483647", ""),
        ("B", "tv", "Comedy", "2000", None, "5", "1", None),
        ("", "tv", "Drama,Comedy", "junk", None, "7.", "1", ", "),
        (None, "tv", "Drama", "2003", None, "1.005", "2147483647", "XA,  XB"),
        ("C", "TV", "Short", "2003.0", "y", " 8.25 ", "1e3", "XA, XA"),
        ("D", "", "Ёж, Short", "-1", "z", "8.26", None, "XA"),
        *[
            (f"E{n}", "movie", f"G{n}", str(2010 + n), "e", "6.5", "5", "XA")
            for n in range(9)
        ],
    ]
)


def _make_listing(sku, **overrides):
    defaults = {
        "category": "Серьги",
        "subcategory": "Гладкие",
        "name": "Серьги гладкие",
        "price": "1\u00a0290 ₽",
        "old_price": "2 000 ₽",
        "discount": "−35%",
        "rating": "5",
        "reviews": "Без",
        "parsed_date": "2024-07-01",
        "product_url": "https://shop.example/p/%7C",
    }
    return sku, *(defaults | overrides).values()


RAW_LISTINGS = _with_row_ids(
    [
        _make_listing("1", name="Золотое КОЛЬЦО", product_url="u%7C%7C"),
        _make_listing(
            " +01 ", price="1 300 ₽", parsed_date="2024-07-20", product_url="u%7c"
        ),
        _make_listing("1", price="1 100 ₽", parsed_date="2024-07-10", discount="101%"),
        _make_listing("1", price="1 200 ₽", parsed_date="2024-07-10", rating="-1"),
        _make_listing("2", parsed_date="2024-13-01", category="Кольца", price=" -0.5 "),
        _make_listing(
            "2", parsed_date=None, category=None, old_price="-0.00", discount="- 5%"
        ),
        _make_listing("3", parsed_date="", category="", price="", reviews="1Без"),
        _make_listing(
            "4", price="-1 290,50 😀", discount="%+100%", rating="4.0", subcategory=None
        ),
        _make_listing(
            "5", price="99 999 999 999 ₽", discount="−2147483648%", subcategory=""
        ),
        _make_listing(
            "6", name="😀" * 500, category="я" * 255, price="٣", discount=None
        ),
        _make_listing(
            "7", name="x" * 501, category="я" * 256, subcategory="я" * 256, price=None
        ),
        _make_listing("8", name=None, reviews="без", product_url=None, category=None),
        _make_listing("9", name="", product_url="", rating="6", category=""),
        _make_listing("10", name="Печатка " + "ы" * 40_000),
        _make_listing("1-A"),
        _make_listing(str(MAX_LONG + 1)),
        _make_listing(None),
    ]
)


def _make_fetch(kind, url, body, category=None, page=None, status=200):
    return (
        kind,
        f"https://shop.example{url}",
        category,
        page,
        parse_ts("2024-07-09 23:59"),
        status,
        body,
    )


def _make_api_fetch(category, page, articles, following="more", status=200):
    results = [{"article": article} for article in articles]
    body = json.dumps(
        {"results": results, "pagination": {"next_page_params": following}}
    )
    return _make_fetch("api", "/api/", body, category, page, status)


def _make_catalog_fetch(category, *hrefs):
    links = "".join(
        f"<A href='{href}' class='x product-card__name-link'>go" for href in hrefs
    )
    ignored_link = '<a class="product-card__name-link" href="/catalog/products/0/">'
    body = f"<!-- {ignored_link} --><script>'{ignored_link}'</script>{links}"
    return _make_fetch("catalog", "/catalog/shelf/", body, category)


PRODUCT_PAGE = """
<h1 class=ui-h1>Look-alike</h1><!-- <h1 class="ui-h1 text-title-2-medium">Comment</h1> -->
<UL data-x="a > b" CLASS='breadcrumbs x'><li><a><img src=h.svg></a><li><a> Home </a>
<li><a>Акции</a><li><a>С <b>узором</b></a><li><a>More</a></UL><a>Outside</a>
<h1 class="text-title-2-medium  ui-h1">\n Кольцо &laquo;A &amp; B&raquo;&nbsp;</h1>
<strong class="product-price__simple-current">4&#160;990 <span>₽</span></strong>
<strong class="product-price__simple-current">1 ₽</strong>
<span class="product-price__simple-discount">&minus;45%</span>
<div class="active-stars"><div class="icon-svg-box active"></div><div class="icon-svg-box"></div>
</div><div class="icon-svg-box active"></div>
<div class="text-caption-1-medium text-text-brand"> Без&nbsp;отзывов</div>
"""

SHOP_PAGES = _with_row_ids(
    [
        _make_api_fetch("full", 1, ["old"]),
        _make_api_fetch("full", 1, ["1", "", None, 5, "1", "absent"]),
        _make_api_fetch("full", 1, ["failed"], status=503),
        _make_api_fetch("full", 2, ["2", "02"], following={}),
        _make_api_fetch("full", 3, ["3"]),
        _make_api_fetch("gap", 1, ["2"], following=[0]),
        _make_api_fetch("gap", 3, ["3"], following=0),
        _make_api_fetch("hollow", 1, ["3"], following="0"),
        _make_api_fetch("hollow", 2, []),
        _make_api_fetch("hollow", 3, ["1"]),
        _make_api_fetch("headless", 2, ["1"]),
        _make_api_fetch("headless", 0, ["1"]),
        _make_api_fetch("", 1, ["2"], following=False),
        _make_api_fetch("a/b=c", 1, ["1"], following=None),
        _make_api_fetch("far", 2**31 - 1, ["1"]),
        _make_api_fetch(None, 1, ["1"]),
        _make_api_fetch("cut", 1, ["1"]),
        _make_fetch("api", "/api/", '{"results": [{"article": "1"}', "cut", 1),
        _make_fetch(
            "api",
            "/api/",
            '{"results": [7, [], {"article": "1"}], "pagination": 1}',
            "odd",
            1,
        ),
        _make_fetch("api", "/api/", '{"results": [{"article": "1"}]} tail', "tail", 1),
        _make_catalog_fetch("full", "/catalog/products/9/"),
        _make_catalog_fetch("cut", "/catalog/products/old/"),
        _make_catalog_fetch(
            "cut",
            "../products/no",
            "../../catalog/products/1/?a=1&amp;b=2#top",
            "/promo/",
        ),
        _make_catalog_fetch(
            "headless",
            "//m.example/catalog/products/2",
            "//m.example/catalog/products/2",
        ),
        _make_catalog_fetch("blank", "/catalog/products/old/"),
        _make_fetch("catalog", "/catalog/blank/", None, "blank"),
        _make_fetch("product", "/catalog/products/1/", PRODUCT_PAGE[:400]),
        _make_fetch("product", "/catalog/products/1", PRODUCT_PAGE),
        _make_fetch("product", "/catalog/products/1", "", status=200),
        _make_fetch("product", "/catalog/products/1", "<p>Gone", status=404),
        _make_fetch("product", "/catalog/products/2", '<div class="active-stars">'),
        _make_fetch("product", "/catalog/products/x/catalog/products/3/", PRODUCT_PAGE),
        _make_fetch("product", "/catalog/products/4/%7C", PRODUCT_PAGE),
        _make_fetch(
            "product",
            "/about/",
            '<div class="text-caption-1-medium text-text-brand"></div>',
        ),
    ]
)

PAGES = _with_row_ids(
    [
        (
            "http://a.example/x/y",
            "<title>T</title><article><p><b>One<p>Two</i> <a href=z>z",
        ),
        (
            None,
            '<div class="ad"><b><i>mis</b>nested</i></div><a href="../up">up<a name=n>plain',
        ),
        ("http://a.example", "<h1>Cut <a hre"),
        ("http://a.example", None),
    ]
)


def _make_text_file_rows(feed, file_name, *lines, day=1):
    return [(feed, file_name, date(2024, 7, day), line) for line in lines]


TEXT_LINES = _with_row_ids(
    [
        *_make_text_file_rows(
            "access",
            "access.log",
            '10.0.0.1 - - [x] "GET /a?b=1 HTTP/1.1" 200 1 "-" "agent" 404 9',
            f'10.0.0.1 - - [] " get\t/A " 099 {MAX_LONG}',
            f'10.0.0.1 - - [] "GET /big" 200 {MAX_LONG}',
            f'10.0.0.2 - - [x] "GET /too-big" 200 {MAX_LONG + 1}',
            'é - - [a] b] "ONE" 204 007x',
            '10.0.0.3 - - [x] "GET /"q" 20 1" 500 4',
            '10.0.0.3 - - [x] "GET /line\u2028break\rhere" 500 4',
            '10.0.0.3 - - [x] "" 400 0',
            '10.0.0.4 - ann [x] "GET /" 200 1',
            '10.0.0.4 - - [x] "GET /" 200 -',
            ' 10.0.0.4 - - [x] "GET /" 200 1',
            '10.0.0.4 - - [x] "GET /" ٢٠٠ 1',
            "",
        ),
        *_make_text_file_rows(
            "sensor",
            "sensor.log",
            "2024-03-10 02:30:00|S1|26.01|10.1|ERROR|E1|extra",
            "2024-03-10 02:30:00|S1|26|10.1|ERROR|NULL",
            "2024-03-11 00:00:00|NULL|NULL|NULL|NULL|",
            "2024-03-11 00:00:00||+30|10|error|E1",
            "2024-03-11 00:00:00|S2|-77.99|NULL|OK|null",
            "2024-03-11 00:00:00|S2| 30|11|OK|NULL",
            "2024-03-11 00:00:00|S2||11|OK|NULL",
            "2024-03-11 00:00:00|S2|1e2|NaN|OK|NULL",
            "2024-02-30 00:00:00|S2|30|11|OK|NULL",
            "2024-03-11T00:00:00|S2|30|11|OK|NULL",
            "2024-03-11 00:00:00|S2|30|11|OK",
            " \t",
        ),
        *_make_text_file_rows(
            "passwords",
            "passwords.txt",
            *[
                "\u00a0a1\u2003",
                "٤٧٢",
                "12²",
                "пароль",
                "e\u0301",
                "😀😀😀😀",
                "x" * 10,
                "",
                " ",
            ],
        ),
        *_make_text_file_rows(
            "dictionary",
            "words.txt",
            *["ШАЛАШ", "шалаш", " я ", "Ёлка", "е\u0308ж", "ёлле", "а-а"],
            *["\u0301а\u0301", "😀а😀", ""],
        ),
        *_make_text_file_rows(
            "users_csv",
            "users.csv",
            "id,name,age,city",
            '0,"Ann, ""A""",\u00a030\t, ',
            '1, Bo "B" ,,"",surplus',
            "+01,Second",
            "2, ,5,Nameless",
            " ,No id,5,X",
            "",
            day=9,
        ),
        *_make_text_file_rows(
            "users_csv",
            "users.csv",
            "7,Header like a row,1,X",
            "1,Earlier,40,Old",
            day=2,
        ),
        *_make_text_file_rows(
            "users_csv", "bad.csv", "id,name,age,city", "3,Good,1,X", ",,2147483648,"
        ),
        *_make_text_file_rows(
            "finance_csv",
            "one.csv",
            " Net  Profit: ,FISCAL-YEAR,(Dividends),Domestic_sales,Export sales,Report type",
            "5000,2001,1,1.005,1, draft ",
            "1000,2000,1,1,,",
            "9000,2003,1,1,1",
            "5000,2003",
            "9999999999999999.99,,1,9999999999999999.99,9999999999999999.99",
            "-9999999999999999.99,x",
            "-0.004,2005,,0.01,0",
            "n/a,2006,,0.02,0",
            "",
            " ",
        ),
        *_make_text_file_rows(
            "finance_csv", "twice.csv", "net profit,Net-Profit", "1,2"
        ),
        *_make_text_file_rows("finance_csv", "only-header.csv", "fiscal year"),
    ]
)


def _make_docs(feed, *bodies):
    return [(feed, body) for body in bodies]


JSON_DOCS = _with_row_ids(
    [
        *_make_docs(
            "login_topic",
            '{"id": 1, "user": 5, "timestamp": 1}',
            '{"id": 1, "user": "first", "event": null, "timestamp": 1710037800.999999, "x": [1]}',
            '{"id": 2, "timestamp": 0}',
            '{"id": 3, "user": "", "timestamp": 4294967295.9}',
            '{"id": 4, "user": "first", "timestamp": 1.7100378e9}',
            '{"id": -9223372036854775808, "event": "login", "timestamp": 5}',
            '{"id": 9223372036854775808, "timestamp": 5}',
            '{"id": 5.0, "timestamp": 5}',
            '{"id": "5", "timestamp": 5}',
            '{"id": 5, "timestamp": "5"}',
            '{"id": 5, "timestamp": -0.5}',
            '{"id": 5, "timestamp": 4294967296}',
            '{"id": 5, "timestamp": 1e300}',
            r'{"id": 5, "user": "short escape \ud8a", "timestamp": 5}',
            '{"id": 5, "timestamp": 5} {"id": 6, "timestamp": 5}',
            '[{"id": 5, "timestamp": 5}]',
            "{'id': 5, 'timestamp': 5}",
            "null",
            None,
            '{"id": 1, "user": "corrected", "timestamp": 1}',
        ),
        *_make_docs(
            "drinks",
            '{"name": "Quorvel Night Stout", "type": "beer", "price": 5, "available": false}',
            '{"name": "Quorvel Night Stout", "type": "beer", "price": "5", "country": ""}',
            '{"name": 5, "type": "wine", '
            '"rating": {"sommelier": 4.51, "users": [1, 2.0, "3", null]}}',
            '{"type": "wine", "rating": {"sommelier": 4.5}, "vintage": 2e3, "age": 2147483648}',
            '{"type": "wine", "rating": 4.9, "grape": "red", "tags": [], "available": "false"}',
            '{"Type": "wine", "rating": {}, "grape": ["a", 1, ["b"], "a"], "abv": true}',
            ' {"type": "beer", "price": 1e1, "country": "É", "region": "\\u0451\\n"} ',
            "{}",
            '{"name": "Cut',
        ),
        *_make_docs(
            "characters",
            '{"name": "A", "species": "Elf", "year_born": 5, "height": 2, "weight": 4.02}',
            '{"name": "A", "species": "Elf", "year_born": 5.0, "height": 1, "weight": 90}',
            '{"name": "B", "species": "elf", "year_born": -0.0, "height": 0, "weight": 1}',
            '{"name": "B", "species": "elf", "year_born": 0}',
            '{"species": "Elf", "year_born": 5, "height": -1, "weight": 1.01}',
            '{"name": 1, "species": ["Elf"], "year_born": "5", "height": 0.1, "weight": -0.01005}',
            "{}",
            "[]",
        ),
        *_make_docs(
            "species",
            '{"name": "Elf", "classification": "tall", "average_height": 1.1}',
            '{"name": "Elf", "classification": "tall", "average_height": 1.10}',
            '{"name": "Elf", "classification": "tall", "average_height": 1.2}',
            '{"name": "Orc", "classification": "tall"}',
            '{"average_height": "2"}',
        ),
        *_make_docs(
            "organizations",
            '{"name": "Guild", "leader": "A", "members": "A, A,B, , "}',
            '{"name": 1, "leader": "", "members": ["A"]}',
            '{"name": "Cut", "leader": "A"',
        ),
    ]
)

TABLES = {
    "user_events": USER_EVENTS,
    "login_outbox": LOGIN_OUTBOX,
    "session_log": SESSION_LOG,
    "user_activity": USER_ACTIVITY,
    "account_versions": ACCOUNT_VERSIONS,
    "retail_transactions": RETAIL_TRANSACTIONS,
    "product_feed": PRODUCT_FEED,
    "film_titles": FILM_TITLES,
    "raw_listings": RAW_LISTINGS,
    "shop_pages": SHOP_PAGES,
    "pages": PAGES,
    "broken_pages": PAGES,
    "text_lines": TEXT_LINES,
    "json_docs": JSON_DOCS,
}
