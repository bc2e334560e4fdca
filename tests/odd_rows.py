"""Raw edge-case rows with boundary and invalid values. All names and contact details are synthetic."""

from datetime import datetime

_LATE_TIMESTAMP = datetime(2021, 2, 1, 6)
_CSV_HEADER = "product_id,product_name,brand_id,category_id,model_year,list_price"

ORDERS = [
    # Three versions of one order: open, shipped, and reassigned to another seller.
    (
        9001,
        9001,
        "2",
        "2016-03-13 02:30:00",
        "3/15/2016",
        "n/a",
        901,
        901,
        "1457900000",
        90001,
    ),
    (
        9001,
        9001,
        "4",
        "2016-03-13 02:30:00",
        "3/15/2016",
        "3/16/2016",
        901,
        901,
        "2e9",
        90002,
    ),
    (
        9001,
        9001,
        "4",
        "2016-03-13 02:30:00",
        "3/15/2016",
        "3/14/2016",
        902,
        902,
        None,
        90003,
    ),
    # Duplicates with different formatting, and distinct unparseable values that are not duplicates.
    (
        9002,
        9002,
        "4",
        " 2020-12-31 ",
        "soon",
        "2020-12-30T22:00:00",
        902,
        903,
        "x",
        90004,
    ),
    (
        9002,
        9002,
        " 4.0",
        " 2020-12-31 ",
        "soon",
        "2020-12-30T22:00:00",
        902,
        903,
        "x",
        90005,
    ),
    (
        9002,
        9002,
        "4",
        " 2020-12-31 ",
        "soon",
        "2020-12-30T22:00:00",
        902,
        903,
        "y",
        90006,
    ),
    (
        9003,
        9003,
        "",
        "1/1/2015",
        "2014-12-01",
        "2262-01-01",
        999,
        999,
        "-86400.25",
        90007,
    ),
    (
        9003,
        9003,
        "",
        "1/1/2015",
        "2014-12-01",
        "2262-01-01",
        999,
        999,
        "-86400.25",
        90007,
    ),
    (
        -5,
        -5,
        "3",
        "2016-01-01",
        "2016-01-01",
        "2016-01-01",
        903,
        904,
        "9200000001",
        90008,
    ),
    (
        2**62,
        9004,
        "1e0",
        "2/29/2016",
        "2261-12-31",
        None,
        1,
        905,
        "1456790400000",
        90009,
    ),
    # Each of these rows violates one validation rule.
    (9004, 9001, "4", "2020-12-31 00:00:01", None, None, 901, 901, None, 90010),
    (9005, 9001, "1.5", "2018-05-05", None, None, 901, 901, None, 90011),
    (9006, 9001, "4", "2019-02-29", None, None, 901, 901, None, 90012),
    (9007, None, "4", "2018-05-05", None, None, 901, 901, None, 90013),
    (None, None, None, None, None, None, None, None, None, 90014),
]

ORDER_ITEMS = [
    (9001, 1, 9001, "1", "2.675", "N/A", "1457900000"),
    (9001, 1, 9001, "1.0", " +2675e-3 ", "-0", "1457900000.0"),
    (9001, 2, 9002, "1000", "100000", "1", "x"),
    (9001, 2, 9002, "1000", "100000", "1", "y"),
    (9001, 2, 9002, "1000", "100000", "1", None),
    (9002, 1, 9003, "1.5", ".125", "0.", "1e30"),
    (9003, 1, 9999, "2", "0.01", "", "-0.5"),
    (9004, 1, 9001, "2", "19.99", "0.1", None),
    (-5, -1, 9004, "3", "1.015", "0", "0"),
    (2**62, 1, 9001, "1", "10", "0.25", "1600000000"),
    (9001, 3, 9001, "2d", "10", "0", None),
    (9001, 4, 9001, "1", "NaN", "0", None),
    (9001, 5, 9001, "1", "10", "NONE", None),
    (9001, 6, 9001, "0", "0", "2", None),
    (9001, 7, 9001, "none", "10", "0", None),
    (None, None, None, None, None, None, None),
]

CUSTOMERS = [
    (
        9001,
        "\xa0o'vren 3rd\t",
        None,
        "",
        "a@b.example",
        '1 "A" St,\nB',
        "n/a",
        "zq",
        "007",
        90001,
    ),
    (
        9001,
        " O'VREN 3RD",
        None,
        None,
        "a@b.example",
        "2 Back\\Lane",
        None,
        "ZQ",
        "007",
        90002,
    ),
    (
        9001,
        "O'Vren",
        None,
        None,
        "a@b.example",
        '1 "A" St,\nB',
        "NULL",
        "ZQ",
        "007",
        90003,
    ),
    (
        9002,
        "élodie",
        "ЖУКОВА",
        "555-01.23",
        " A@B.example ",
        " NULL",
        "x\r\ny",
        "NA",
        None,
        90004,
    ),
    (9003, None, "None", "(555) 0123", "declined", "a\rb", "#1", " ", "NONE", 90005),
    (9004, " ", "李", "12345", "declined", "", "", "", "", 90006),
    (9005, "No", "Mail", None, "N/A", None, None, None, None, 90007),
    (None, None, None, None, None, None, None, None, None, 90008),
]

PRODUCTS = [
    (9001, "gone", 901, 901, 2019, "0", 90001),
    (9001, " girl's 16\" (26-inch) 650b", 901, 901, None, "5", 90002),
    (9001, " girl's 16\" (26-inch) 650b", 901, 901, None, "5.0", 90003),
    (9001, "Another Name", None, None, 2019, "7", 90004),
    (9002, "GIRL'S 16\" (26-INCH) 650B", 999, 902, 2020, "100000", 90005),
    (9003, " ", None, 999, 2020, "1e-2", 90006),
    (9004, "null", 901, 901, 2020, "10", 90007),
]

STORES = [
    (901, "twin shop", None, "", None, None, "Zq ", "N/A", 90001),
    (901, "Renamed", None, None, None, None, "AA", None, 90002),
    (902, " TWIN SHOP", "1", "t@s.example", "NA", "none", "unknown", "00501", 90003),
    (903, None, None, None, None, None, None, None, 90004),
]

STAFFS = [
    # A two-person reporting cycle with a subordinate, a self-reference, and an unknown manager.
    (901, "ada", None, "a@s.example", None, 1, 901, 902, 90001),
    (902, None, "n/a", "b@s.example", "", None, None, 901, 90002),
    (903, "cy", "d'or", "c@s.example", "1", 0, 902, 902, 90003),
    (904, "di", "el", "d@s.example", "1", 1, 902, 904, 90004),
    (905, "ed", "fa", "e@s.example", "1", 1, 902, 906, 90005),
    (905, "ed", "fa", "e@s.example", "1", 1, 901, 1, 90006),
    (906, "no", "mail", None, "1", 1, 902, 1, 90007),
]

RATE_PAYLOADS = [
    (
        9001,
        _LATE_TIMESTAMP,
        200,
        '{"conversion_rates": {"EGP": 1, "EGP": " 2.5", "egp": 3, "": 4}}',
    ),
    (
        9002,
        _LATE_TIMESTAMP,
        399,
        '{"conversion_rates": {"EGP": 7.77, "EUR": [1], "GBP": -1, "N/A": 2}}',
    ),
    (
        9003,
        datetime(2016, 3, 13, 2, 30),
        200,
        '{"conversion_rates": {"EGP": 9}} and more',
    ),
    (9004, datetime(2016, 3, 13, 23, 59), 400, '{"conversion_rates": {"EGP": 9}}'),
    (9005, datetime(2001, 1, 1), 200, '[{"conversion_rates": {"EGP": 9}}]'),
    (9006, datetime(2015, 1, 9), 200, '{"conversion_rates": {"EGP": 0}}'),
]

LAKE_FILES = [
    (
        9001,
        "a/list.csv",
        _LATE_TIMESTAMP,
        f'\ufeff{_CSV_HEADER}\r\n\r\n9001,"a ""b"",\r\nc\\",1,2.0,2019.5,3,x',
    ),
    (
        9002,
        "b/list.csv",
        _LATE_TIMESTAMP,
        '\n"list_price",colour,product_id,product_name\n5,,9100, z \n""\n7',
    ),
    (9003, "header.csv", _LATE_TIMESTAMP, "product_id,,a.b\n"),
    (
        9004,
        "big.csv",
        _LATE_TIMESTAMP,
        'product_id,model_year,x\n1e30,3000000000,"#N/A"\n+7 ,NA,\n',
    ),
    (
        9005,
        "list.json",
        _LATE_TIMESTAMP,
        '[{"product_id": "9100", "product_name": "NA", "list_price": 8}, {}]',
    ),
    (
        9006,
        "v1.2/c.json",
        _LATE_TIMESTAMP,
        '{"product_id": {"0": 7, "3": 9.0}, "product_name": {"3": ""}}',
    ),
    (
        9007,
        "cut.json",
        _LATE_TIMESTAMP,
        '[{"product_id": 1, "product_name": "a", "list_price": 1}, {"pro',
    ),
    (
        9008,
        "more.json",
        _LATE_TIMESTAMP,
        '[{"product_id": 1, "product_name": "a", "list_price": 1}]]',
    ),
    (9009, "list.parquet", datetime(2001, 1, 1), None),
    (9010, "a/.csv", _LATE_TIMESTAMP, ""),
    (9011, "a/.hidden.json", _LATE_TIMESTAMP, "[]"),
    (9012, "list.CSV", _LATE_TIMESTAMP, f"{_CSV_HEADER}\n1,a,1,1,1,1"),
]

EDGE_CASE_ROWS = {
    "raw_orders": ORDERS,
    "raw_order_items": ORDER_ITEMS,
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_stores": STORES,
    "raw_staffs": STAFFS,
    "raw_brands": [(901, "x-ray", 90002), (901, "First ", 90001), (None, "a", 90003)],
    "raw_categories": [
        (901, "odds", 90001),
        (902, " ODDS", 90002),
        (903, "None", 90003),
    ],
    "raw_stocks": [
        (902, 9003, -4),
        (902, 9003, 1),
        (902, 9003, 1),
        (1, None, 1),
        (999, 1, 0),
    ],
    "rate_payloads": RATE_PAYLOADS,
    "lake_files": LAKE_FILES,
}
