"""Small test tables covering the edge cases that their schemas allow.

All data is synthetic, including the malformed pages and corrupted text. The first value in each
pool is sampled for about a third of the rows, which makes it a hot key.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from offermill import schemas
from offermill.schemas import DOUBLE, TIMESTAMP_NTZ, INT, LONG, STRING, make_struct
from offermill.shop import SITE_URL

# U+FF21 sorts before U+1F600 by code point, but after it in UTF-16.
EDGE_CASE_STRINGS = [
    "oak",
    "Oak",
    " oak",
    "oak\u00a0",
    "",
    "null",
    "\u200boak",
    "é",
    "e\u0301",
    "\uff21",
]
EDGE_CASE_STRINGS += [
    "\U0001f600",
    "\x1c\t topSales_1\u3000",
    "x_topSales",
    "topsales",
    "a.b",
    "a b",
    "w" * 70,
]
EDGE_CASE_DOUBLES = [
    9.9,
    0.0,
    -0.0,
    -1.0,
    0.25,
    0.05,
    2.7,
    -2.7,
    120.5,
    1e6,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_HREFS = [
    "/oak",
    "xoak",
    "",
    "/",
    "/Oak",
    "/a+b%20c",
    "/é&copy=1",
    "/x-page-2",
    "/_under",
    "/a:b/c",
]
EDGE_CASE_HREFS += [f"/s{number}" for number in range(8)]
ESCAPES = [
    r"\x82",
    r"\x99",
    r"\\x80x82",
    r"\x\x8082",
    r"\U0010\x80fc00",
    r"\'",
    r'\\"',
    r"\\\"",
]
ESCAPES += [r"\\n", r"\u00e9", r"\xa0", r"\\x86", r'\\\\""']
INVALID_ESCAPES = [r"\x86", r"\x9A", r"\U000f0011", r"\\\x7f"]

LINEITEM_SCHEMA = make_struct(
    **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], LONG),
    l_linenumber=INT,
    **dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], DOUBLE),
    l_returnflag=STRING,
    l_linestatus=STRING,
    l_shipdate=TIMESTAMP_NTZ,
)
PAGES_SCHEMA = make_struct(page_id=LONG, url=STRING, html=STRING)
SCHEMAS = {**schemas.TABLE_SCHEMAS, "lineitem": LINEITEM_SCHEMA, "pages": PAGES_SCHEMA}


def write_tables(folder, rows_by_table):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, f"{folder}/{name}.parquet")


def write_edge_case_tables(folder, seed=0):
    generator = _EdgeCaseGenerator(seed)
    write_tables(folder, {name: getattr(generator, name)() for name in SCHEMAS})


class _EdgeCaseGenerator(random.Random):
    def pick(self, pool):
        return pool[0] if self.random() < 0.33 else self.choice(pool)

    def instant(self):
        offset = timedelta(minutes=self.randrange(6) * 30, days=self.pick(range(20)))
        return (
            datetime(2024, 3, 10, 1)
            + offset
            + timedelta(microseconds=self.pick([0, 0, 500]))
        )

    def value(self, data_type, null_rate=0.12):
        if self.random() < null_rate:
            return None
        match data_type:
            case StructType():
                return {field.name: self.value(field.dataType) for field in data_type}
            case ArrayType():
                return [
                    self.value(data_type.elementType, 0.05)
                    for _ in range(self.randrange(5))
                ]
            case MapType():
                return [
                    (key, self.value(STRING))
                    for key in self.sample(EDGE_CASE_STRINGS, self.randrange(4))
                ]
            case StringType():
                return self.pick(EDGE_CASE_STRINGS)
            case DoubleType():
                return self.choice(
                    [self.pick(EDGE_CASE_DOUBLES), round(self.uniform(1, 50), 2)]
                )
            case BooleanType():
                return self.random() < 0.5
            case IntegralType():
                return self.pick([1, 0, -1, 2, 127, 128, 300])
        return self.instant()

    def offer(self):
        row = self.value(schemas.CATALOG, 0)
        counts = {name: self.randrange(3) for name in row if name.startswith("n_")}
        base_id = self.randrange(200)
        return (
            row
            | counts
            | {
                "object_id": self.pick(
                    ["7", None, "", " 7", *map(str, range(150, 400))]
                ),
                "model_id": self.pick(
                    [base_id, base_id, base_id + 1, base_id + 1, 0, None, 2**40]
                ),
                "article_id": self.pick([base_id * 37 % 200] * 5 + [None, 2**40]),
                "has_brand_image": self.random() < 0.5,
                "vat_rate": 0.1,
                "min_quantity": self.choice([None, math.nan]),
                "models_count": None,
            }
        )

    def stored_catalog(self):
        rows = [
            self.offer() | {"object_id": str(object_id)} for object_id in range(400)
        ]
        rows[0]["unit_price"], rows[1]["unit_price"] = 2.0**63, -(2.0**63)
        self.unchanged_offers = rows[:5]
        return rows[:300] + [
            row | {"object_id": f"old-{row['object_id']}"} for row in rows[300:]
        ]

    def catalog_chunks(self):
        rows = self.unchanged_offers + [self.offer() for _ in range(300)]
        rows = [
            r | {"row_id": n - 20, "chunk_no": self.pick(range(9))}
            for n, r in enumerate(rows)
        ]
        return [
            row | {"brand_name": None} if row["chunk_no"] in (3, 5) else row
            for row in rows
        ]

    def product_hits(self):
        rows = [
            self.value(schemas.PRODUCT_HITS, 0)
            | {
                "hit_id": hit_id,
                "crawled_at": self.instant(),
                "sub_category": self.pick(EDGE_CASE_HREFS),
                "file_name": f"{self.pick(EDGE_CASE_STRINGS)}-page-{self.choice([1, 2, 10])}.json",
                "hit_pos": self.randrange(3),
                "object_id": self.pick(["7", None, "", *map(str, range(90))]),
                "price": self.pick(
                    [9.9, 9.9, 9.9, 9.9, 5.0, 0.0, -0.0, None, math.nan, math.inf]
                ),
                "min_quantity": None,
            }
            for hit_id in range(400)
        ]
        rows += [self.pick(rows) for _ in range(90)]
        return self.sample(rows, len(rows))

    def cv_curves(self):
        # Rounds where each trial's loss drops, near the early-stopping patience and round limit.
        loss_drops = [
            [3],
            [3, 53],
            [3, 54],
            [3, 53, 103],
            [20, 21, 90],
            [4990, 5000, 5001],
            [],
        ]
        rows = [
            (
                trial,
                fold,
                round_no,
                0.1 * (fold + 9)
                - 0.2 * sum(round_no >= drop_round for drop_round in rounds),
            )
            for trial, rounds in enumerate(loss_drops)
            for fold in range(3)
            for round_no in (range(4980, 5005) if trial == 5 else range(110))
        ]
        rows += [
            (0, 1, 9, 0.01),
            (0, 2, 9, math.nan),
            (6, 7, 1, None),
            (7, 0, 4, math.inf),
        ]
        rows += [(8, 0, 1, 2.0), (8, 0, 2, 1.0), (8, 1, 2, 3.0), (8, 1, 3, 0.1)]
        return [
            dict(zip(schemas.CV_CURVES.names, row))
            for row in self.sample(rows, len(rows))
        ]

    def lineitem(self):
        return [
            self.value(LINEITEM_SCHEMA, 0) | {"l_orderkey": n // 8} for n in range(200)
        ]

    def json_hit(self):
        if self.random() < 0.06:
            return self.choice(["null", "5", "[]", "{}", '"{}"'])
        hit = self.value(schemas.PRODUCT_HITS, 0)
        hit = {name: value for name, value in hit.items() if name != "crawled_at"}
        hit["objectID"] = self.pick(["7", None, 7, *map(str, range(120))])
        hit["catalog_attribute_facet"] = dict(hit["catalog_attribute_facet"] or []) | {
            "n": [1]
        }
        for key in ("categories.l0", "categories.l2", "banner.categories"):
            hit[key] = self.value(schemas.STRING_ARRAY, 0.5)
        mistyped_values = [
            "12",
            3,
            1.5,
            True,
            [],
            {},
            ["a", 1],
            {"l0": "x", "min_fee": 2},
            10**25,
        ]
        pairs = [(name, value) for name, value in hit.items() if self.random() < 0.9]
        pairs += [
            (self.choice(list(hit)), self.choice(mistyped_values)) for _ in range(4)
        ]
        json_fields = [
            json.dumps(dict([pair]), ensure_ascii=False)[1:-1] for pair in pairs
        ]
        if self.random() < 0.4:
            json_fields.append(
                f'"title":" a{self.choice(ESCAPES)}-{self.choice(ESCAPES)}z "'
            )
        json_fields.append('"state":{"inner":1}')
        return (
            "{"
            + ",".join(json_fields).replace("NaN", "null").replace("Infinity", "1e2")
            + "}"
        )

    def script(self, hits):
        payload = f'[{{"hits":[{",".join(hits)}]}}]'
        invalid = [
            "",
            "[]",
            "null",
            "[5]",
            '{"hits":[]}',
            '[{"hits":{}}]',
            '[{"hits":[NaN]}]',
        ]
        invalid += [
            payload + "]",
            payload + " x",
            payload + ",1",
            payload[:-1],
            payload[:-1] + ",]",
            "[{'a':1}]",
        ]
        invalid += [
            payload[:-1]
            + f',"{self.choice(INVALID_ESCAPES)}{self.choice(INVALID_ESCAPES)}"]'
        ] * 4
        valid = [
            payload,
            f" {payload}\n",
            payload[:-1] + ',{"hits":[{}]},5]',
            '[{"hits":1,' + payload[2:],
        ]
        results = self.choice(invalid if self.random() < 0.3 else valid)
        return f'window.listing={{"rawResults":{results},"state":{{"page":0}}}};'

    def page_files(self):
        names = {
            f"{self.pick(EDGE_CASE_HREFS)[1:]}-page-{self.randrange(1, 12)}.json"
            for _ in range(150)
        }
        names |= {
            "oak-page-01.json",
            "oak-page-1001.json",
            "oak-page-3.json\n",
            "notes.gz",
            ".x",
        }
        names |= {
            "oak-page-99999999999.json",
            "encoded~a%20",
            "a [1]*?{b}",
            "\uff21",
            "\U0001f600",
        }
        invalid_texts = [
            "",
            "[]",
            ',"state":{ {"rawResults":[]',
            "\ufeffline\r\nline\n",
        ]
        files = []
        for name in sorted(names):
            script = self.script([self.json_hit() for _ in range(self.randrange(5))])
            text = (
                self.choice(invalid_texts) if self.random() < 0.12 else f"['{script}']"
            )
            files.append({"file_name": name, "file_text": text})
        return files

    def fetch(self, fetch_id, url, html):
        return {
            "fetch_id": fetch_id,
            "fetched_at": self.instant(),
            "request_url": url,
            "final_url": url,
            "status": self.pick([200] * 12 + [399, 400, 503, None]),
            "html": self.pick([html] * 20 + ["", None, html[: len(html) // 2]]),
        }

    def anchor(self, marker):
        template = self.pick(["{}", " {}&#10;", "\u00a0{}"])
        href = template.format(self.choice(EDGE_CASE_HREFS).replace("&", "&amp;"))
        return self.choice(
            [
                f'<a title="a > b" href="{href}" data-qa="{marker}">x</a>',
                f"<A DATA-QA={marker} HREF='{href}'><img src=i.png>x</A>",
                f'<a href="{href}" data-qa="{marker}">x</a><a data-qa="{marker}">none</a>',
                f'<!-- <a href="{href}" data-qa="{marker}"> -->',
            ]
        )

    def menu(self, root_tag):
        items = "".join(f"<li>{self.anchor('menu')}" for _ in range(self.randrange(3)))
        return f"<{root_tag}><p>Menu<ul>{items}<li><ul>{items}</ul></ul></{root_tag}>"

    def nav_pages(self):
        rows = []
        for index in range(45):
            markers = self.choices(
                ["categoryLinkCta", "filterLinkCta", "filterlinkcta"], k=6
            )
            html = (
                self.menu("div") + self.menu("nav") + "".join(map(self.anchor, markers))
            )
            rows.append(
                self.fetch(index, SITE_URL + self.pick(["", *EDGE_CASE_HREFS]), html)
            )
        chain = ["", "/deep1", "/deep2", "/deep3", "/deep1", "/island", "/island"]
        for index, (href, target) in enumerate([*zip(chain[:4], chain[1:]), chain[5:]]):
            html = f'<a href="{target}">on</a>'
            rows.append(self.fetch(-1 - index, SITE_URL + href, html) | {"status": 200})
        return rows

    def crawl_ledger(self):
        levels = ["group_categories", "categories", "sub_categories"]
        entries = [
            (level, href + " \n")
            for level in levels
            for href in self.sample(EDGE_CASE_HREFS[2:], 3)
        ]
        entries += [*entries[:2], ("other", "/oak"), ("categories", "/OAK")]
        return [{"tree_level": level, "href": href} for level, href in entries]

    def listing_pages(self):
        notices = [""] * 12 + [
            "<DIV CLASS=products-no-results>",
            '<div class="products&#45;no-results"></div>',
            '<div class="products-no-results wide"></div>',
            "<script>'<div class=\"products-no-results\">'</script>",
        ]
        hit_lists = [
            [self.json_hit() for _ in range(self.randrange(4))] for _ in range(40)
        ]
        rows = []
        for fetch_id in range(260):
            sub_category = self.pick(EDGE_CASE_HREFS)
            page = self.pick([1, 2, 2, 3, 3, 4, 5, 7, 0, 1001])
            scripts = f"<script>{self.script(self.pick(hit_lists))}</script>"
            scripts = (
                self.pick(["", "<script>&amp;</script><br><script></script>"]) + scripts
            )
            scripts = self.pick([scripts] * 9 + ["", f"<p>{scripts}"])
            html = f'{self.pick(notices)}<div id="fragment-listing">{scripts}</div>'
            row = self.fetch(fetch_id, f"{SITE_URL}{sub_category}?page={page}", html)
            if self.random() < 0.15:
                row["final_url"] = self.choice(
                    [None, self.choice(rows or [row])["request_url"]]
                )
            rows.append(row | {"sub_category": sub_category, "page": page})
        redirects = [(n, n + 1) for n in range(9)] + [
            (20, 21),
            (21, 22),
            (22, 20),
            (23, 21),
        ]
        for source, target in redirects:
            row = self.fetch(1000 + source, f"hop{source}", "") | {
                "final_url": f"hop{target}"
            }
            rows.append(row | {"sub_category": "/hops", "page": -3})
        return rows

    def pages(self):
        titles = [
            "<TITLE>\u00a0A &amp;  b </title>",
            "<title></title><title>second</title>",
            "",
        ]
        documents = [
            self.choice(titles) + self.menu(self.choice(["nav", "div"]))
            for _ in range(20)
        ]
        return [
            {"page_id": n, "html": html}
            for n, html in enumerate([*documents, None, "", "<"])
        ]
