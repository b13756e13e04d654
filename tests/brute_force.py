"""Sequential pure-Python reference implementation of the crawl and load Spark jobs."""

import json
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from offermill.schemas import CATALOG
from offermill.shop import REPAIR_RULES, SITE_URL

LINK_XPATHS = {
    "group_categories": ".//div/ul/li/ul/li/a",
    "categories": ".//a[@data-qa='categoryLinkCta']",
    "sub_categories": ".//a[@data-qa='filterLinkCta']",
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attrs):
        if (self.open[-1].tag, tag) in [
            ("li", "li"),
            ("p", "p"),
            ("p", "ul"),
            ("p", "div"),
        ]:
            self.open.pop()
        element = SubElement(
            self.open[-1], tag, {key: value or "" for key, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].text = (self.open[-1].text or "") + data


def find_elements(html, xpath):
    builder = _TreeBuilder()
    builder.feed(html or "")
    if builder.open[-1].tag == "script":
        builder.feed("</script>")
    matches = set(builder.open[0].findall(xpath))
    return [element for element in builder.open[0].iter() if element in matches]


def extract_hrefs(html, xpath):
    return [
        a.get("href").strip() for a in find_elements(html, xpath) if "href" in a.attrib
    ]


def extract_scripts(html):
    return [
        s.text
        for s in find_elements(html, ".//div[@id='fragment-listing']/script")
        if s.text
    ]


def sort_by_fetch_time(fetches):
    return sorted(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def succeeded(fetch):
    return fetch["status"] is not None and fetch["status"] < 400


def classify_fetch(fetch):
    if not 1 <= fetch["page"] <= 1000:
        return "over_limit"
    if not succeeded(fetch) or not fetch["html"]:
        return "failed"
    if find_elements(fetch["html"], ".//div[@class='products-no-results']"):
        return "no_results"
    if fetch["final_url"] is None or fetch["sub_category"] not in fetch["final_url"]:
        return "redirected"
    return "accepted"


def group_accepted_by_page(fetches):
    """Group accepted fetches by ``(sub_category, page)``, earliest first."""
    pages = {}
    for fetch in sort_by_fetch_time(fetches):
        if classify_fetch(fetch) == "accepted":
            pages.setdefault((fetch["sub_category"], fetch["page"]), []).append(fetch)
    return pages


def traverse_categories(nav_pages, ledger=()):
    """Return the visited category paths in depth-first order, as tuples of one to three hrefs."""
    visited = {(entry["tree_level"], entry["href"].strip()) for entry in ledger}
    fetches = sort_by_fetch_time(filter(succeeded, nav_pages))

    def traverse(path):
        level, xpath = list(LINK_XPATHS.items())[len(path)]
        url = SITE_URL + "".join(path[-1:])
        for href in [
            h
            for f in fetches
            if f["request_url"] == url
            for h in extract_hrefs(f["html"], xpath)
        ]:
            if (level, href) not in visited:
                visited.add((level, href))
                yield (*path, href)
                if len(path) < 2:
                    yield from traverse((*path, href))

    return list(traverse(()))


def paths(nav_pages, ledger=()):
    return [path for path in traverse_categories(nav_pages, ledger) if len(path) == 3]


def file_name(sub_category, page):
    return f"{sub_category[1:]}-page-{page}.json"


def crawl(nav_pages, listing_pages, ledger=(), existing_files=frozenset()):
    """Return ``(group, category, sub_category, page, file_name, fetch_id, payload)`` per new page."""
    accepted = group_accepted_by_page(listing_pages)
    rows = []
    for path in paths(nav_pages, ledger):
        for page in range(1, 1001):
            name = file_name(path[2], page)
            if name in existing_files:
                continue
            if (path[2], page) not in accepted:
                break
            fetch = accepted[path[2], page][0]
            rows.append(
                (
                    *path,
                    page,
                    name,
                    fetch["fetch_id"],
                    "\n".join(extract_scripts(fetch["html"])),
                )
            )
    return rows


def extract_payload(text):
    _, start, rest = text.partition('{"rawResults":')
    payload, end, _ = rest.rpartition(',"state":{')
    return payload if start and end else None


def repair_payload(payload):
    for escape, replacement in REPAIR_RULES:
        payload = payload and payload.replace(escape, replacement)
    return payload


def parse_payload(payload):
    """Parse a JSON payload and return its parse status and hits."""
    if payload is None:
        return "no_payload", []
    try:
        match json.loads(payload, parse_constant=int):
            case [{"hits": list(hits)}, *_]:
                return "accepted", hits
    except ValueError:
        return "bad_json", []
    return "no_hits_list", []


def get_typed_field(value, expected_type, *keys):
    """Return the nested value at ``keys`` if it has the expected type, otherwise None."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    if type(value) is int:
        value = float(value) if expected_type is float or abs(value) >= 2**63 else value
    return value if type(value) is expected_type else None


def build_catalog_row(hit):
    def get_labels(group, key):
        dotted_values = get_typed_field(hit, list, f"{group}.{key}")
        values = (
            get_typed_field(hit, list, group, key)
            if dotted_values is None
            else dotted_values
        )
        return [get_typed_field(label, str) for label in values or []]

    python_types = {
        "string": str,
        "bigint": int,
        "int": int,
        "double": float,
        "boolean": bool,
    }
    row = {
        f.name: get_typed_field(hit, python_types[f.dataType.simpleString()], f.name)
        for f in CATALOG
    }
    tags = get_labels("banner", "categories")
    row |= {
        "object_id": get_typed_field(hit, str, "objectID"),
        "title": row["title"] and row["title"].strip(),
        "delivery_offers_min_fee": get_typed_field(
            hit, float, "delivery_offers", "min_fee", "as_float"
        ),
        "has_brand_image": bool(get_typed_field(hit, str, "brand_image_path")),
        "n_thumbnails": len(get_typed_field(hit, list, "thumbnails") or []),
        "n_attributes": len(
            get_typed_field(hit, dict, "catalog_attribute_facet") or []
        ),
        "n_topsales": 0 if None in tags else sum("topSales" in tag for tag in tags),
    }
    for key in ("l0", "l1", "l2", "last"):
        first_label = next(iter(get_labels("categories", key)), None)
        row[f"categories_{key}"] = first_label and first_label.strip()
        row[f"n_categories_{key}"] = len(set(get_labels("categories", key)))
    return tuple(row[name] for name in CATALOG.names)


def build_catalog(payloads):
    """Build the deduplicated catalog from payloads in load order; the first occurrence is kept."""
    rows = [
        build_catalog_row(hit)
        for payload in payloads
        for hit in parse_payload(payload)[1]
    ]
    return list({row[0]: row for row in reversed(rows)}.values())
