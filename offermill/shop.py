"""Shop-specific configuration: HTML selectors, embedded JSON fields and JSON repair rules."""

from offermill.functions.markup import Selector

SITE_URL = "https://shop.example"
MAX_PAGES = 1000

# Category tree levels, from the home page down, as named in the crawl ledger.
GROUP_LEVEL = "group_categories"
CATEGORY_LEVEL = "categories"
SUB_CATEGORY_LEVEL = "sub_categories"

# Selectors for each level's links, the product payload and the "no results" message.
GROUP_LINK_SELECTOR = Selector(("div", "ul", "li", "ul", "li", "a"), attribute="href")
CATEGORY_LINK_SELECTOR = Selector(
    ("a",), where=("data-qa", "categoryLinkCta"), attribute="href"
)
SUB_CATEGORY_LINK_SELECTOR = Selector(
    ("a",), where=("data-qa", "filterLinkCta"), attribute="href"
)
PAYLOAD_SCRIPT_SELECTOR = Selector(("div", "script"), where=("id", "fragment-listing"))
NO_RESULTS_SELECTOR = Selector(
    ("div",), where=("class", "products-no-results"), attribute="class"
)

# Delimiters around the search results in a listing page's script.
RESULTS_START_MARKER = '{"rawResults":'
RESULTS_END_MARKER = ',"state":{'

# Literal replacements, applied in order, that make a saved page file parseable as JSON.
# Each file is the repr of a Python list, so quotes are over-escaped and non-printable characters
# appear as escape sequences. The quote rules repeat because one deletion can expose another match.
REPAIR_RULES = (
    (r"\\\"", ""),
    (r'\\"', ""),
    (r'\\"', ""),
    (r"\"", ""),
    (r"\"", ""),
    (r"\'", "'"),
    (r"\x80", ""),
    (r"\x81", ""),
    (r"\x82", "é"),
    (r"\x83", "â"),
    (r"\x84", ""),
    (r"\x85", "à"),
    (r"\x87", "ç"),
    (r"\x88", "à"),
    (r"\x89", ""),
    (r"\x8a", "è"),
    (r"\x8b", "_"),
    (r"\x8c", "_"),
    (r"\x8d", ""),
    (r"\x8e", ""),
    (r"\x8f", ""),
    (r"\x90", ""),
    (r"\x91", ""),
    (r"\x92", "'"),
    (r"\x93", ""),
    (r"\x94", ""),
    (r"\x95", ""),
    (r"\x96", ""),
    (r"\x97", ""),
    (r"\x98", ""),
    (r"\x99", ""),
    (r"\x9c", "oe"),
    (r"\x9d", "oe"),
    (r"\x9e", "u"),
    (r"\x9f", ""),
    (r"\xa0", " "),
    (r"\xad", ""),
    (r"\U001000b6", "'"),
    (r"\U0001fa91", "_"),
    (r"\U0010fc00", "_"),
    (r"\U0010fc01", "_"),
    (r"\U0010fc04", "_"),
    (r"\U0010fc07", "_"),
    (r"\U0010fc08", "_"),
    (r"\U0010fc09", "_"),
    (r"\U0010fc14", "_"),
)

# Promotion tag substring that marks a best seller, and the sentinel ID for offers with no model.
TOP_SALES_TAG = "topSales"
UNKNOWN_MODEL_ID = 0

# Nested hit fields to promote to top-level columns, and fields to drop from the flattened table.
FLATTENED_FIELD_PATHS = {
    "delivery_offers_min_fee": "delivery_offers.min_fee.as_float",
    "prices_per_item_unit": "prices.per_item.unit",
}
DROPPED_FIELDS = (
    "delivery_offers",
    "prices",
    "seller_id",
    "energy_efficiency",
    "brand_image_path",
    "thumbnails",
    "catalog_attribute_facet",
    "url",
)

# Maps each nested amount excluded from the catalog to the retained field it should correlate with.
REDUNDANT_PRICE_FIELDS = {
    "delivery_offers.min_time_fee.as_float": "delivery_offers.min_fee.as_float",
    "prices.main_price": "price",
    "prices.secondary_price": "price",
    "prices.per_item.actual_price.with_vat.as_float": "price",
    "prices.per_item.actual_price.without_vat.as_float": "price",
    "prices.per_item.retail_price.with_vat.as_float": "price",
    "prices.per_item.retail_price.without_vat.as_float": "price",
}
