"""Test the HTML-parsing queries against a sequential, DOM-based reference crawler."""

from collections import Counter, defaultdict, deque

import pytest

from offermill.plans import auditing, crawling, loading, streams
from offermill.shop import SITE_URL
from tests import brute_force as brute
from tests.helpers import assert_rows_equal, read_rows, collect_tuples


@pytest.fixture
def nav(data_dir):
    return read_rows(data_dir, "nav_pages")


@pytest.fixture
def listing(data_dir):
    return read_rows(data_dir, "listing_pages")


@pytest.fixture
def ledger(data_dir):
    return read_rows(data_dir, "crawl_ledger")


@pytest.fixture
def files(data_dir):
    return {
        row["file_name"]: row["file_text"] for row in read_rows(data_dir, "page_files")
    }


def get_script_text(fetch):
    return "\n".join(brute.extract_scripts(fetch["html"]))


def summarize_page_runs(listing):
    """Yield each sub-category with its accepted page counts before and after the first gap."""
    accepted = brute.group_accepted_by_page(listing)
    for sub_category in {fetch["sub_category"] for fetch in listing}:
        accepted_pages = {page for name, page in accepted if name == sub_category}
        prefix_len = min(set(range(1, 1002)) - accepted_pages) - 1
        yield sub_category, prefix_len, len(accepted_pages) - prefix_len


def test_extract_page_values(spark, data_dir, nav):
    expected = [
        (fetch["fetch_id"], name, pos, href)
        for fetch in nav
        for name, xpath in zip(
            ["group", "category", "sub_category"], brute.LINK_XPATHS.values()
        )
        for pos, href in enumerate(brute.extract_hrefs(fetch["html"], xpath))
    ]
    assert_rows_equal(crawling.extract_page_values(spark, data_dir), expected)


def test_extract_first_value(spark, data_dir):
    expected = [
        (
            page["page_id"],
            next(
                (
                    t.text.strip()
                    for t in brute.find_elements(page["html"], ".//title")
                    if t.text
                ),
                "",
            ),
            next(iter(brute.extract_hrefs(page["html"], ".//nav/ul/li/a")), ""),
        )
        for page in read_rows(data_dir, "pages")
    ]
    assert_rows_equal(crawling.extract_first_value(spark, data_dir), expected)


def test_extract_listing_payload(spark, data_dir, listing):
    expected = [
        (f["fetch_id"], len(brute.extract_scripts(f["html"])), get_script_text(f))
        for f in listing
    ]
    assert_rows_equal(crawling.extract_listing_payload(spark, data_dir), expected)


def test_filter_listing_pages(spark, data_dir, listing):
    expected = [
        (f["fetch_id"], f["sub_category"], f["page"], brute.classify_fetch(f))
        for f in listing
    ]
    assert_rows_equal(crawling.filter_listing_pages(spark, data_dir), expected)


def test_pagination_prefix(spark, data_dir, listing):
    last_outcome = {
        (f["sub_category"], f["page"]): brute.classify_fetch(f)
        for f in brute.sort_by_fetch_time(listing)
    }
    expected = [
        (
            name,
            k,
            n_after_gap,
            "over_limit" if k == 1000 else last_outcome.get((name, k + 1), "missing"),
        )
        for name, k, n_after_gap in summarize_page_runs(listing)
    ]
    assert_rows_equal(crawling.pagination_prefix(spark, data_dir), expected)


def test_category_tree(spark, data_dir, nav):
    expected = [
        (*path, position) for position, path in enumerate(brute.paths(nav), start=1)
    ]
    assert_rows_equal(crawling.category_tree(spark, data_dir), expected)


def test_pending_categories(spark, data_dir, nav, ledger):
    assert_rows_equal(
        crawling.pending_categories(spark, data_dir), brute.paths(nav, ledger)
    )


def test_crawl_progress(spark, data_dir, nav, ledger):
    recorded = {
        entry["href"].strip()
        for entry in ledger
        if entry["tree_level"] == "sub_categories"
    }
    pending = {path[2] for path in brute.paths(nav, ledger)}
    subs_by_group = defaultdict(dict)
    for group, category, sub_category in brute.paths(nav):
        subs_by_group[group][sub_category] = category
    expected = [
        (
            group,
            len(set(subs.values())),
            len(subs),
            len(recorded & {*subs}),
            len(pending & {*subs}),
        )
        for group, subs in subs_by_group.items()
    ]
    assert_rows_equal(crawling.crawl_progress(spark, data_dir), expected)


def test_dead_links(spark, data_dir, nav):
    expected = []
    for *ancestors, href in brute.traverse_categories(nav):
        fetches = brute.sort_by_fetch_time(
            f for f in nav if f["request_url"] == SITE_URL + href
        )
        if len(ancestors) < 2 and not any(map(brute.succeeded, fetches)):
            level, parent = (
                ("categories", ancestors[0])
                if ancestors
                else ("group_categories", None)
            )
            last_status = fetches[-1]["status"] if fetches else None
            expected.append((level, href, parent, len(fetches), last_status))
    assert_rows_equal(crawling.dead_links(spark, data_dir), expected)


def test_ledger_audit(spark, data_dir, nav, ledger, files):
    levels = defaultdict(list)
    for *ancestors, href in brute.traverse_categories(nav):
        levels[href].append(list(brute.LINK_XPATHS)[len(ancestors)])
    entry_counts = Counter(
        (entry["tree_level"], entry["href"].strip()) for entry in ledger
    )
    expected = []
    for (level, href), n_entries in entry_counts.items():
        is_saved = any(brute.file_name(href, page) in files for page in range(1, 1001))
        if level not in levels[href]:
            expected.append(
                (
                    level,
                    href,
                    n_entries,
                    "wrong_level" if levels[href] else "not_linked",
                )
            )
        elif level == "sub_categories" and not is_saved:
            expected.append((level, href, n_entries, "nothing_saved"))
    assert_rows_equal(auditing.ledger_audit(spark, data_dir), expected)


def test_link_depth(spark, data_dir, nav):
    links = defaultdict(set)
    for fetch in filter(brute.succeeded, nav):
        internal_hrefs = [
            href
            for href in brute.extract_hrefs(fetch["html"], ".//a")
            if href.startswith("/")
        ]
        links[fetch["request_url"]].update(SITE_URL + href for href in internal_hrefs)
    depths, queue = {SITE_URL: 0}, deque([SITE_URL])
    while queue:
        url = queue.popleft()
        for target in links[url] - depths.keys():
            depths[target] = depths[url] + 1
            queue.append(target)
    fetched_urls = {fetch["request_url"] for fetch in nav}
    expected = [
        (url, depths.get(url), url in fetched_urls)
        for url in fetched_urls.union(*links.values())
    ]
    assert_rows_equal(crawling.link_depth(spark, data_dir), expected)


def test_repeated_listing_pages(spark, data_dir, listing):
    first_pages, expected = {}, []
    for (sub_category, page), fetches in sorted(
        brute.group_accepted_by_page(listing).items()
    ):
        _, hits = brute.parse_payload(
            brute.extract_payload(get_script_text(fetches[0]))
        )
        ids = tuple(brute.get_typed_field(hit, str, "objectID") for hit in hits)
        if ids and first_pages.setdefault((sub_category, ids), page) < page:
            expected.append(
                (sub_category, page, first_pages[sub_category, ids], len(ids))
            )
    assert_rows_equal(crawling.repeated_listing_pages(spark, data_dir), expected)


def test_crawl_site(spark, data_dir, nav, listing):
    assert_rows_equal(crawling.crawl_site(spark, data_dir), brute.crawl(nav, listing))


def test_crawl_resume(spark, data_dir, nav, listing, ledger, files):
    expected = [row[2:] for row in brute.crawl(nav, listing, ledger, files)]
    assert_rows_equal(crawling.crawl_resume(spark, data_dir), expected)


def test_land_payloads(spark, data_dir, listing, files):
    expected = {name: (name, None, len(text)) for name, text in files.items()}
    for fetch in brute.sort_by_fetch_time(listing):
        if brute.classify_fetch(fetch) == "accepted":
            name = brute.file_name(fetch["sub_category"], fetch["page"])
            expected.setdefault(
                name, (name, fetch["fetch_id"], len(get_script_text(fetch)))
            )
    assert_rows_equal(crawling.land_payloads(spark, data_dir), expected.values())


def test_site_to_catalog(spark, data_dir, nav, listing):
    pages = sorted(brute.crawl(nav, listing), key=lambda row: (row[4], row[2]))
    expected = brute.build_catalog(brute.extract_payload(row[-1]) for row in pages)
    assert_rows_equal(loading.site_to_catalog(spark, data_dir), expected)


def test_stream_land_payloads(spark, data_dir, listing):
    accepted = brute.group_accepted_by_page(listing)
    actual = collect_tuples(streams.stream_land_payloads(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(accepted)
    for sub_category, page, name, fetch_id, payload in actual:
        assert name == brute.file_name(sub_category, page)
        fetches_by_id = {
            fetch["fetch_id"]: fetch for fetch in accepted[sub_category, page]
        }
        assert payload == get_script_text(fetches_by_id[fetch_id])


def test_stream_pagination(spark, data_dir, listing):
    n_fetches = Counter(fetch["sub_category"] for fetch in listing)
    expected = [
        (name, k, n_after_gap, k + 1 if k < 1000 else None, n_fetches[name])
        for name, k, n_after_gap in summarize_page_runs(listing)
    ]
    assert_rows_equal(streams.stream_pagination(spark, data_dir), expected)


def test_stream_fetch_health(spark, data_dir, listing):
    hourly_counts = defaultdict(Counter)
    for fetch in listing:
        hour = fetch["fetched_at"].replace(minute=0, second=0, microsecond=0)
        hourly_counts[hour][brute.classify_fetch(fetch)] += 1
    outcomes = ["accepted", "failed", "no_results", "redirected", "over_limit"]
    expected = [
        (hour, n.total(), *[n[name] for name in outcomes])
        for hour, n in hourly_counts.items()
    ]
    assert_rows_equal(streams.stream_fetch_health(spark, data_dir), expected)
