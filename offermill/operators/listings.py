"""Classify listing page fetches, track pagination and extract payloads.

Decisions are made on narrow rows. A page's HTML is never shuffled, and its payload is shuffled at
most once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from offermill import shop
from offermill.functions import addresses
from offermill.functions.markup import has_match, select_values
from offermill.functions.text import is_filled
from offermill.operators.dedup import deduplicate
from offermill.operators.graph import resolve_pointer_chains
from offermill.operators.joins import can_broadcast
from offermill.operators.payloads import (
    with_hit_ids,
    is_rejected,
    parse_payloads,
    extract_results_array,
)
from offermill.session import limit_arrow_batch_size
from offermill.sources.scratch import MaterializedTable

ACCEPTED = "accepted"
FAILED = "failed"
NO_RESULTS = "no_results"
REDIRECTED = "redirected"
OVER_LIMIT = "over_limit"
FETCH_OUTCOMES = (ACCEPTED, FAILED, NO_RESULTS, REDIRECTED, OVER_LIMIT)

FETCH_ORDER = ("fetched_at", "fetch_id")
PAGE_KEY = ("sub_category", "page")


def classify_fetches(fetches: DataFrame, max_pages: int = shop.MAX_PAGES) -> DataFrame:
    """Add a ``verdict`` column with the first applicable rejection reason, or ``accepted``.

    A fetch that ended outside its sub-category is rejected because the shop redirects requests
    past the last page, so pagination would otherwise never end.
    """
    limit_arrow_batch_size(fetches.sparkSession)
    has_no_results = has_match(col("html"), shop.NO_RESULTS_SELECTOR)
    return fetches.withColumn("verdict", _fetch_outcome(has_no_results, max_pages))


def is_accepted() -> Column:
    """Return a predicate matching the accepted rows of :func:`classify_fetches`."""
    return col("verdict") == ACCEPTED


def filter_accepted_fetches(
    fetches: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Return the accepted fetches, each with the ``file_name`` of its page."""
    accepted = classify_fetches(fetches, max_pages).where(is_accepted()).drop("verdict")
    return accepted.withColumn(
        "file_name", addresses.page_file_name(*map(col, PAGE_KEY))
    )


def get_earliest_fetches(
    fetches: DataFrame, keys: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Return the earliest fetch for each key, without its HTML."""
    return deduplicate(fetches.drop("html"), keys, FETCH_ORDER)


def extract_payload(fetches: DataFrame) -> DataFrame:
    """Replace ``html`` with ``n_scripts`` and ``payload``, the raw text of the listing's scripts."""
    limit_arrow_batch_size(fetches.sparkSession)
    scripts = fetches.withColumn(
        "html", select_values(col("html"), shop.PAYLOAD_SCRIPT_SELECTOR)[0]
    )
    columns = {"n_scripts": size("html"), "payload": array_join("html", "\n")}
    return scripts.withColumns(columns).drop("html")


def extract_accepted_payloads(
    fetches: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Return the accepted fetches with ``payload`` replacing ``html``, scanning each page once."""
    limit_arrow_batch_size(fetches.sparkSession)
    matches = select_values(
        col("html"), shop.NO_RESULTS_SELECTOR, shop.PAYLOAD_SCRIPT_SELECTOR
    )
    no_results_notices = col("html")[0]
    scripts = col("html")[1]
    # Drop no-results pages with explode: a filter would be pushed down and duplicate the HTML scan.
    payload = explode(
        when(size(no_results_notices) == 0, array(array_join(scripts, "\n")))
    )
    candidates = fetches.where(_fetch_outcome(lit(False), max_pages) == ACCEPTED)
    return (
        candidates.withColumn("html", matches)
        .withColumn("payload", payload)
        .drop("html")
    )


def join_payloads(selected_fetches: MaterializedTable, fetches: DataFrame) -> DataFrame:
    """Add the payload to ``selected_fetches``, whose rows reference accepted fetches by ``fetch_id``.

    If that table is too large to broadcast, the payload of every potentially accepted fetch is
    extracted before the join.
    """
    pages = fetches.where(_has_valid_response() & _is_within_sub_category()).select(
        "fetch_id", "html"
    )
    if can_broadcast(selected_fetches.n_bytes):
        return extract_payload(pages.join(broadcast(selected_fetches.df), "fetch_id"))
    return extract_payload(pages).join(selected_fetches.df, "fetch_id")


def find_parseable_fetches(
    target_pages: MaterializedTable, fetches: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Find each target page's earliest accepted fetch whose payload parses without repair.

    Returns ``sub_category``, ``page``, ``file_name`` and ``fetch_id``. If ``target_pages`` is too
    large to broadcast, every fetch is validated and only these columns are shuffled.
    """
    join_keys = list(PAGE_KEY)
    if can_broadcast(target_pages.n_bytes):
        fetches = fetches.join(broadcast(target_pages.df), join_keys, "semi")
    parsed = parse_payloads(
        extract_results_array(
            extract_payload(filter_accepted_fetches(fetches, max_pages))
        )
    )
    parseable = parsed.where(~is_rejected()).select(
        *join_keys, "file_name", *FETCH_ORDER
    )
    return (
        get_earliest_fetches(parseable)
        .join(target_pages.df, join_keys, "semi")
        .drop("fetched_at")
    )


def build_request_plan(
    fetches: DataFrame, site_url: str, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """List each sub-category's pages up to one past the highest fetched, with their fetch counts."""
    sub_category, page = map(col, PAGE_KEY)
    highest_page = least(greatest(F.max(page), lit(0)), lit(max_pages - 1))
    last_pages = fetches.groupBy(sub_category).agg(
        (highest_page + 1).alias("last_page")
    )
    fetch_counts = fetches.groupBy(*PAGE_KEY).agg(count("*").alias("n_fetches"))
    return (
        last_pages.select(
            sub_category, explode(sequence(lit(1), "last_page")).alias("page")
        )
        .join(fetch_counts, list(PAGE_KEY), "left")
        .select(
            *PAGE_KEY,
            addresses.page_url(site_url, sub_category, page).alias("request_url"),
            addresses.page_file_name(sub_category, page).alias("file_name"),
            coalesce("n_fetches", lit(0)).alias("n_fetches"),
        )
    )


def compute_page_runs(fetches: DataFrame, max_pages: int = shop.MAX_PAGES) -> DataFrame:
    """Summarize each sub-category's run of consecutive accepted pages, starting at page 1.

    Returns the length of the run, the number of accepted pages beyond it and the stop reason.
    """
    return compute_page_runs_from_classified(
        classify_fetches(fetches, max_pages), max_pages
    )


def compute_page_runs_from_classified(
    classified: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Like :func:`compute_page_runs`, for fetches that already have a ``verdict`` column."""
    # Out-of-range pages are grouped under null, so the window has at most max_pages + 1 rows.
    page_in_range = when(col("verdict") != OVER_LIMIT, col("page"))
    pages = (
        classified.groupBy("sub_category", page_in_range.alias("page"))
        .agg(
            bool_or(is_accepted()).alias("good"),
            max_by("verdict", struct(*FETCH_ORDER)).alias("last_verdict"),
        )
        .withColumn("n_good", count_if("good").over(_page_order_window()))
    )
    accepted = col("good")
    n_missing = col("page") - col("n_good")
    n_pages = count_if(accepted & (n_missing == 0))
    first_rejection = F.max(when(~accepted & (n_missing == 1), col("last_verdict")))
    default_reason = when(n_pages == max_pages, OVER_LIMIT).otherwise("missing")
    return pages.groupBy("sub_category").agg(
        n_pages.cast("int").alias("n_pages"),
        (count_if(accepted) - n_pages).cast("int").alias("n_stranded"),
        coalesce(first_rejection, default_reason).alias("stop_reason"),
    )


def select_fetches_in_runs(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the earliest accepted fetch of each page in ``runs``, with its ``file_name``.

    ``runs`` is the output of :func:`compute_page_runs_from_classified`.
    """
    file_name = addresses.page_file_name(*map(col, PAGE_KEY)).alias("file_name")
    pages = get_earliest_fetches(classified.where(is_accepted())).join(
        runs, "sub_category"
    )
    return pages.where(col("page") <= col("n_pages")).select(
        *PAGE_KEY, file_name, *FETCH_ORDER
    )


def find_files_past_last_page(
    files: DataFrame, runs: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Return the ``file_name`` of each saved page beyond a run ended by no results or a redirect."""
    completed_runs = runs.where(col("stop_reason").isin(NO_RESULTS, REDIRECTED))
    saved_pages = parse_page_file_names(files, max_pages).withColumn(
        "sub_category", concat(lit("/"), "stem")
    )
    stale_pages = saved_pages.join(completed_runs, "sub_category").where(
        col("page") > col("n_pages")
    )
    return stale_pages.select("file_name")


def select_pages_to_store(
    paths: DataFrame,
    fetches: DataFrame,
    stored_files: DataFrame,
    max_pages: int = shop.MAX_PAGES,
) -> DataFrame:
    """Paginate through each path and select a fetch for every page that is not stored yet.

    Pagination starts at 1 and stops before the first page that has neither an accepted fetch nor
    its ``file_name`` in ``stored_files``. Returns the path's columns, ``page``, ``file_name`` and
    ``fetch_id``.
    """
    fetched_pages = get_earliest_fetches(
        filter_accepted_fetches(fetches, max_pages)
    ).select(*PAGE_KEY, "fetch_id")
    stems = paths.select(
        "sub_category", addresses.file_stem(col("sub_category")).alias("stem")
    )
    saved_pages = (
        parse_page_file_names(stored_files.select("file_name"), max_pages)
        .join(stems, "stem")
        .select(*PAGE_KEY, lit(None).cast("bigint").alias("fetch_id"))
    )
    return (
        fetched_pages.union(saved_pages)
        .repartition("sub_category")
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            bool_or(isnull("fetch_id")).alias("saved"),
        )
        .withColumn("place", row_number().over(_page_order_window()))
        .where((col("page") == col("place")) & ~col("saved"))
        .select(*PAGE_KEY, "fetch_id")
        .join(paths, "sub_category")
        .withColumn("file_name", addresses.page_file_name(*map(col, PAGE_KEY)))
    )


def parse_page_file_names(
    files: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Parse ``stem`` and ``page`` from ``file_name``, keeping only page files within the limit."""
    file_name = col("file_name")
    columns = {
        "stem": addresses.extract_file_stem(file_name),
        "page": addresses.extract_page_number(file_name),
    }
    return files.withColumns(columns).where(col("page").between(1, max_pages))


def find_missing_pages(
    parsed_files: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Find pages whose file is missing or rejected, up to each sub-category's highest saved page."""
    sub_category, page = map(col, PAGE_KEY)
    saved_pages = parse_page_file_names(parsed_files, max_pages).select(
        concat(lit("/"), "stem").alias("sub_category"), page, "outcome"
    )
    # Expand each saved page to cover itself and any gap since the previous saved page.
    page_range = sequence(lag(page, 1, 0).over(_page_order_window()) + 1, page)
    reason = when(page == col("saved_page"), col("outcome")).otherwise("missing")
    return (
        saved_pages.select(
            sub_category,
            "outcome",
            page.alias("saved_page"),
            page_range.alias("stretch"),
        )
        .withColumn("page", explode("stretch"))
        .select(*PAGE_KEY, reason.alias("reason"))
        .where(col("reason") != ACCEPTED)
    )


def build_refetch_list(
    parsed_files: DataFrame, site_url: str, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Return the pages from :func:`find_missing_pages`, each with the ``request_url`` to refetch."""
    url = addresses.page_url(site_url, *map(col, PAGE_KEY))
    return find_missing_pages(parsed_files, max_pages).withColumn("request_url", url)


def find_duplicate_pages(
    fetches: DataFrame, max_pages: int = shop.MAX_PAGES
) -> DataFrame:
    """Find pages that list the same offers, in the same order, as an earlier page of their sub-category.

    Each fetch is reduced to a SHA-256 digest of its hit ids before any shuffle.
    """
    digests = with_hit_ids(
        extract_results_array(extract_accepted_payloads(fetches, max_pages))
    ).select(
        *PAGE_KEY,
        *FETCH_ORDER,
        sha2(to_json("hit_ids"), 256).alias("content"),
        size("hit_ids").alias("n_hits"),
    )
    first_page = F.min("page").over(Window.partitionBy("sub_category", "content"))
    return (
        get_earliest_fetches(digests)
        .where(col("n_hits") > 0)
        .select(*PAGE_KEY, first_page.alias("first_page"), "n_hits")
        .where(col("page") > col("first_page"))
    )


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Resolve redirect chains to their final URL or flag a loop, using each URL's latest response."""
    redirects = (
        fetches.where(col("final_url").isNotNull())
        .groupBy(col("request_url").alias("node"))
        .agg(max_by("final_url", struct(*FETCH_ORDER)).alias("target"))
        .where(col("node") != col("target"))
    )
    is_resolved = col("ended")
    return resolve_pointer_chains(redirects).df.select(
        col("node").alias("request_url"),
        when(is_resolved, col("target")).alias("end_url"),
        when(is_resolved, col("n_hops")).cast("int").alias("n_hops"),
        (~is_resolved).alias("in_loop"),
    )


def _fetch_outcome(has_no_results: Column, max_pages: int) -> Column:
    return (
        when(~col("page").between(1, max_pages), OVER_LIMIT)
        .when(~_has_valid_response().eqNullSafe(True), FAILED)
        .when(has_no_results, NO_RESULTS)
        .when(~_is_within_sub_category().eqNullSafe(True), REDIRECTED)
        .otherwise(ACCEPTED)
    )


def _has_valid_response() -> Column:
    return (col("status") < 400) & is_filled(col("html"))


def _is_within_sub_category() -> Column:
    return col("final_url").contains(col("sub_category"))


def _page_order_window() -> WindowSpec:
    return Window.partitionBy("sub_category").orderBy("page")
