"""Column expressions for listing page URLs and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substr, when

_FILE_NAME_PATTERN = r"(?s)\A(.*)-page-([1-9][0-9]*)\.json\z"


def link_url(site_url: str, href: Column) -> Column:
    """Append ``href`` to the site URL, without escaping or resolving it."""
    return concat(lit(site_url), href)


def page_url(site_url: str, sub_category: Column, page: Column) -> Column:
    """Build the URL of a listing page; page 1 uses the sub-category URL with no page parameter."""
    suffix = when(page == 1, "").otherwise(concat(lit("?page="), page))
    return concat(link_url(site_url, sub_category), suffix)


def file_stem(sub_category: Column) -> Column:
    """Return a sub-category's file name prefix: its href without the leading character."""
    return substr(sub_category, lit(2))


def page_file_name(sub_category: Column, page: Column) -> Column:
    """The storage name of a numbered page, such as ``oak-page-2.json`` for ``/oak``."""
    return concat(file_stem(sub_category), lit("-page-"), page, lit(".json"))


def extract_file_stem(file_name: Column) -> Column:
    """Extract a file name's stem; only meaningful where :func:`extract_page_number` is not null."""
    return regexp_extract(file_name, _FILE_NAME_PATTERN, 1)


def extract_page_number(file_name: Column) -> Column:
    """Extract the page number from a file name, or null if the name does not match the pattern."""
    return regexp_extract(file_name, _FILE_NAME_PATTERN, 2).try_cast("int")
