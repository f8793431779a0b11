"""Normalization of hostnames, region names and file URIs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    url_decode,
    when,
)

URL_HOST_PATTERN = r"^https?://([^/:?#]*)"
UNKNOWN_REGION = "unknown"


def host_of(page: Column) -> Column:
    """Extract the host of an http(s) URL, lowercasing only A-Z; return null for any other id."""
    host = regexp_extract(page, URL_HOST_PATTERN, 1)
    is_url = page.startswith("http://") | page.startswith("https://")
    return when(is_url, translate(host, ascii_uppercase, ascii_lowercase))


def normalize_file_uri(uri: Column) -> Column:
    """Return a canonical, percent-decoded file URI, regardless of which Spark API produced it."""
    single_slash_uri = regexp_replace(uri, "^([a-z0-9]+):///", "$1:/")
    return url_decode(replace(single_slash_uri, lit("+"), lit("%2B")))


def region_name(region: Column) -> Column:
    """Trim and lowercase a region name; return 'unknown' if it is null or empty."""
    name = lower(trim(region))
    return when(name != "", name).otherwise(UNKNOWN_REGION)
