"""Build and parse the request paths and URLs of season listings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, regexp_extract, when

API_ROOT = "https://api.example/v4"

# The generic URI regex from RFC 3986, appendix B. Unlike ``parse_url``, it accepts any string.
_URI_PARTS = r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)(?:\?([^#]*))?"


def build_season_path() -> Column:
    """Build the request path from the ``year`` and ``season`` columns."""
    return concat_ws("/", lit("/seasons"), "year", "season")


def build_page_url(api_root: str = API_ROOT) -> Column:
    """Build the URL from the ``year``, ``season``, ``page`` and ``media_type`` columns."""
    return concat(
        lit(api_root),
        build_season_path(),
        lit("?page="),
        "page",
        lit("&filter="),
        "media_type",
    )


def extract_url_path(url: Column | str) -> Column:
    return regexp_extract(url, _URI_PARTS, 1)


def url_page(url: Column | str) -> Column:
    """Extract the first ``page`` query parameter, or null if it is not an integer."""
    page_param = regexp_extract(
        regexp_extract(url, _URI_PARTS, 2), r"(?:\A|&)page=([^&]*)", 1
    )
    return when(page_param.rlike(r"\A-?[0-9]+\z"), page_param.try_cast("int"))
