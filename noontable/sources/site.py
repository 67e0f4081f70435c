"""Fetch menu pages from the ordering site on the executors, using one HTTP session per branch."""

import datetime as dt
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import OpenerDirector, Request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from noontable.domain import CLOSING_ZONE
from noontable.functions.dates import to_local_date
from noontable.functions.markup import Page, read_cards

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30
MAX_ATTEMPTS = 3
# Initial delay for exponential backoff. It doubles on each retry, and a Retry-After header takes precedence.
BACKOFF_SECONDS = 1.0
MAX_BACKOFF_SECONDS = 60
SESSIONS_PER_HOST = 2
USER_AGENT = "noontable-menu-fetcher"
# Endpoint that sets the delivery region, which selects the branch for the session.
REGION_PATH = "/restPost"

SessionFactory = Callable[[dict], OpenerDirector]

_WEB_HANDLERS = (
    urllib.request.ProxyHandler,
    urllib.request.HTTPHandler,
    urllib.request.HTTPSHandler,
    urllib.request.UnknownHandler,
    urllib.request.HTTPCookieProcessor,
    urllib.request.HTTPRedirectHandler,
    urllib.request.HTTPDefaultErrorHandler,
    urllib.request.HTTPErrorProcessor,
)
_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "branch_id": pa.int64(),
        "page_kind": pa.string(),
        "menu_slug": pa.string(),
        "final_url": pa.string(),
        "http_status": pa.int64(),
        "html": pa.string(),
    }
)


def cookie_session(_branch: dict) -> OpenerDirector:
    """Create a session that has its own cookie jar and follows redirects.

    URLs come from input data, so only HTTP(S) is supported. The default opener would also read local files.
    """
    session = OpenerDirector()
    session.addheaders = [("User-Agent", USER_AGENT)]
    for handler_cls in _WEB_HANDLERS:
        session.add_handler(handler_cls())
    return session


def _fetch(session: OpenerDirector, request: Request | str) -> dict:
    """Fetch a page, recording failures. HTTP errors keep their status, and other failures return null fields."""
    try:
        try:
            response = session.open(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as http_error:
            response = http_error
        with response:
            html = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            retry_after = response.headers.get("Retry-After", "")
            return {
                "final_url": response.url,
                "http_status": response.status,
                "html": html,
                "retry_after": retry_after,
            }
    except (OSError, HTTPException, LookupError, ValueError):
        return {"final_url": None, "http_status": None, "html": None, "retry_after": ""}


def _fetch_with_retries(
    session: OpenerDirector, request: Request | str, backoff_seconds: float
) -> list[dict]:
    """Fetch a page and return every attempt. Retries with backoff on no response, a server error or a rate limit."""
    attempts = [_fetch(session, request)]
    for retry in range(MAX_ATTEMPTS - 1):
        status = attempts[-1]["http_status"]
        retry_after = attempts[-1]["retry_after"]
        if (
            status is not None
            and status < 500
            and status != HTTPStatus.TOO_MANY_REQUESTS
        ):
            break
        time.sleep(
            min(
                (
                    int(retry_after)
                    if retry_after.isdecimal()
                    else backoff_seconds * 2**retry
                ),
                MAX_BACKOFF_SECONDS,
            )
        )
        attempts.append(_fetch(session, request))
    return attempts


def _extract_listed_slugs(landing_page: dict) -> set[str]:
    if landing_page["html"] is None or landing_page["http_status"] >= 400:
        return set()
    return {
        href.rstrip("/").rpartition("/")[2]
        for _, _, href, *_ in read_cards(Page(landing_page["html"]))
    }


def _scrape_branch(
    branch: dict, session: OpenerDirector, backoff_seconds: float
) -> Iterator[dict]:
    base_url = branch["base_url"]
    if branch.get("district_id") is not None:
        region = {
            "set_region": 1,
            "city_id": branch["city_id"],
            "district_id": branch["district_id"],
        }
        headers = {
            "X-Requested-With": "XMLHttpRequest",
            "Referer": f"{base_url}/branch",
        }
        for request in (
            f"{base_url}/",
            Request(base_url + REGION_PATH, urlencode(region).encode(), headers),
        ):
            _fetch_with_retries(session, request, backoff_seconds)

    def fetch_captures(page_kind: str, slug: str | None, path: str) -> list[dict]:
        request_fields = {
            "branch_id": branch["branch_id"],
            "page_kind": page_kind,
            "menu_slug": slug,
        }
        return [
            request_fields | page
            for page in _fetch_with_retries(session, base_url + path, backoff_seconds)
        ]

    landing_captures = fetch_captures("landing", None, "/")
    yield from landing_captures
    for slug in sorted(
        _extract_listed_slugs(landing_captures[-1]).intersection(branch["slugs"])
    ):
        yield from fetch_captures("product", slug, f"/product/{quote(slug)}")


def fetch_pages(
    branches: DataFrame,
    menu_types: DataFrame,
    clock: dt.datetime,
    zone: str = CLOSING_ZONE,
    first_capture_id: int = 1,
    sessions_per_host: int = SESSIONS_PER_HOST,
    backoff_seconds: float = BACKOFF_SECONDS,
    session_factory: SessionFactory = cookie_session,
) -> DataFrame:
    """Scrape each branch once and return one page capture per attempt, dated by `clock` in `zone`.

    A run covers the landing page and the tracked products listed on it. Branches on the same host are hashed
    into `sessions_per_host` buckets, which limits concurrency so a large cluster does not overload a shared site.

    A branch with `city_id` and `district_id` first sets that region on its session. Run validation checks
    downstream whether this succeeded. `session_factory` is called with the branch row. Every action on the
    result fetches the pages again, so write it only once.
    """

    def scrape_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for branch in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(
                        _scrape_branch(branch, session_factory(branch), backoff_seconds)
                    ),
                    _FETCH_RESULT_SCHEMA,
                )

    num_partitions = branches.sparkSession.sparkContext.defaultParallelism
    partition_keys = F.expr("try_parse_url(base_url, 'HOST')"), F.expr(
        f"pmod(xxhash64(branch_id), {sessions_per_host})"
    )
    index_in_partition = F.monotonically_increasing_id() % 2**33
    return (
        branches.repartition(num_partitions, *partition_keys)
        .withColumn("slugs", menu_types.agg(F.collect_list("menu_slug")).scalar())
        .mapInArrow(scrape_branches, from_arrow_schema(_FETCH_RESULT_SCHEMA))
        .withColumns(
            {
                "capture_id": first_capture_id
                + index_in_partition * num_partitions
                + F.spark_partition_id(),
                "menu_date": F.lit(to_local_date(clock, zone)),
                "scraped_at": F.lit(clock),
            }
        )
    )
