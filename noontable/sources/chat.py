"""Executor-side chat service calls that post messages and fetch reactions and user names."""

import json
import logging
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import OpenerDirector, Request, build_opener

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noontable.domain import MESSAGE_KEY, NUMBER_EMOJI, POLL_KEY

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 30
MAX_ATTEMPTS = 3
# A poll's creation time is its nominal run time for the day, so the ballot may be posted up to this much earlier.
POST_LOOKBACK_SECONDS = 86_400


@dataclass
class ChatClient:
    """Client for the chat web API. Requests are form-encoded and responses are JSON objects with an "ok" field."""

    api_url: str
    token: str = field(repr=False)
    opener: OpenerDirector = field(default_factory=build_opener)

    def call(self, method: str, **params: str | None) -> dict:
        """Call an API method, retrying on rate limits. Failures are returned with "ok" false instead of raised."""
        form_data = urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        request = Request(
            f"{self.api_url}/{method}",
            form_data.encode(),
            {"Authorization": f"Bearer {self.token}"},
        )
        for _ in range(MAX_ATTEMPTS):
            try:
                with self.opener.open(request, timeout=TIMEOUT_SECONDS) as response:
                    body = json.load(response)
                return (
                    body
                    if isinstance(body, dict)
                    else {"ok": False, "error": "not_an_object"}
                )
            except HTTPError as error:
                if error.code != HTTPStatus.TOO_MANY_REQUESTS:
                    return {"ok": False, "error": f"http_{error.code}"}
                retry_after = error.headers.get("Retry-After", "")
                time.sleep(int(retry_after) if retry_after.isdecimal() else 1)
            except (OSError, HTTPException, ValueError) as error:
                return {"ok": False, "error": type(error).__name__}
        return {"ok": False, "error": "too_many_requests"}


# Returns the client for a row, so teams in different workspaces can use different tokens.
ClientFactory = Callable[[dict], ChatClient]


def make_client_factory(api_url: str, token: str) -> ClientFactory:
    """Return a factory that uses the same token for every channel and lazily creates one client per task."""
    clients: list[ChatClient] = []

    def get_client(_row: dict) -> ChatClient:
        if not clients:
            clients.append(ChatClient(api_url, token))
        return clients[0]

    return get_client


def _build_idempotency_metadata(row: dict) -> dict:
    """Build the message metadata that lets a retry detect an existing post."""
    return {
        "event_type": "noontable_post",
        "event_payload": {"delivery_key": row["delivery_key"]},
    }


def _find_existing_post(client: ChatClient, row: dict) -> dict:
    """Search the channel or thread for the row's idempotency key. The result contains "ts" only on a match."""
    method = "conversations.replies" if row["thread_ts"] else "conversations.history"
    params = {
        "channel": row["channel"],
        "ts": row["thread_ts"],
        "oldest": row["search_from"],
    }
    cursor = None
    while True:
        page = client.call(method, **params, cursor=cursor, include_all_metadata="true")
        if not page.get("ok"):
            return page
        for message in page.get("messages") or ():
            if message.get("metadata") == _build_idempotency_metadata(row):
                return {"ok": True, "ts": message["ts"]}
        if not (cursor := page.get("response_metadata", {}).get("next_cursor")):
            return {"ok": True}


def _post_message(client: ChatClient, row: dict) -> str | None:
    response = _find_existing_post(client, row)
    if response.get("ok") and "ts" not in response:
        response = client.call(
            "chat.postMessage",
            channel=row["channel"],
            text=row["message"],
            thread_ts=row["thread_ts"],
            client_msg_id=row["delivery_key"],
            metadata=json.dumps(_build_idempotency_metadata(row)),
            unfurl_links="false",
            unfurl_media="false",
        )
    if not response.get("ok"):
        log.warning("Could not post %s: %s", row["delivery_key"], response.get("error"))
        return None
    for number, emoji in enumerate(NUMBER_EMOJI, 1):
        if number in row["numbers"]:
            add_response = client.call(
                "reactions.add",
                channel=row["channel"],
                timestamp=response["ts"],
                name=emoji,
            )
            if (
                not add_response.get("ok")
                and add_response.get("error") != "already_reacted"
            ):
                log.warning(
                    "Could not add %s to %s: %s",
                    emoji,
                    row["delivery_key"],
                    add_response.get("error"),
                )
    return response["ts"]


def _read(client: ChatClient, row: dict) -> list[str]:
    """Fetch all pages of a message's reactions. If any page fails, return only the error to avoid undercounting."""
    params = {"channel": row["channel"], "timestamp": row["message_ts"], "full": "true"}
    pages, cursor = [], None
    while True:
        response = client.call("reactions.get", **params, cursor=cursor)
        if response.get("ok") is not True:
            return [json.dumps(response, ensure_ascii=False)]
        message = (
            response["message"]
            if isinstance(response.get("message"), dict)
            else response
        )
        pages.append(
            json.dumps(
                {"ok": True, "reactions": message.get("reactions")}, ensure_ascii=False
            )
        )
        if not (cursor := response.get("response_metadata", {}).get("next_cursor")):
            return pages


def _fetch_user(client: ChatClient, row: dict) -> str | None:
    response = client.call("users.info", user=row["user_id"])
    return json.dumps(response.get("user")) if response.get("ok") else None


def _call_per_row(
    df: DataFrame,
    keys: list[str],
    output_field: pa.Field,
    request_fn: Callable[[ChatClient, dict], object],
    client_factory: ClientFactory,
    order_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Apply `request_fn` to each row and return `keys`, `order_cols` and the result.

    Calls for the same key run sequentially, sorted by `order_cols`.
    """
    passthrough_cols = [*keys, *order_cols]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [request_fn(client_factory(row), row) for row in batch.to_pylist()],
                output_field.type,
            )
            yield batch.select(passthrough_cols).append_column(output_field, results)

    sorted_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *keys
    ).sortWithinPartitions(passthrough_cols)
    schema = df.select(
        *passthrough_cols,
        F.lit(None).cast(from_arrow_type(output_field.type)).alias(output_field.name),
    ).schema
    return sorted_df.mapInArrow(process_batches, schema)


def post_messages(
    messages_df: DataFrame,
    kind: str,
    client_factory: ClientFactory,
    version_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Post each poll's `message` to its `channel` without link previews, and add its `numbers` as reactions.

    A poll may have several messages, identified and ordered by `version_cols`. Returns the poll key,
    `version_cols` and `message_ts` of each posted message. Posting is idempotent: a message carries an
    idempotency key and is sent only if that key is not found in the channel. A task that fails between posting
    and recording the receipt therefore reuses the message on retry, instead of splitting votes with a duplicate.
    """
    keyed_df = messages_df.withColumns(
        {
            "delivery_key": F.concat_ws(
                "-",
                F.lit(kind),
                "branch_id",
                F.unix_micros("created_at"),
                *version_cols,
            ),
            "search_from": F.expr(
                f"string(unix_seconds(created_at) - {POST_LOOKBACK_SECONDS})"
            ),
        }
    )
    posted_df = _call_per_row(
        keyed_df,
        POLL_KEY,
        pa.field("message_ts", pa.string()),
        _post_message,
        client_factory,
        version_cols,
    )
    return posted_df.where("message_ts IS NOT NULL")


def read_reactions(posted_df: DataFrame, client_factory: ClientFactory) -> DataFrame:
    """Fetch each message's reactions from its `channel`, returning one `payload` row per page or failed read."""
    pages_df = _call_per_row(
        posted_df,
        MESSAGE_KEY,
        pa.field("pages", pa.list_(pa.string())),
        _read,
        client_factory,
    )
    return pages_df.select(*MESSAGE_KEY, F.explode("pages").alias("payload"))


def read_user_names(users_df: DataFrame, client_factory: ClientFactory) -> DataFrame:
    """Fetch `real_name` and `name` for each `user_id`, dropping users whose lookup fails."""
    profiles_df = _call_per_row(
        users_df,
        ["user_id"],
        pa.field("profile", pa.string()),
        _fetch_user,
        client_factory,
    ).dropna()
    return profiles_df.selectExpr(
        "user_id", "json_tuple(profile, 'real_name', 'name') AS (real_name, name)"
    )
