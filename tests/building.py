"""Builders for small source tables. All pages, users and chat messages are synthetic test data."""

import datetime as dt
import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from noontable.domain import DEFAULT_SLUG, MAIN_GROUP, SIDE_GROUP
from noontable.sources.schemas import SOURCE_TABLE_SCHEMAS

MONDAY = dt.date(2025, 3, 3)
SITE = "https://menus.example"
BOT = "BOT"
SLUGS = (DEFAULT_SLUG, "tavuklu-yemek-menu", "etli-yemek-menu")

STATIC_TABLES = {
    "bots": [{"user_id": BOT}],
    "menu_types": [
        {
            "menu_slug": SLUGS[0],
            "menu_type": "Chef's Choice",
            "emoji": "👨‍🍳",
            "type_order": 1,
        },
        {"menu_slug": SLUGS[1], "menu_type": "Chicken", "emoji": "🍗", "type_order": 0},
        {"menu_slug": SLUGS[2], "menu_type": "Meat", "emoji": "🥩", "type_order": 2},
    ],
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_source_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table. Columns missing from a row are written as null."""
    columns = (column.split() for column in SOURCE_TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name in SOURCE_TABLE_SCHEMAS:
        append_source_file(
            data_dir, name, tables.get(name, STATIC_TABLES.get(name, []))
        )
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_date(day_offset: int = 0) -> dt.date:
    return MONDAY + dt.timedelta(day_offset)


def make_timestamp(day_offset: int = 0, time: str = "06:00") -> dt.datetime:
    return dt.datetime.combine(
        make_date(day_offset), dt.time.fromisoformat(time), dt.UTC
    )


def branch(branch_id: int = 1, **columns) -> dict:
    return {
        "branch_id": branch_id,
        "branch_token": f"Şube-{branch_id}.",
        "base_url": SITE,
        **columns,
    }


def main(
    name: str | None, surcharge: float | None = 0.0, on: int = 0, **columns
) -> dict:
    return {
        "branch_id": 1,
        "menu_date": make_date(on),
        "menu_id": 1,
        "menu_slug": DEFAULT_SLUG,
        "menu_base_price": 275.0,
        "is_available": True,
        "group_name": MAIN_GROUP,
        "option_id": name,
        "option_name": name,
        "option_extra_price": surcharge,
        "scraped_at": make_timestamp(on),
        **columns,
    }


def side(
    name: str | None, surcharge: float | None = 0.0, on: int = 0, **columns
) -> dict:
    return main(name, surcharge, on, group_name=SIDE_GROUP, **columns)


def card_html(slug: str, product_id: object = 7, price: str = "275 ₺") -> str:
    return (
        f'<div class="col food-item"><a data-prd-id="{product_id}" href="/product/{slug}/"></a>'
        f'<h6 class="search-el">Menü</h6><p>Sıcak</p><span>{price}</span></div>'
    )


def make_group_html(
    title: str, *dishes: str, choose: str = "1", price: str = "0"
) -> str:
    options_html = "".join(
        f'<label class="modifier-option"><input type="radio" value="{dish}" data-price="{price}">'
        f'<span class="custom-control-description">{dish}</span></label>'
        for dish in dishes
    )
    return (
        f'<div class="modifierGrupModifierList" data-choose="{choose}"><h4 class="divider-h4">{title}</h4>'
        f"<span>(1 adet)</span>{options_html}</div>"
    )


def make_capture(
    capture_id: int,
    html: str | None,
    slug: str | None = None,
    on: int = 0,
    at: str = "06:00",
    **columns,
) -> dict:
    """Build a page capture row: a product page if `slug` is given, otherwise a landing page."""
    return {
        "capture_id": capture_id,
        "branch_id": 1,
        "menu_date": make_date(on),
        "scraped_at": make_timestamp(on, at),
        "page_kind": "product" if slug else "landing",
        "menu_slug": slug,
        "final_url": f"{SITE}/product/{slug}" if slug else SITE,
        "http_status": 200,
        "html": html,
        **columns,
    }


def make_valid_run(
    first_capture_id: int, *mains: str, branch_id: int = 1, **capture_kwargs
) -> list[dict]:
    """Build captures of a landing page and the default menu's product page, with the given mains and one side."""
    product_html = make_group_html(MAIN_GROUP, *mains) + make_group_html(
        SIDE_GROUP, "Cacık"
    )
    return [
        make_capture(
            first_capture_id,
            f"Şube-{branch_id}." + card_html(DEFAULT_SLUG),
            branch_id=branch_id,
            **capture_kwargs,
        ),
        make_capture(
            first_capture_id + 1,
            product_html,
            DEFAULT_SLUG,
            branch_id=branch_id,
            **capture_kwargs,
        ),
    ]


def make_ballot_entry(index: object, dish: str | None = None, **fields) -> dict:
    return {
        "index": index,
        "emoji": "🍲",
        "type": f"Type {index}",
        "menu_slug": f"menu-{index}",
        "main": {
            "name": dish or f"Main {index}",
            "option_id": f"m{index}",
            "extra_price": 0,
        },
        "side": {"name": "Cacık", "option_id": "s", "extra_price": 0},
        "total_price": 275,
        "approx_calories": 600,
        "label": f"{index}. Lunch {index}",
        **fields,
    }


def poll(
    entries: list | str | None,
    on: int = 0,
    votes: dict[str, int] | None = None,
    **columns,
) -> dict:
    """Build a poll row: collected if `votes` (choice index by user ID) is given, otherwise open."""
    row = {
        "branch_id": 1,
        "created_at": make_timestamp(on),
        "menu_date": make_date(on),
        "message_ts": f"{on}.100",
        "menus": json.dumps(entries) if isinstance(entries, list) else entries,
    }
    if votes is not None:
        row["responses"] = json.dumps(
            [
                {"user_id": user_id, "choice_index": index}
                for user_id, index in votes.items()
            ]
        )
        row["updated_at"] = make_timestamp(on, "08:31")
    return {**row, **columns}


def read(
    on: int = 0,
    at: str = "08:31",
    payload: str | None = None,
    **users_by_emoji: list[str],
) -> dict:
    """Build a fetched reactions payload row for the `poll` of the same day."""
    reactions = [
        {"name": name, "users": users} for name, users in users_by_emoji.items()
    ]
    return {
        "branch_id": 1,
        "message_ts": f"{on}.100",
        "fetched_at": make_timestamp(on, at),
        "payload": payload or json.dumps({"ok": True, "reactions": reactions}),
    }


def make_event(
    event_id: int,
    at: str,
    user_id: str | None,
    emoji: str = "one",
    action: str = "add",
    on: int = 0,
) -> dict:
    return {
        "event_id": event_id,
        "ts": make_timestamp(on, at),
        "received_at": make_timestamp(on, at),
        "branch_id": 1,
        "message_ts": f"{on}.100",
        "emoji_name": emoji,
        "user_id": user_id,
        "action": action,
    }
