"""Generate random low-cardinality tables that exercise combinations of ties, duplicates and nulls.

All users, chat events and deliberately malformed JSON and HTML are synthetic test data.
"""

import datetime as dt
import json
from itertools import count, product
from random import Random

from noontable.domain import BREAD_GROUP, MAIN_GROUP, SIDE_GROUP
from tests import building as make
from tests.building import BOT, SLUGS

DISHES = [
    "Et Sote",
    "Et  Sote",
    "İç Pilav",
    "ic pilav",
    "Ispanak",
    "Tavuk Çorbası",
    "Cacık",
    "Cacik!",
    "",
    None,
]
USERS = ["A", "B", "C", "D", "Ş", "a", BOT, None]
EMOJI = ["one", "one", "two", "two", "three", "nine", "One", "eyes", None]
# Day offsets that span a weekend and the start of the models' holdout period.
DAYS = range(25, 38)
OPEN_DAYS = DAYS[-3:]
BRANCHES = (1, 2, 3)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _choose_with_bias(
    rng: Random, default: object, *alternatives: object, share: float = 0.8
) -> object:
    return default if rng.random() < share else rng.choice(alternatives)


def _generate_messy_json(rng: Random, value: object) -> str | None:
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    truncated = text[: rng.randrange(len(text))]
    return _choose_with_bias(
        rng,
        text,
        None,
        "",
        "[]",
        "null",
        '{"index": 1}',
        truncated,
        truncated,
        f"{text} x",
        share=0.85,
    )


def _generate_menu_history(rng: Random) -> list[dict]:
    rows = []
    for branch_id, day in product(BRANCHES, DAYS):
        for _ in range(_choose_with_bias(rng, 16, 0, 1)):
            rows.append(
                make.main(
                    rng.choice(DISHES),
                    _choose_with_bias(
                        rng, 0.0, None, 5.0, 5.004, 7.335, -2.5, 10.0, 400.0, share=0.5
                    ),
                    day,
                    branch_id=branch_id,
                    menu_id=_choose_with_bias(rng, 1, None),
                    menu_slug=_choose_with_bias(
                        rng, rng.choice(SLUGS[:2]), SLUGS[2], f"{SLUGS[2]} "
                    ),
                    menu_name=rng.choice(["Menü", "", None]),
                    menu_base_price=_choose_with_bias(
                        rng, 275.0 + day // 4 % 2, None, None, 0.0, 274.999, share=0.9
                    ),
                    menu_url=rng.choice(["/a", "/b", None]),
                    is_available=_choose_with_bias(
                        rng, day % 5 != branch_id, None, False
                    ),
                    group_name=_choose_with_bias(
                        rng, rng.choice([MAIN_GROUP, SIDE_GROUP]), "Ek", None, share=0.9
                    ),
                    option_id=rng.choice(["m1", "m2", "s", "x", None]),
                    scraped_at=make.make_timestamp(day, rng.choice(["06:00", "09:00"])),
                )
            )
    return rows


def _generate_captures(rng: Random) -> list[dict]:
    capture_ids, rows = count(1), []
    for branch_id, day, time_of_day in product(
        BRANCHES, [*OPEN_DAYS, DAYS.stop], ["06:00", "07:00", "08:00"]
    ):
        cards = [
            make.card_html(
                _choose_with_bias(rng, slug, "tatli", f"{slug}?x=1"),
                _choose_with_bias(rng, 7, " -8 ", "12.5", "9" * 19, share=0.9),
                rng.choice(["1.234,56 ₺", "12.50&nbsp;₺", "₺5", "1,2,3₺ 4 ₺"]),
            )
            for slug in rng.choices(SLUGS, k=_choose_with_bias(rng, 4, 0, share=0.9))
        ]
        pages = [
            (
                None,
                _choose_with_bias(rng, f"Şube-{branch_id}.", "şube", share=0.9)
                + "".join(cards),
            )
        ]
        for slug in SLUGS:
            titles = _choose_with_bias(
                rng, [MAIN_GROUP, BREAD_GROUP, SIDE_GROUP], [BREAD_GROUP], ["Ek"]
            )
            groups = [
                make.make_group_html(
                    title,
                    *rng.choices(DISHES[:-1], k=_choose_with_bias(rng, 2, 0)),
                    choose=rng.choice(["2", "0", "-1", " 2", "2\n"]),
                    price=rng.choice(["12.5", " -.5 ", "12,5", "nan", "1e3", "7."]),
                )
                for title in titles
            ]
            pages.append((slug, "".join(groups)))
        for slug, html in pages:
            for _ in range(_choose_with_bias(rng, 1, 0, 2, 2, 2)):
                capture = make.make_capture(
                    next(capture_ids), html, slug, day, time_of_day, branch_id=branch_id
                )
                failures = [{"http_status": 400}, {"http_status": None}, {"html": None}]
                redirects = [
                    {"final_url": None},
                    {"final_url": make.SITE},
                    {"http_status": 399},
                ]
                rows.append(
                    capture
                    | _choose_with_bias(rng, {}, *redirects, share=0.7)
                    | _choose_with_bias(rng, {}, *failures, share=0.9)
                )
    return rows


def _generate_poll(rng: Random, branch_id: int, day: int, time_of_day: str) -> dict:
    entries = [
        make.make_ballot_entry(
            _choose_with_bias(rng, index, 2, 0, None, "1", 1.5, share=0.9),
            rng.choice(DISHES[:4]),
            menu_slug=_choose_with_bias(rng, SLUGS[index - 1], None, SLUGS[0]),
            default=rng.choice([True, False, None]),
            total_price=rng.choice([275, 276.0, 280.5, None]),
        )
        | _choose_with_bias(
            rng,
            {},
            {"main": None},
            {"label": None},
            {"label": "12. x"},
            {"emoji": None, "approx_calories": None},
        )
        for index in rng.sample([1, 2, 3], _choose_with_bias(rng, 3, 1, 2))
    ]
    row = make.poll(
        _generate_messy_json(
            rng, entries + _choose_with_bias(rng, [], [None], [5], [[1]])
        ),
        day,
        branch_id=branch_id,
        created_at=make.make_timestamp(day, time_of_day),
        message_ts=_choose_with_bias(
            rng, f"{day}.100", None, f"{day - 1}.100", f"{day}.1"
        ),
    )
    if day in OPEN_DAYS and rng.random() < 0.8:
        return row
    responses = [
        {
            "user_id": user,
            "choice_index": _choose_with_bias(
                rng, 1 + position // 3, 1, 2, 3, 9, None, share=0.9
            ),
        }
        for position, user in enumerate(
            _choose_with_bias(rng, USERS[:6], USERS, USERS[:3] * 2, [])
        )
    ]
    tally = [
        {
            "index": index,
            "votes": _choose_with_bias(
                rng,
                sum(r["choice_index"] == index for r in responses),
                None,
                1,
                share=0.9,
            ),
        }
        for index in _choose_with_bias(
            rng, [3, 1, 2], [1, 2], [1, 2, 3, 3], [1, 2, 3, None]
        )
    ]
    results = {
        "responses": _generate_messy_json(
            rng, responses + _choose_with_bias(rng, [], [7], share=0.9)
        ),
        "tally": _generate_messy_json(rng, tally),
    }
    return row | results | {"updated_at": make.make_timestamp(day, "08:31")}


def _generate_payloads(rng: Random) -> list[dict]:
    rows = []
    for branch_id, day, _ in product(BRANCHES, OPEN_DAYS, range(3)):
        reactions = [
            {
                "name": rng.choice(EMOJI),
                "users": _choose_with_bias(rng, rng.sample(USERS, 3), None, []),
            }
            for _ in range(4)
        ]
        payload = {
            "ok": _choose_with_bias(rng, True, False, "true"),
            "reactions": _choose_with_bias(rng, reactions, None, [3, *reactions]),
        }
        row = make.read(day, rng.choice(["08:31", "08:31", "08:40"]))
        rows.append(
            row
            | {"branch_id": branch_id, "payload": _generate_messy_json(rng, payload)}
        )
    return rows


def _generate_events(rng: Random) -> list[dict]:
    rows = []
    for event_id in range(400):
        time_of_day = rng.choice(
            [
                "07:29:59",
                "07:30",
                "08:15",
                "08:20",
                "08:25",
                "08:25:00.000001",
                "08:30",
                "08:35:00.000001",
            ]
        )
        action = rng.choice(["add", "add", "add", "remove", "heartbeat"])
        row = make.make_event(
            event_id,
            time_of_day,
            rng.choice(USERS),
            rng.choice(EMOJI),
            action,
            rng.choice(OPEN_DAYS),
        )
        row["received_at"] += dt.timedelta(seconds=rng.choice([0, 300, 301, 100_000]))
        rows.append(
            row
            | {"branch_id": rng.choice(BRANCHES)}
            | _choose_with_bias(rng, {}, {"message_ts": None}, share=0.95)
        )
    return rows


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    poll_messages = [
        {
            "branch_id": branch_id,
            "created_at": make.make_timestamp(day, time_of_day),
            "message_ts": rng.choice([f"{day}.100", f"{day}.100", "9.50"]),
            "posted_at": make.make_timestamp(day, rng.choice(["07:30", "08:25"])),
        }
        for branch_id, day, time_of_day, _ in product(
            BRANCHES, DAYS, ["06:00", "06:15"], range(2)
        )
    ]
    polls = [
        _generate_poll(rng, *key)
        for key in product(BRANCHES, DAYS, ["06:00", "06:15"])
        if rng.random() < 0.8
    ]
    return {
        "branches": [
            make.branch(1, city="Kent"),
            make.branch(2),
            make.branch(4, city="Kent"),
        ],
        "chat_users": [
            {"user_id": "A", "branch_id": 1, "real_name": 'A "\\" 🍗', "name": "a"},
            {"user_id": "B", "branch_id": 1, "real_name": "", "name": "b"},
            {"user_id": "C", "branch_id": 2, "real_name": " "},
            {"user_id": "D", "name": ""},
        ],
        "calorie_lookup": [
            {
                "menu_date": date,
                "dish": dish,
                "group_name": group,
                "approx_calories": kcal,
            }
            for date, dish, group, kcal in [
                (make.make_date(), "Et Sote", MAIN_GROUP, 350),
                (make.make_date(99), "Et Sote", SIDE_GROUP, 420),
                (None, "Cacık", SIDE_GROUP, 90),
                (None, "İç Pilav", MAIN_GROUP, None),
                (make.make_date(), "", SIDE_GROUP, 90),
                (make.make_date(), None, MAIN_GROUP, 10),
                (None, "Eski Yemek", MAIN_GROUP, None),
            ]
        ],
        "page_captures": _generate_captures(rng),
        "menu_history": _add_duplicates(rng, _generate_menu_history(rng)),
        "polls": _add_duplicates(rng, polls),
        "poll_messages": _add_duplicates(rng, poll_messages),
        "reaction_payloads": _add_duplicates(rng, _generate_payloads(rng)),
        "reaction_events": _add_duplicates(rng, _generate_events(rng)),
    }
