"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from noontable.domain import BREAD_GROUP, MAIN_GROUP, SIDE_GROUP
from tests.building import load_rows


class _TreeBuilder(HTMLParser):
    """Build an element tree with the standard library's HTML parser, storing each text fragment as its own node."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("page")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in ("br", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        while (
            any(element.tag == tag for element in self.path)
            and self.path.pop().tag != tag
        ):
            pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def _find_descendants(
    element: Element, tag: str | None = None, css_class: str | None = None
) -> list[Element]:
    descendants = [node for node in element.iter(tag) if node is not element]
    return [
        node
        for node in descendants
        if css_class is None or css_class in node.get("class", "").split()
    ]


def _extract_first_text(elements: list[Element], separator: str = "") -> str:
    return separator.join(
        text.strip()
        for element in elements[:1]
        for text in element.itertext()
        if text.strip()
    )


def parse_cards(html: str) -> list[tuple]:
    rows = []
    for position, card in enumerate(
        _find_descendants(_TreeBuilder(html).path[0], "div", "food-item"), 1
    ):
        for link in [
            link
            for link in _find_descendants(card, "a")
            if "data-prd-id" in link.attrib
        ][:1]:
            headings = _find_descendants(card, "h6", "search-el")
            name = (
                _extract_first_text(headings)
                if headings
                else link.get("title", "").strip()
            )
            text_fields = (
                name,
                _extract_first_text(_find_descendants(card, "p")),
                _extract_first_text([card], " "),
            )
            rows.append(
                (position, link.get("data-prd-id"), link.get("href", ""), *text_fields)
            )
    return rows


def parse_raw_groups(html: str) -> list[tuple]:
    root, rows = _TreeBuilder(html).path[0], []
    all_elements = list(root.iter())
    for position, group in enumerate(
        _find_descendants(root, "div", "modifierGrupModifierList"), 1
    ):
        titles = _find_descendants(group, css_class="divider-h4")
        spans = [
            e
            for title in titles[:1]
            for e in all_elements[all_elements.index(title) + 1 :]
            if e.tag == "span"
        ]
        options = [
            (
                input_element.get("value"),
                _extract_first_text(
                    _find_descendants(option, css_class="custom-control-description")
                ),
                input_element.get("type", ""),
                input_element.get("data-price"),
            )
            for option in _find_descendants(group, css_class="modifier-option")
            for input_element in _find_descendants(option, "input")[:1]
        ]
        is_required = bool(_find_descendants(group, css_class="required-div"))
        rows.append(
            (
                position,
                _extract_first_text(titles),
                _extract_first_text(spans),
                group.get("data-choose"),
                is_required,
                options,
            )
        )
    return rows


def parse_groups(html: str) -> list[tuple[tuple, list[tuple]]]:
    """Return the five typed fields and the typed options of each option group, excluding the bread group."""

    def parse_surcharge(text: str | None) -> float:
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", (text or "").strip())
            else 0.0
        )

    return [
        (
            (
                position,
                name,
                rule,
                int(choose) if re.fullmatch("[0-9]{1,18}", choose or "") else 1,
                is_required,
            ),
            [(*option[:3], parse_surcharge(option[3])) for option in options],
        )
        for position, name, rule, choose, is_required, options in parse_raw_groups(html)
        if name != BREAD_GROUP
    ]


def _is_usable_page(page: dict | None) -> bool:
    return (
        bool(page) and page["html"] is not None and (page["http_status"] or 999) < 400
    )


def _parse_card_fields(
    product_id: str, name: str, description: str, text: str
) -> tuple:
    is_valid_id = (
        re.fullmatch("[+-]?[0-9]+", product_id.strip())
        and -(2**63) <= int(product_id) < 2**63
    )
    price_match = re.search(r"([0-9]+(\.[0-9]+)*(,[0-9]+)?)\s*₺", text)
    price = price_match and float(
        price_match[1].translate({ord("."): None, ord(","): "."})
    )
    return int(product_id) if is_valid_id else None, name, description, price


def scrape_results(data_dir: str) -> dict[str, list[tuple]]:
    """Return the expected rows of each page capture query, keyed by query name."""
    branches = {row["branch_id"]: row for row in load_rows(data_dir, "branches")}
    tracked_slugs = {row["menu_slug"] for row in load_rows(data_dir, "menu_types")}
    results = defaultdict(list)
    pages_by_run = defaultdict(list)
    snapshots = {}
    for page in sorted(
        load_rows(data_dir, "page_captures"), key=lambda page: page["capture_id"]
    ):
        pages_by_run[page["branch_id"], page["menu_date"], page["scraped_at"]].append(
            page
        )
        capture_id, html = page["capture_id"], page["html"] or ""
        if page["page_kind"] == "landing":
            results["menu_cards_extract"] += [
                (capture_id, *card) for card in parse_cards(html)
            ]
            continue
        for group, options in parse_groups(html):
            results["option_groups_extract"].append((capture_id, *group, len(options)))
            results["menu_options_extract"] += [
                (capture_id, group[0], n, *o) for n, o in enumerate(options, 1)
            ]

    for run_key, pages in sorted(pages_by_run.items()):
        latest_page_by_slug = {
            page["menu_slug"]: page for page in pages if page["page_kind"] == "product"
        }
        landing_page = next(
            (page for page in reversed(pages) if page["page_kind"] == "landing"), None
        )
        branch, cards_by_slug, rows = branches.get(run_key[0]), {}, []
        for _, product_id, href, *text_fields in parse_cards(
            landing_page["html"] if _is_usable_page(landing_page) else ""
        ):
            cards_by_slug[re.sub("/+$", "", href).rpartition("/")[2]] = (
                _parse_card_fields(product_id, *text_fields)
            )
        cards_by_slug = {
            slug: fields
            for slug, fields in cards_by_slug.items()
            if slug in tracked_slugs
        }
        for slug, (menu_id, *card) in cards_by_slug.items():
            page = latest_page_by_slug.get(slug)
            if not _is_usable_page(page):
                status = "no_page"
            elif f"/product/{slug}" not in (page["final_url"] or ""):
                status = "redirected"
            else:
                status = "available" if parse_groups(page["html"]) else "no_groups"
            results["target_cards"].append((*run_key, slug, menu_id, *card))
            results["menu_availability"].append(
                (*run_key, slug, page and page["capture_id"], status)
            )
            menu = (
                *run_key[:2],
                menu_id,
                slug,
                *card,
                branch and f"{branch['base_url']}/product/{slug}",
            )
            if status == "available":
                rows += [
                    (*menu, True, *g, *o, run_key[2])
                    for g, options in parse_groups(page["html"])
                    for o in options
                ]
            else:
                rows.append((*menu, False, *[None] * 9, run_key[2]))
        failure_conditions = {
            "unknown_branch": not branch,
            "bad_landing": not _is_usable_page(landing_page),
            "wrong_branch": branch
            and _is_usable_page(landing_page)
            and branch["branch_token"] not in landing_page["html"],
            "no_menus": not cards_by_slug,
            "bad_menu_id": any(fields[0] is None for fields in cards_by_slug.values()),
            "bad_product": not all(
                _is_usable_page(latest_page_by_slug.get(slug)) for slug in cards_by_slug
            ),
        }
        status = next(
            (reason for reason, failed in failure_conditions.items() if failed), "ok"
        )
        results["capture_validate"].append(
            (*run_key, status, len(pages), len(cards_by_slug))
        )
        if status == "ok":
            snapshots[run_key[:2]] = rows
    results["menu_snapshot"] = [row for rows in snapshots.values() for row in rows]
    return results


def load_offered_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in load_rows(data_dir, "menu_history")
        if row["is_available"]
        and row["group_name"] in (MAIN_GROUP, SIDE_GROUP)
        and row["option_name"] is not None
    ]


def stored_calories(data_dir: str) -> dict[str, int | None]:
    calories_by_dish = defaultdict(set)
    for row in load_rows(data_dir, "calorie_lookup"):
        calories_by_dish[row["dish"]].add(row["approx_calories"])
    return {
        dish: max(kcal - {None}, default=None)
        for dish, kcal in calories_by_dish.items()
        if dish is not None
    }


def normalize_name(name: str) -> str:
    base_chars = [
        char
        for char in unicodedata.normalize("NFKD", name)
        if not unicodedata.category(char).startswith("M")
    ]
    return re.sub(r"\s+", " ", "".join(base_chars).lower().replace("ı", "i")).strip()


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return mismatch_index is None or any(
        is_within_edit_distance(
            left[mismatch_index + i :], right[mismatch_index + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
