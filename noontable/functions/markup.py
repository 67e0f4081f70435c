"""Extract product cards and option groups from a page's HTML as raw strings.

This is the only Python code that runs per page. Column expressions handle numbers, slugs, filters and defaults.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARDS_TYPE = """array<struct<card_position: bigint, product_id: string, href: string, menu_name: string,
    menu_description: string, card_text: string>>"""
GROUPS_TYPE = """array<struct<group_index: bigint, group_name: string, group_rule: string, choose: string,
    group_required: boolean,
    options: array<struct<option_id: string, option_name: string, option_type: string, price: string>>>>"""

# Selectors for the site's markup. An element must match every entry: tag name, .class or [attribute].
CARD_SELECTOR = {"div", ".food-item"}
CARD_LINK_SELECTOR = {"a", "[data-prd-id]"}
CARD_NAME_SELECTOR = {"h6", ".search-el"}
CARD_DESCRIPTION_SELECTOR = {"p"}
GROUP_SELECTOR = {"div", ".modifierGrupModifierList"}
GROUP_TITLE_SELECTOR = {".divider-h4"}
GROUP_RULE_SELECTOR = {"span"}
GROUP_REQUIRED_SELECTOR = {".required-div"}
OPTION_SELECTOR = {".modifier-option"}
OPTION_INPUT_SELECTOR = {"input"}
OPTION_NAME_SELECTOR = {".custom-control-description"}

# Bound the cache: a parsed tag takes about 1 KB, many times the size of its source.
_TAG_CACHE_SIZE = 4_096

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP_PATTERN = re.compile(
    r"""(<(?: !--.*?(?:-->|\Z)
            | script(?=[\s/>]).*?(?:</script\s*>|\Z)
            | style(?=[\s/>]).*?(?:</style\s*>|\Z)
            | /?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?
            | [!?][^>]*+>? ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([^\s/>]*)", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)


class _Tag(NamedTuple):
    opens: str | None = None
    closes: str | None = None
    marks: frozenset[str] = frozenset()
    attributes: dict[str, str] | None = None


def _parse_tag(source: str) -> _Tag:
    name_match = _TAG_NAME_PATTERN.match(source)
    name = name_match[2].lower()
    if name[0] in "!?" or name in ("script", "style") or not source.endswith(">"):
        return _Tag()
    if name_match[1]:
        return _Tag(closes=name)
    attributes: dict[str, str] = {}
    for key, *value in _ATTRIBUTE_PATTERN.findall(source, name_match.end()):
        attributes.setdefault(key.lower(), unescape("".join(value)))
    classes = attributes.get("class", "").split()
    selectors = frozenset(
        [name, *(f".{token}" for token in classes), *(f"[{key}]" for key in attributes)]
    )
    return _Tag(None if name in _VOID_ELEMENTS else name, None, selectors, attributes)


class Page:
    """An HTML page parsed into a flat list of tags. Elements are identified by the index of their opening tag."""

    def __init__(self, html: str, parse_tag: Callable[[str], _Tag] = _parse_tag):
        parts = _MARKUP_PATTERN.split(html)
        self.tags = list(map(parse_tag, parts[1::2]))
        self._text_after = parts[2::2]
        self._ends: dict[int, int] = {}
        open_stack, open_by_name = [], defaultdict(list)
        for position, (opens, closes, _, _) in enumerate(self.tags):
            if opens:
                open_stack.append(position)
                open_by_name[opens].append(position)
            elif matching_open_tags := open_by_name[closes]:
                # A closing tag also implicitly closes any unclosed descendants.
                closed_element = matching_open_tags[-1]
                while closed_element not in self._ends:
                    element = open_stack.pop()
                    open_by_name[self.tags[element].opens].pop()
                    self._ends[element] = position
        self._ends.update(dict.fromkeys(open_stack, len(self.tags)))

    def inside(self, element: int) -> range:
        return range(element + 1, self._ends.get(element, element))

    def after(self, element: int = -1) -> range:
        return range(element + 1, len(self.tags))

    def find_all(self, selector: set[str], positions: range) -> Iterator[int]:
        return (
            position for position in positions if selector <= self.tags[position].marks
        )

    def find(self, selector: set[str], positions: range) -> int | None:
        return next(self.find_all(selector, positions), None)

    def text(self, element: int | None, separator: str = "") -> str:
        if element is None:
            return ""
        text_nodes = self._text_after[element : self._ends.get(element, element)]
        return separator.join(
            filter(None, [unescape(node).strip() for node in text_nodes])
        )


def read_cards(page: Page) -> list[tuple]:
    """Return the product cards of a landing page as rows of `CARDS_TYPE`."""
    cards = []
    for card_position, card in enumerate(page.find_all(CARD_SELECTOR, page.after()), 1):
        link, heading, description = (
            page.find(selector, page.inside(card))
            for selector in (
                CARD_LINK_SELECTOR,
                CARD_NAME_SELECTOR,
                CARD_DESCRIPTION_SELECTOR,
            )
        )
        if link is not None:
            get_attribute = page.tags[link].attributes.get
            name = (
                get_attribute("title", "").strip()
                if heading is None
                else page.text(heading)
            )
            text_fields = (name, page.text(description), page.text(card, " "))
            cards.append(
                (
                    card_position,
                    get_attribute("data-prd-id"),
                    get_attribute("href", ""),
                    *text_fields,
                )
            )
    return cards


def _parse_options(page: Page, group: int) -> Iterator[tuple]:
    for option in page.find_all(OPTION_SELECTOR, page.inside(group)):
        descendants = page.inside(option)
        if (input_element := page.find(OPTION_INPUT_SELECTOR, descendants)) is not None:
            get_attribute = page.tags[input_element].attributes.get
            name = page.text(page.find(OPTION_NAME_SELECTOR, descendants))
            yield get_attribute("value"), name, get_attribute(
                "type", ""
            ), get_attribute("data-price")


def read_groups(page: Page) -> list[tuple]:
    """Return the option groups of a product page as rows of `GROUPS_TYPE`."""
    groups = []
    rules = list(page.find_all(GROUP_RULE_SELECTOR, page.after()))
    for group_index, group in enumerate(page.find_all(GROUP_SELECTOR, page.after()), 1):
        title = page.find(GROUP_TITLE_SELECTOR, page.inside(group))
        next_rule_index = len(rules) if title is None else bisect_right(rules, title)
        rule = rules[next_rule_index] if next_rule_index < len(rules) else None
        choose = page.tags[group].attributes.get("data-choose")
        required = page.find(GROUP_REQUIRED_SELECTOR, page.inside(group)) is not None
        options = list(_parse_options(page, group))
        groups.append(
            (group_index, page.text(title), page.text(rule), choose, required, options)
        )
    return groups


def _apply_page_parser(
    parser: Callable[[Page], list[tuple]], ddl: str, html: Column
) -> Column:
    spark_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(spark_type)

    def parse_pages(pages: pa.Array) -> pa.Array:
        # Pages come from a few templates, so nearly every tag in a batch is a cache hit.
        cached_parse_tag = lru_cache(_TAG_CACHE_SIZE)(_parse_tag)
        rows = [
            parser(Page(page.as_py(), cached_parse_tag)) if page.is_valid else None
            for page in pages
        ]
        return pa.array(rows, arrow_type)

    return F.arrow_udf(parse_pages, spark_type)(html)


def extract_cards(html: Column) -> Column:
    """Extract the product cards from each landing page. Returns null for a null page."""
    return _apply_page_parser(read_cards, CARDS_TYPE, html)


def extract_option_groups(html: Column) -> Column:
    """Extract the option groups from each product page. Returns null for a null page."""
    return _apply_page_parser(read_groups, GROUPS_TYPE, html)
