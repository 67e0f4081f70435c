"""Unit tests for the HTML page parser. All markup is synthetic, and much of it is deliberately malformed."""

from hypothesis import given, settings
from hypothesis import strategies as st

from noontable.functions.markup import Page, read_cards, read_groups
from tests import brute_force
from tests.building import card_html, make_group_html

HTML_FRAGMENTS = [
    '<div class="x food-item">',
    "<DIV CLASS=food-item>",
    '<div class="Food-Item food-item-body">',
    "<a data-prd-id='3' HREF=/p/a title=' a &amp; b > c '>",
    "<a data-prd-id>",
    '<a href="/other">',
    '<h6 class="search-el">',
    '<div class="modifierGrupModifierList" data-choose="2" data-choose="3">',
    "<div class='modifierGrupModifierList'>",
    '<h4 class="divider-h4">',
    '<span class="divider-h4">',
    '<i class="required-div">',
    '<label class="modifier-option">',
    '<input type = "radio" value="1" data-price=2.5>',
    "<input/>",
    '<span class="custom-control-description">',
    '<!-- <div class="food-item"> -->',
    "<script>if (1<2) x = '<div class=\"food-item\">';</script>",
    "<style>p > a {}</style>",
    "<br> Et&nbsp;",
    "<br>275 &#8378;",
    *"<div> <p> <span> </div> </DIV> </a> </p> </h4> </h6> </span> </label>".split(),
]


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=15, max_size=60).map("".join))
def test_matches_standard_library_parser(html):
    assert read_cards(Page(html)) == brute_force.parse_cards(html)
    assert read_groups(Page(html)) == brute_force.parse_raw_groups(html)


def test_card_without_product_link_is_skipped_but_counts_toward_position():
    html = '<div class="food-item"><a href="/x">Reklam</a></div>' + card_html("menu")
    assert read_cards(Page(html)) == [
        (2, "7", "/product/menu/", "Menü", "Sıcak", "Menü Sıcak 275 ₺")
    ]


def test_card_name_falls_back_to_link_title_only_when_heading_is_missing():
    link = '<div class="food-item"><a data-prd-id="1" title=" Yedek "></a>'
    assert [
        card[3]
        for card in read_cards(Page(f'{link}</div>{link}<h6 class="search-el"></h6>'))
    ] == ["Yedek", ""]


def test_keeps_unescaped_angle_bracket_as_text_and_drops_truncated_tag():
    (card,) = read_cards(
        Page('<div class="food-item"><a data-prd-id="1">1 < 2<b class="cu')
    )
    assert card[5] == "1 < 2"


def test_finds_rule_text_outside_group_element():
    html = '<div class="modifierGrupModifierList"><b class="divider-h4">Ek</b></div><span>dışarıda</span>'
    assert read_groups(Page(html)) == [(1, "Ek", "dışarıda", None, False, [])]


def test_parses_large_page_without_truncation():
    html = "<li>satır" * 50_000 + "</b>" * 50_000 + make_group_html("Son", "Cacık")
    assert read_groups(Page(html))[0][1] == "Son"
