"""Spark DDL schemas for the source tables and stored tables."""

# The site's region IDs and the chat channel are optional. They are only needed for fetching and posting.
BRANCHES_SCHEMA = """
    branch_id bigint, branch_token string, base_url string, city string, city_id bigint,
    district_id bigint, channel string"""

MENU_TYPES_SCHEMA = (
    "menu_slug string, menu_type string, emoji string, type_order bigint"
)

BOTS_SCHEMA = "user_id string"

CHAT_USERS_SCHEMA = "user_id string, branch_id bigint, real_name string, name string"

PAGE_CAPTURES_SCHEMA = """
    capture_id bigint, branch_id bigint, menu_date date, scraped_at timestamp, page_kind string,
    menu_slug string, final_url string, http_status bigint, html string"""

MENUS_SCHEMA = """
    branch_id bigint, menu_date date, menu_id bigint, menu_slug string, menu_name string,
    menu_description string, menu_base_price double, menu_url string, is_available boolean,
    group_index bigint, group_name string, group_rule string, group_choose bigint, group_required boolean,
    option_id string, option_name string, option_type string, option_extra_price double,
    scraped_at timestamp"""

CALORIES_SCHEMA = (
    "menu_date date, dish string, group_name string, approx_calories bigint"
)

POLLS_SCHEMA = """
    branch_id bigint, created_at timestamp, menu_date date, message_ts string, menus string,
    responses string, tally string, summary string, updated_at timestamp"""

POLL_MESSAGES_SCHEMA = (
    "branch_id bigint, created_at timestamp, message_ts string, posted_at timestamp"
)

REACTION_PAYLOADS_SCHEMA = (
    "branch_id bigint, message_ts string, fetched_at timestamp, payload string"
)

REACTION_EVENTS_SCHEMA = """
    event_id bigint, ts timestamp, received_at timestamp, branch_id bigint, message_ts string,
    emoji_name string, user_id string, action string"""

REJECTED_RUNS_SCHEMA = """
    branch_id bigint, menu_date date, scraped_at timestamp, status string, page_count bigint,
    card_count bigint"""

CHECK_RESULTS_SCHEMA = "table_name string, column_name string, total_rows bigint, null_rows bigint, passed boolean"

OUTBOX_SCHEMA = "branch_id bigint, created_at timestamp, menu_date date, message string"

RESULT_MESSAGES_SCHEMA = """
    branch_id bigint, created_at timestamp, menu_date date, revision bigint, fetched_at timestamp,
    entry_votes array<bigint>, total_votes bigint, winner_index bigint, previous_winner_index bigint,
    message string"""

RESULT_RECEIPTS_SCHEMA = f"{POLL_MESSAGES_SCHEMA}, revision bigint, menu_date date"

ORDERS_SCHEMA = """
    branch_id bigint, created_at timestamp, menu_date date, message_ts string, collected_at timestamp,
    menu_index bigint, menu_slug string, main_name string, main_option_id string, side_name string,
    side_option_id string, total_price double, approx_calories bigint, menu_url string, votes bigint,
    total_votes bigint, decided_by string, is_default boolean, entry_count bigint"""

QUARANTINE_SCHEMA = f"{MENUS_SCHEMA}, disposition string, repair_id bigint"

NUMBER_ACTIONS_SCHEMA = """
    branch_id bigint, message_ts string, user_id string, number int,
    action_order struct<ts: timestamp, event_id: bigint, is_add: boolean>, day date"""

SOURCE_TABLE_SCHEMAS = {
    "branches": BRANCHES_SCHEMA,
    "menu_types": MENU_TYPES_SCHEMA,
    "bots": BOTS_SCHEMA,
    "chat_users": CHAT_USERS_SCHEMA,
    "page_captures": PAGE_CAPTURES_SCHEMA,
    "menu_history": MENUS_SCHEMA,
    "calorie_lookup": CALORIES_SCHEMA,
    "polls": POLLS_SCHEMA,
    "poll_messages": POLL_MESSAGES_SCHEMA,
    "reaction_payloads": REACTION_PAYLOADS_SCHEMA,
    "reaction_events": REACTION_EVENTS_SCHEMA,
}
