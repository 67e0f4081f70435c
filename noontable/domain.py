"""Constants for the ordering site and the chat service, and the key columns of the data model."""

import datetime as dt

# Titles of the option groups on a product page.
MAIN_GROUP = "Ana Yemek Seçimi"
SIDE_GROUP = "Yan Ürün Seçimi"
BREAD_GROUP = "Ekmek Seçimi"

# The menu that is ordered when nobody votes.
DEFAULT_SLUG = "online-ozel-menu"

# Names of the keycap emoji reactions for ballot numbers 1 to 9.
NUMBER_EMOJI = ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

# When voting closes, in local time.
CLOSING_TIME = dt.time(11, 30)
CLOSING_ZONE = "+03:00"

BRANCH_DAY_KEY = ["branch_id", "menu_date"]
MENU_DAY_KEY = [*BRANCH_DAY_KEY, "menu_slug"]
SCRAPE_RUN_KEY = [*BRANCH_DAY_KEY, "scraped_at"]
POLL_KEY = ["branch_id", "created_at"]
MESSAGE_KEY = ["branch_id", "message_ts"]
