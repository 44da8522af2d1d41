"""Shop event constants and key columns, shared by every layer."""

from datetime import timedelta

# The event types. They are also the steps of the funnel, in this order.
VIEW = "view"
SEARCH = "search"
CART = "add_to_cart"
PURCHASE = "purchase"
FUNNEL_STEPS = (VIEW, SEARCH, CART, PURCHASE)

# The label used for each step in column names such as cart_count or cart_users.
STEP_LABELS = {VIEW: "view", SEARCH: "search", CART: "cart", PURCHASE: "purchase"}

# Producer conventions: the topic, the countries assigned round-robin to user numbers 1, 2, 3, 4, ...,
# the range of purchase amounts, and the session inactivity timeout.
EVENT_TOPIC = "raw-events"
HOME_COUNTRIES = ("KR", "US", "JP", "SG")
AMOUNT_RANGE = (10, 500)
SESSION_TIMEOUT = timedelta(minutes=30)

# Composite keys. Runs are isolated from each other, so every key starts with run_id.
RUN_DAY_KEY = ("run_id", "event_date")
EVENT_KEY = ("run_id", "event_id")
USER_KEY = ("run_id", "user_id")
SESSION_KEY = ("run_id", "user_id", "session_id")
RECORD_KEY = ("run_id", "topic", "kafka_partition", "kafka_offset", "kafka_timestamp")

# Events may share a timestamp; event_id breaks ties to keep the order deterministic.
EVENT_ORDER = ("event_time", "event_id")
