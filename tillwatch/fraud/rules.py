"""The three purchase fraud rules and the alerts they raise."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    format_string,
    inline,
    lit,
    sha2,
    struct,
    unix_seconds,
    when,
)

from tillwatch.events import EVENT_ORDER, PURCHASE, SESSION_KEY, USER_KEY
from tillwatch.functions.measures import is_true
from tillwatch.functions.shop import is_step
from tillwatch.functions.times import to_utc_timestamp_ntz
from tillwatch.operators.timeline import Timeline, with_previous

# Rule names, evidence formats and severities as they appear in the fraud mart.
SHORT_TIME = "multiple_purchase_short_time"
HIGH_AMOUNT = "high_amount_purchase"
COUNTRY_CHANGED = "country_changed_purchase"
EVIDENCE_FORMATS = {
    SHORT_TIME: "previous_purchase_gap_sec=%d",
    HIGH_AMOUNT: "amount=%.2f threshold=%.2f",
    COUNTRY_CHANGED: "prev_country=%s current_country=%s",
}
RULE_NAMES = tuple(EVIDENCE_FORMATS)
HIGH = "high"
MEDIUM = "medium"

# Event columns required to evaluate the rules and build alerts.
RULE_COLUMNS = (
    *SESSION_KEY,
    *EVENT_ORDER,
    "event_date",
    "event_type",
    "amount",
    "country",
)


@dataclass(frozen=True)
class FraudRules:
    """Inclusive rule thresholds. Severity is high if the `severe_*` threshold is met, otherwise medium."""

    gap_limit_sec: int = 300
    severe_gap_sec: int = 120
    amount_threshold: float = 480.0
    severe_amount: float = 480.0

    def conditions(self) -> dict[str, Column]:
        """Map each rule name to a non-null predicate over the output of `build_purchase_history`."""
        return {
            SHORT_TIME: is_true(col("gap_sec") <= self.gap_limit_sec),
            HIGH_AMOUNT: is_true(col("amount") >= self.amount_threshold),
            COUNTRY_CHANGED: country_changed(),
        }

    def is_severe(self, rule_name: str) -> Column:
        """Return whether a purchase that triggers the rule raises a high-severity alert."""
        return {
            SHORT_TIME: col("gap_sec") <= self.severe_gap_sec,
            HIGH_AMOUNT: col("amount") >= self.severe_amount,
            COUNTRY_CHANGED: lit(True),
        }[rule_name]

    def findings(self, rule_names: Sequence[str] = RULE_NAMES) -> Column:
        """Return an array with one (rule_name, severity, evidence) struct per rule, null for rules not triggered."""
        evidence_args = {
            SHORT_TIME: ["gap_sec"],
            HIGH_AMOUNT: ["amount", lit(float(self.amount_threshold))],
            COUNTRY_CHANGED: ["previous.country", "country"],
        }

        def build_finding(name: str) -> Column:
            return struct(
                lit(name).alias("rule_name"),
                when(self.is_severe(name), HIGH).otherwise(MEDIUM).alias("severity"),
                format_string(EVIDENCE_FORMATS[name], *evidence_args[name]).alias(
                    "evidence"
                ),
            )

        conditions = self.conditions()
        return array(
            *(when(conditions[name], build_finding(name)) for name in rule_names)
        )


DEFAULT_RULES = FraudRules()


def country_changed() -> Column:
    """Return whether the current and previous purchases have different, non-null countries."""
    return is_true(col("previous.country") != col("country"))


def severity_weight(is_high: Column) -> Column:
    """Return an alert's weight in the severity score: 2 for high severity, otherwise 1."""
    return when(is_high, 2).otherwise(1).cast("long")


def build_purchase_history(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each purchase with the user's `previous` purchase in the run and the `gap_sec` between them.

    `previous` is a struct of event_time, country and any `extra_columns`. Both timestamps are truncated to
    seconds before the gap is computed.
    """
    purchases = with_previous(
        events.filter(is_step(PURCHASE)),
        Timeline(USER_KEY),
        ["event_time", "country", *extra_columns],
    )
    return purchases.withColumn(
        "gap_sec", unix_seconds("event_time") - unix_seconds("previous.event_time")
    )


def flag_purchases(events: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return the purchase history with a boolean column per rule and each purchase's `alert_count`."""
    flagged = build_purchase_history(events).withColumns(rules.conditions())
    return flagged.withColumn(
        "alert_count", sum(col(name).cast("long") for name in RULE_NAMES)
    )


def raise_alerts(
    events: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    rule_names: Sequence[str] = RULE_NAMES,
) -> DataFrame:
    """Build fraud mart rows in a single pass over the purchases: one alert per purchase and triggered rule.

    `alert_id` is a hash of the event ID, event time and rule name, so it is stable across rebuilds.
    """
    alert_key = concat_ws(
        "||", "event_id", "rule_name", to_utc_timestamp_ntz("event_time").cast("string")
    )
    # The amount rule does not need the previous purchase, so skip the shuffle when it is the only rule.
    purchases = (
        events.filter(is_step(PURCHASE))
        if set(rule_names) == {HIGH_AMOUNT}
        else build_purchase_history(events)
    )
    alerts = purchases.select("*", inline(rules.findings(rule_names))).filter(
        col("rule_name").isNotNull()
    )
    return alerts.select(
        "run_id",
        sha2(alert_key, 256).alias("alert_id"),
        "event_date",
        "event_time",
        "event_id",
        "user_id",
        "session_id",
        "rule_name",
        "severity",
        "evidence",
        "amount",
        "country",
        current_timestamp().alias("detected_at"),
    )
