"""Row-level features of a transaction line. Each is a rule whose parameters name its input columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, month, quarter, weekday, when

from tillmart.functions.numbers import to_cents, flag, known, ratio
from tillmart.functions.rules import Rule

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# The part of the day for each hour from 0 to 23.
DAY_PARTS = (
    ["Night"] * 6
    + ["Morning"] * 6
    + ["Afternoon"] * 5
    + ["Evening"] * 5
    + ["Night"] * 2
)

# Buckets in ascending order with inclusive upper bounds; the last is unbounded.
AGE_GROUPS = {"<25": 24, "25-34": 34, "35-49": 49, "50+": None}
DELIVERY_TIERS = {"Next Day / Express": 1, "Standard": 4, "Delayed": None}
UNKNOWN_BUCKET = "Unknown"

LOW_STOCK_THRESHOLD = 30


def _bucketize(value: Column, buckets: dict[str, int | None]) -> Column:
    result = when(value.isNull(), UNKNOWN_BUCKET)
    for label, upper_bound in buckets.items():
        result = (
            result.otherwise(label)
            if upper_bound is None
            else result.when(value <= upper_bound, label)
        )
    return result


def given_away(unit_price: Column, quantity: Column, sales_amount: Column) -> Column:
    """Return the line's discount amount relative to its list price, exact to the cent."""
    return unit_price * quantity - sales_amount


def unit_cost(cost_amount: Column, quantity: Column) -> Column:
    """Return the cost per unit, or null for corrections (zero or negative quantity)."""
    return when(
        quantity > 0, ratio(to_cents(cost_amount), quantity.cast("bigint") * 100)
    )


def is_time_of_day(order_time: Column) -> Column:
    """Check whether the string exactly matches ``HH:mm:ss``."""
    return order_time.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")


def order_hour(order_time: Column) -> Column:
    """Extract the hour directly from the time string, independent of time zone and date."""
    return when(is_time_of_day(order_time), order_time.substr(1, 2).try_cast("int"))


def day_part(order_time: Column) -> Column:
    """Return the part of the day, treating unparseable times as midnight."""
    return get(lit(DAY_PARTS), coalesce(order_hour(order_time), lit(0)))


def stock_status(inventory_level: Column) -> Column:
    return when(inventory_level < LOW_STOCK_THRESHOLD, "Low Stock").otherwise(
        "Adequate"
    )


def rating_class(customer_rating: Column) -> Column:
    """Map a rating to a sentiment class. Nulls and ratings between classes, such as 3.5, map to ``No Review``."""
    return (
        when(customer_rating >= 4, "Positive")
        .when(customer_rating == 3, "Neutral")
        .when(customer_rating <= 2, "Negative")
        .otherwise("No Review")
    )


FINANCIAL_FEATURES: dict[str, Rule] = {
    "profit_margin_pct": lambda profit, sales_amount: ratio(
        to_cents(profit), to_cents(sales_amount), times=100
    ),
    "unit_cost": unit_cost,
    "discount_amount": lambda unit_price, quantity, sales_amount: (
        given_away(unit_price, quantity, sales_amount).cast("double")
    ),
    "has_discount": lambda discount_percentage: flag(known(discount_percentage) > 0),
    "is_profitable": lambda profit: flag(profit > 0),
}

CALENDAR_FEATURES: dict[str, Rule] = {
    "order_month": lambda order_date: month(order_date),
    "order_quarter": lambda order_date: quarter(order_date),
    "day_name": lambda order_date: get(lit(DAY_NAMES), weekday(order_date)),
    "is_weekend": lambda order_date: flag(
        weekday(order_date) >= DAY_NAMES.index("Saturday")
    ),
    "order_hour": order_hour,
    "day_part": day_part,
}

BUCKET_FEATURES: dict[str, Rule] = {
    "age_group": lambda customer_age: _bucketize(customer_age, AGE_GROUPS),
    "is_returned": lambda return_flag: flag(return_flag == "Yes"),
    "delivery_speed_category": lambda delivery_days: _bucketize(
        delivery_days, DELIVERY_TIERS
    ),
    "stock_status": stock_status,
    "is_rated": lambda customer_rating: flag(customer_rating.isNotNull()),
    "rating_class": rating_class,
}

LINE_FEATURES = FINANCIAL_FEATURES | CALENDAR_FEATURES | BUCKET_FEATURES
