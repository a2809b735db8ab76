"""Normalization of inconsistently spelled labels in point-of-sale data."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    initcap,
    lit,
    regexp_replace,
    trim,
    try_element_at,
)

from tillmart.functions.rules import Rule

# Default values for missing labels.
PLACEHOLDERS = {
    "customer_name": "Unknown",
    "customer_gender": "Unspecified",
    "return_reason": "Not Stated",
    "promotion_code": "No Promotion Code",
    "payment_method": "Other",
    "product_name": "Unlabeled Item",
}

# Exact-match replacements applied after title casing to produce the spellings the dashboard expects.
GENDER_MAPPING = {"Non Binary": "Non-binary"}
REGION_MAPPING = {"Nrw": "North Rhine-westphalia", "North East": "Northeast"}
PAYMENT_MAPPING = {"Debitcard": "Debit Card", "Paypal": "PayPal"}
MART_PAYMENT_MAPPING = {"Paypal": "PayPal", "Upi": "UPI"}


def title_case(text: Column) -> Column:
    """Trim the text and capitalize each word. Only the ASCII space is a word delimiter."""
    return initcap(trim(text))


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )


def remap_label(label: Column, mapping: Mapping[str, str]) -> Column:
    """Replace labels that exactly match a key in ``mapping`` and leave the rest unchanged."""
    return coalesce(map_lookup(label, mapping), label)


def mart_payment_label(payment_method: Column) -> Column:
    """Normalize the payment label that marts group by. Unlike in the clean table, whitespace is collapsed."""
    return remap_label(
        title_case(regexp_replace(payment_method, r"\s+", " ")), MART_PAYMENT_MAPPING
    )


STANDARD_LABEL_RULES: dict[str, Rule] = {
    "customer_gender": lambda customer_gender: remap_label(
        title_case(customer_gender), GENDER_MAPPING
    ),
    "region": lambda region: remap_label(title_case(region), REGION_MAPPING),
    "city": lambda city: title_case(city),
    "product_category": lambda product_category: title_case(product_category),
    "order_status": lambda order_status: title_case(order_status),
    "payment_method": lambda payment_method: remap_label(
        title_case(payment_method), PAYMENT_MAPPING
    ),
}

# The standard rules, but with the capital letter after the hyphen that the dashboard's spelling lacks.
OFFICIAL_REGION_MAPPING = {"North Rhine-westphalia": "North Rhine-Westphalia"}
OFFICIAL_LABEL_RULES = STANDARD_LABEL_RULES | {
    "region": lambda region: remap_label(
        STANDARD_LABEL_RULES["region"](region), OFFICIAL_REGION_MAPPING
    ),
}
