"""Rules: column expressions that declare their input columns.

A rule is a function from columns to a column whose *parameter names are its input column names*, such as
``lambda profit, sales_amount: profit / sales_amount``. Knowing the inputs lets a job select only those
columns before the deduplication shuffle, where Spark cannot prune columns automatically.
"""

import inspect
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

Rule = Callable[..., Column]


def deduplicate(items: Iterable) -> list:
    """Remove duplicates, preserving the order of first occurrence."""
    return list(dict.fromkeys(items))


def get_input_columns(*rules: Rule) -> list[str]:
    """Return the distinct input column names of the given rules."""
    return deduplicate(
        name for rule in rules for name in inspect.signature(rule).parameters
    )


def apply_rule(rule: Rule) -> Column:
    """Apply a rule to the columns named by its parameters."""
    return rule(*derive_columns(get_input_columns(rule), {}))


def get_source_columns(names: Iterable[str], rules: Mapping[str, Rule]) -> list[str]:
    """Return the source columns that :func:`derive_columns` needs to compute ``names``."""
    return deduplicate(
        source
        for name in names
        for source in (get_input_columns(rules[name]) if name in rules else [name])
    )


def derive_columns(names: Iterable[str], rules: Mapping[str, Rule]) -> list[Column]:
    """Return one column per name, computed by its rule or passed through if it has none."""
    context = SparkContext.getOrCreate()
    return [_get_cached_column(context, name, rules.get(name)) for name in names]


@lru_cache(maxsize=1024)
def _get_cached_column(context: SparkContext, name: str, rule: Rule | None) -> Column:
    """Build a column once per SparkContext to avoid repeated JVM calls. Columns are immutable, so reuse is safe."""
    return apply_rule(rule).alias(name) if rule else col(name)
