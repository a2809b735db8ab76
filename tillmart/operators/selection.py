"""Dashboard filters for month range, category and channel."""

import re
from dataclasses import asdict, dataclass, replace

from tillmart.functions.months import MONTH_PATTERN
from tillmart.functions.rules import Rule


@dataclass(frozen=True)
class Selection:
    """The four dashboard filters. Empty values count as unset; category and channel are trimmed and matched exactly.

    Raises ``ValueError`` if a month is not in ``yyyy-MM`` format or the start is after the end.
    """

    start: str | None = None
    end: str | None = None
    category: str | None = None
    channel: str | None = None

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            month = getattr(self, name) or None
            if month and not re.fullmatch(MONTH_PATTERN, month):
                raise ValueError(
                    f"The {name} month must be written yyyy-MM, not {month!r}."
                )
            object.__setattr__(self, name, month)
        for name in ("category", "channel"):
            object.__setattr__(self, name, (getattr(self, name) or "").strip() or None)
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"The start month {self.start} lies after the end month {self.end}."
            )

    @property
    def is_everything(self) -> bool:
        return not self.conditions()

    def conditions(self) -> dict[str, Rule]:
        """Return the active filters as predicates on the clean table's stored columns, so they can be pushed down."""
        builders = {
            "start": from_month,
            "end": until_month,
            "category": in_category,
            "channel": in_channel,
        }
        conditions = {
            name: builders[name](value) for name, value in asdict(self).items() if value
        }
        if self.start and self.end:
            conditions["season"] = in_season(self.start, self.end)
        return conditions

    def within(self, earliest: int | None, latest: int | None) -> "Selection":
        """Return the selection, dropping its month bounds if they equal the data's first and last month numbers."""
        if (
            self.start
            and self.end
            and (_parse_month(self.start), _parse_month(self.end)) == (earliest, latest)
        ):
            return replace(self, start=None, end=None)
        return self

    def preceding(self, earliest: int | None, latest: int | None) -> "Selection | None":
        """Return the selection for the previous period of equal length, given the data's first and last month numbers.

        Returns ``None`` if that period would start before the data, since a partial period gives a misleading trend.
        """
        if self.start is None or earliest is None:
            return None
        start = _parse_month(self.start)
        num_months = (_parse_month(self.end) if self.end else latest) - start + 1
        if num_months < 1 or start - num_months < earliest:
            return None
        return replace(
            self, start=_format_month(start - num_months), end=_format_month(start - 1)
        )


SELECT_ALL = Selection()


def from_month(text: str) -> Rule:
    """Build a predicate for lines booked in or after the given month."""
    year, month = map(int, text.split("-"))
    return lambda order_year, order_month: (order_year >= year) & (
        (order_year > year) | (order_month >= month)
    )


def until_month(text: str) -> Rule:
    """Build a predicate for lines booked in or before the given month."""
    year, month = map(int, text.split("-"))
    return lambda order_year, order_month: (order_year <= year) & (
        (order_year < year) | (order_month <= month)
    )


def in_season(start: str, end: str) -> Rule:
    """Build a predicate for lines in the calendar months covered by the range, regardless of year.

    The range already implies this. However, predicates that reference the year, the clean table's partition column,
    are not pushed down to Parquet. This one is, which lets the reader skip the other months within a year.
    """
    months = [
        month_number % 12 + 1
        for month_number in range(_parse_month(start), _parse_month(end) + 1)[:12]
    ]
    return lambda order_month: order_month.isin(months)


def in_category(category: str) -> Rule:
    return lambda product_category: product_category == category


def in_channel(channel: str) -> Rule:
    return lambda sales_channel: sales_channel == channel


def _parse_month(text: str) -> int:
    year, month = map(int, text.split("-"))
    return year * 12 + month - 1


def _format_month(month_number: int) -> str:
    return f"{month_number // 12:04d}-{month_number % 12 + 1:02d}"
