"""Business KPI targets."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column


class Target(NamedTuple):
    compare: Callable[[Column, float], Column]
    value: float

    def is_met(self, metric: Column) -> Column:
        return self.compare(metric, self.value)


TARGETS = {
    "profit_margin_pct": Target(operator.gt, 19.0),
    "return_rate_pct": Target(operator.lt, 8.0),
    "b2b_share_pct": Target(operator.gt, 30.0),
    "average_rating": Target(operator.ge, 4.1),
    "discount_frequency_pct": Target(operator.lt, 50.0),
}
