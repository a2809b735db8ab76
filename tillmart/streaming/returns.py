"""Stream-stream join of live sales with their returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from tillmart.operators.cleaning import impute_missing_values
from tillmart.schema import MONEY_TYPE
from tillmart.streaming.job import StreamJob
from tillmart.streaming.live_sales import IS_SALE
from tillmart.streaming.repeats import deduplicate_by_keys

IS_RETURN = "change_kind = 'amend' AND return_flag = 'Yes'"

RETURN_PERIOD_HOURS = 30 * 24
MICROS_PER_HOUR = 3_600_000_000
RETURN_PERIOD_MICROS = RETURN_PERIOD_HOURS * MICROS_PER_HOUR

# Number of salt buckets per transaction and time bucket. Changing this value requires a new checkpoint.
SALE_BUCKETS = 16


class ReturnMatching(StreamJob):
    """Append a row for each sale/return pair from the same transaction sent within the return period.

    Both sides are buffered in stream-stream join state, so either may arrive first. The join key includes a
    time bucket (``slot``), which spreads out a hot transaction's events and compares only those close in time.
    Salting (``bucket``) handles skew within a time bucket: each sale is hashed to one salt bucket, while
    returns, which are far fewer, are replicated to all of them.
    """

    SCHEMA = (
        f"sale_feed_id bigint, return_feed_id bigint, transaction_id string, sales_amount {MONEY_TYPE}, "
        "return_reason string, hours_to_return int"
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sales_df = stream_df.where(IS_SALE).selectExpr(
            "feed_id AS sale_feed_id",
            "transaction_id",
            "unix_micros(sent_at) AS sold_at",
            "sales_amount",
        )
        returns_df = stream_df.where(IS_RETURN).selectExpr(
            "feed_id AS return_feed_id",
            "transaction_id",
            "unix_micros(sent_at) AS back_at",
            "return_reason",
        )
        # A matching sale falls in the same time bucket as the return or in the previous one.
        candidate_time_buckets = explode(
            array(
                _time_bucket_start("back_at"),
                _time_bucket_start("back_at") - RETURN_PERIOD_MICROS,
            )
        )
        sales_df = deduplicate_by_keys(sales_df, ["sale_feed_id"]).withColumn(
            "slot", _time_bucket_start("sold_at")
        )
        returns_df = deduplicate_by_keys(
            impute_missing_values(returns_df), ["return_feed_id"]
        ).withColumn("slot", candidate_time_buckets)
        sales_df = sales_df.withColumn(
            "bucket", pmod(F.hash("sale_feed_id"), lit(SALE_BUCKETS))
        )
        returns_df = returns_df.withColumn(
            "bucket", explode(lit(list(range(SALE_BUCKETS))))
        )
        matches_df = (
            sales_df.join(returns_df, ["transaction_id", "slot", "bucket"])
            .where(expr("back_at - sold_at").between(0, RETURN_PERIOD_MICROS))
            .selectExpr(
                *(
                    "sale_feed_id",
                    "return_feed_id",
                    "transaction_id",
                    "sales_amount",
                    "return_reason",
                ),
                f"int((back_at - sold_at) div {MICROS_PER_HOUR}) AS hours_to_return",
            )
        )
        return matches_df.writeStream.format("parquet").option(
            "path", self.path("matches")
        )

    def result(self) -> DataFrame:
        return self.read("matches", self.SCHEMA)


def _time_bucket_start(micros_col: str) -> Column:
    """Floor a timestamp in epoch microseconds to the start of its time bucket, which spans one return period."""
    return col(micros_col) - pmod(micros_col, lit(RETURN_PERIOD_MICROS))
