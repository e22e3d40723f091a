"""Match returns to their original sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, to_date

from tillstream.schemas import KEY
from tillstream.sources.paths import materialize

_PURCHASE_KEY = ["customer_id", "stock_code"]
_PURCHASE_TIME_KEY = [*_PURCHASE_KEY, "invoice_date"]
_PURCHASE_DAY_KEY = [*_PURCHASE_KEY, "day"]

# The fields are ordered so that max() selects the latest sale.
_SALE_STRUCT = """struct(invoice_date AS sale_date, src_partition AS sale_partition,
    src_offset AS sale_offset, quantity AS sale_quantity, prediction AS sale_prediction)"""
_SALE_COLUMNS = [
    "sale_partition",
    "sale_offset",
    "sale_date",
    "sale_quantity",
    "sale_prediction",
]


def match_returns_to_sales(home_lines: DataFrame) -> DataFrame:
    """As-of join each return (negative quantity) to the latest sale for its customer and product.

    Timestamp ties are broken by the highest message key. ``net_quantity`` is the sale's quantity
    net of all its returns. The sale columns are null if no sale matches, or if the return has no
    customer or date.

    This avoids a many-to-many join. Lines with the same timestamp are aggregated before the
    shuffle, a window finds the latest sale within each day, and one row per day forward-fills sales
    to later days. The lines of a skewed customer and product key are thus spread across tasks.
    """
    matchable = home_lines.dropna(subset=_PURCHASE_TIME_KEY)
    return_keys = matchable.filter("quantity < 0").select(*_PURCHASE_KEY).distinct()
    events = (
        matchable.join(
            materialize(return_keys, "returned-products"), _PURCHASE_KEY, "semi"
        )
        .groupBy(*_PURCHASE_TIME_KEY)
        .agg(
            expr(f"max({_SALE_STRUCT}) FILTER (WHERE quantity > 0) AS sale"),
            expr("sum(quantity) FILTER (WHERE quantity < 0) AS returned"),
        )
        .withColumn("day", to_date("invoice_date"))
        .withColumn(
            "sale",
            F.max("sale").over(
                Window.partitionBy(*_PURCHASE_DAY_KEY).orderBy("invoice_date")
            ),
        )
    )
    events = materialize(events, "purchase-moments")

    day_window = Window.partitionBy(*_PURCHASE_KEY).orderBy("day")
    prior_days = day_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_latest = events.groupBy(*_PURCHASE_DAY_KEY).agg(F.max("sale").alias("sale"))
    prior_sales = daily_latest.select(
        *_PURCHASE_DAY_KEY, F.max("sale").over(prior_days).alias("carried")
    )
    matched = (
        events.dropna(subset="returned")
        .join(prior_sales, _PURCHASE_DAY_KEY)
        .select(
            *_PURCHASE_TIME_KEY, "returned", coalesce("sale", "carried").alias("sale")
        )
    )
    totals = matched.groupBy("sale").agg(F.sum("returned").alias("all_returned"))
    return (
        home_lines.filter("quantity < 0")
        .join(
            materialize(matched.join(totals, "sale"), "matched-returns"),
            _PURCHASE_TIME_KEY,
            "left",
        )
        .selectExpr(
            *KEY,
            *_PURCHASE_KEY,
            "quantity",
            "prediction",
            *(f"sale.{name}" for name in _SALE_COLUMNS),
            "sale.sale_quantity + all_returned AS net_quantity",
        )
    )
