"""Synthetic orders, customers and products. Every value is a deterministic function of the row id and the seed."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import domains, schemas
from tillhouse.functions.draws import RandomColumnGenerator
from tillhouse.functions.money import to_dollars
from tillhouse.sources.tables import StarSchema

# Row counts at scale factor 1, where orders are written to 2,000 files.
ORDERS_AT_SCALE_1 = 25_000_000
CUSTOMERS_AT_SCALE_1 = 500_000
PRODUCTS_AT_SCALE_1 = 50_000
ORDERS_PER_FILE = 12_500

# Periods as (start date, length in days), and value ranges for the product catalogue.
SIGNUP_PERIOD = (date(2018, 1, 1), 2500)
ORDER_PERIOD = (date(2021, 1, 1), 1700)
BRAND_COUNT = 500
COST_RANGE = (5.0, 205.0)
MARKUP_RANGE = (1.3, 2.2)


@dataclass(frozen=True)
class Sizes:
    """Row counts for each table."""

    orders: int
    customers: int
    products: int

    def __post_init__(self) -> None:
        if self.orders < 0 or self.customers < 1 or self.products < 1:
            raise ValueError(
                f"orders need at least one customer and one product: {self}"
            )

    @classmethod
    def at_scale(cls, scale: float) -> "Sizes":
        """Return the row counts for a scale factor, where scale 1 has 25 million orders."""
        return cls(
            orders=round(ORDERS_AT_SCALE_1 * scale),
            customers=max(1, round(CUSTOMERS_AT_SCALE_1 * scale)),
            products=max(1, round(PRODUCTS_AT_SCALE_1 * scale)),
        )


@dataclass(frozen=True)
class Skew:
    """Skew settings: the number of hot keys and the share of orders reserved for them beyond their uniform share.

    The hot keys are the lowest ids. To reproduce straggler tasks, use fewer hot keys than shuffle partitions.
    """

    hot_customers: int = 1000
    hot_customer_share: float = 0.40
    hot_products: int = 25
    hot_product_share: float = 0.30
    dominant_region: str = "NA"
    dominant_region_share: float = 0.55

    def __post_init__(self) -> None:
        shares = (
            self.hot_customer_share,
            self.hot_product_share,
            self.dominant_region_share,
        )
        if min(self.hot_customers, self.hot_products) < 1 or not all(
            0 <= share <= 1 for share in shares
        ):
            raise ValueError(
                f"hot-key counts start at 1 and shares run from 0 to 1: {self}"
            )


DEFAULT_SKEW = Skew()


def generate_star(
    spark: SparkSession,
    sizes: Sizes,
    skew: Skew = DEFAULT_SKEW,
    num_order_files: int | None = None,
    seed: int = 0,
) -> StarSchema:
    """Generate all three tables, with referential integrity between the orders and the dimensions."""
    return StarSchema(
        orders=generate_orders(spark, sizes, skew, num_order_files, seed),
        customers=practice_customers(spark, sizes.customers, seed),
        products=practice_products(spark, sizes.products, seed),
    )


def practice_customers(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate customers with ids 1 to ``count``. Multiples of 100 are VIP; other multiples of 10 are Loyal."""
    customer_id = F.col("id")
    rng = RandomColumnGenerator("id", seed)
    return spark.range(1, count + 1).select(
        customer_id.alias("customer_id"),
        _format_numbered_label("Customer_", customer_id).alias("full_name"),
        _format_numbered_label("user", customer_id, "@example.com").alias("email"),
        rng.choice("country", domains.REGIONS).alias("country"),
        rng.day("signup", *SIGNUP_PERIOD).alias("signup_date"),
        F.when(customer_id % 100 == 0, "VIP")
        .when(customer_id % 10 == 0, "Loyal")
        .otherwise("Regular")
        .alias("segment"),
    )


def practice_products(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate products with ids 1 to ``count``, each with a list price above its cost."""
    product_id = F.col("id")
    rng = RandomColumnGenerator("id", seed)
    cost_cents = _to_hundredths(rng.between("cost", *COST_RANGE))
    return spark.range(1, count + 1).select(
        product_id.alias("product_id"),
        _format_numbered_label("Product_", product_id).alias("product_name"),
        rng.choice("category", domains.CATEGORIES).alias("category"),
        _format_numbered_label("Brand_", product_id % BRAND_COUNT).alias("brand"),
        to_dollars(cost_cents).alias("cost"),
        to_dollars(F.rint(cost_cents * rng.between("markup", *MARKUP_RANGE))).alias(
            "list_price"
        ),
    )


def generate_orders(
    spark: SparkSession,
    sizes: Sizes,
    skew: Skew = DEFAULT_SKEW,
    files: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate orders with ids 1 to ``sizes.orders`` in ``files`` equal partitions, avoiding a shuffle on write."""
    rng = RandomColumnGenerator("id", seed)

    def sample_skewed_id(
        stream: str, num_keys: int, num_hot_keys: int, hot_share: float
    ) -> Column:
        max_id = F.when(
            rng.chance(f"hot {stream}", hot_share), min(num_hot_keys, num_keys)
        ).otherwise(num_keys)
        return rng.integer(stream, 1, max_id)

    in_dominant_region = rng.chance("dominant region", skew.dominant_region_share)
    base_columns = {
        "order_id": F.col("id"),
        "customer_id": sample_skewed_id(
            "customer", sizes.customers, skew.hot_customers, skew.hot_customer_share
        ),
        "product_id": sample_skewed_id(
            "product", sizes.products, skew.hot_products, skew.hot_product_share
        ),
        "order_date": rng.day("day", *ORDER_PERIOD),
        "hour": rng.integer("hour", 0, 23),
        "region": F.when(in_dominant_region, skew.dominant_region).otherwise(
            rng.choice("region", domains.REGIONS)
        ),
        "channel": rng.choice("channel", domains.CHANNELS),
        "payment_method": rng.choice("payment", domains.PAYMENT_METHODS),
        "status": rng.choice("status", domains.STATUSES),
        "quantity": rng.integer("quantity", *domains.QUANTITY_RANGE).cast("int"),
        "price_cents": _to_hundredths(rng.between("price", *domains.UNIT_PRICE_RANGE)),
        "percent_off": _to_hundredths(rng.between("discount", *domains.DISCOUNT_RANGE)),
    }
    # Use whole numbers throughout so that an exact half cent always rounds up.
    amount_cents = F.floor(
        (F.col("quantity") * F.col("price_cents") * (100 - F.col("percent_off")) + 50)
        / 100
    )
    derived_columns = {
        "order_ts": F.col("order_date").cast("timestamp_ntz")
        + F.make_dt_interval(hours=F.col("hour")),
        "unit_price": to_dollars(F.col("price_cents")),
        "discount_pct": F.col("percent_off") / 100,
        "order_amount_raw": _format_numbered_label("$", to_dollars(amount_cents)),
    }
    order_ids = spark.range(
        1, sizes.orders + 1, numPartitions=order_file_count(sizes.orders, files)
    )
    return (
        order_ids.withColumns(base_columns)
        .withColumns(derived_columns)
        .select(*schemas.ORDERS.names)
    )


def order_file_count(num_orders: int, files: int | None = None) -> int:
    """Return ``files`` after validating that each file gets an order. Defaults to one file per 12,500 orders."""
    if files is None:
        return max(1, math.ceil(num_orders / ORDERS_PER_FILE))
    if not 1 <= files <= max(1, num_orders):
        raise ValueError(f"{num_orders} orders cannot be spread over {files} files")
    return files


def _format_numbered_label(prefix: str, number: Column, suffix: str = "") -> Column:
    return F.concat(F.lit(prefix), number.cast("string"), F.lit(suffix))


def _to_hundredths(value: Column) -> Column:
    return F.rint(value * 100)
