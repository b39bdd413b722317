"""The shop's standard flow settings: environment, fills per table, raw inputs.

The conformed reference tables get the standard fill passes (country code,
then ocean, on countries; town code on towns; a reproducible draw for
missing currency values), and raw customers carry a reproducible country
tag before they are conformed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.operators import fill
from strata.operators.customers import tag_iso_code
from strata.session import shared_root
from strata.sources.rules import JoinRule, Namespace

DEFAULT_ENV = "dev"
DEFAULT_SEED = "42"
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
CURRENCY_RANGE = (5, 100)
# Customers without any activity since then lose their personal data.
INACTIVE_SINCE = datetime(2025, 7, 1, tzinfo=timezone.utc)

# Bands of order totals: from ``low`` up to, but not including, ``high``; null is no limit.
VALUE_BANDS = [("refund", None, 0), ("small", 0, 50), ("medium", 50, 200), ("large", 200, 10000), ("exceptional", 10000, None)]
VALUE_BAND_RULE = JoinRule(
    "silver_dev.orders", "silver_dev.value_bands", "b", "RIGHT",
    "o.total IS NOT NULL AND (b.low IS NULL OR o.total >= b.low) AND (b.high IS NULL OR o.total < b.high)",
    "o", "silver_dev.orders_by_value")
KNOWN_BUYER_RULE = JoinRule(
    "bronze_dev.orders", "bronze_dev.customers", "c", "left_semi", "o.customer_id = c.customer_id", "o", "silver_dev.orders_accepted")
# A name missing from the first feed still meets its match in the third.
NAME_GAP_RULES = [
    JoinRule("country", "currency", "quoted", "FULL", "listed.country_key = quoted.country_key", "listed", None),
    JoinRule("country", "towns", "placed", "FULL", "coalesce(listed.country_key, quoted.country_key) = placed.country_key", "listed", None),
]


def fill_country(df: DataFrame) -> DataFrame:
    return fill.fill_ocean(fill.fill_country_code(df))


def fill_towns(df: DataFrame) -> DataFrame:
    return fill.fill_town_code(df)


def fill_currency(df: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    lo, hi = CURRENCY_RANGE
    keys = [c for c in df.columns if c not in ("value", "ExtractedAt")]
    return fill.fill_uniform(df, "value", lo, hi, seed, keys=keys)


def standard_fills(seed: str = DEFAULT_SEED) -> dict:
    return {"country": fill_country, "towns": fill_towns,
            "currency": lambda df: fill_currency(df, seed)}


def raw_customers(records: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    return tag_iso_code(records, seed)


def run_namespace(spark: SparkSession, schemas=("bronze_dev", "silver_dev"), prefix: str | None = None) -> Namespace:
    """A namespace whose databases are fresh for this run, under the shared folder."""
    ns = Namespace(prefix if prefix is not None else f"shop{uuid.uuid4().hex[:8]}_")
    ns.ensure_databases(spark, schemas, f"{shared_root(spark)}/strata/db")
    return ns
