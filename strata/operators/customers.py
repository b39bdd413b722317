"""Customer records: current versions, parsed profiles and record checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import (
    email_domain,
    epoch_seconds_to_timestamp,
    is_blank,
    key_text,
    keyed_choice,
    lookup,
    normalized_key,
    timestamp_literal,
)
from strata.functions.lookups import COUNTRY_CODES_BY_KEY, ISO_CODE_CHOICES
from strata.operators.components import connected_components
from strata.operators.dedupe import latest_per_key

PROFILE_FIELDS = ("first_name:STRING,last_name:STRING,gender:STRING,"
                  "address:STRUCT<street:STRING,city:STRING,country:STRING>")
PROFILE_TYPE = T.StructType([
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StructType([
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
])


def latest_profiles(records: DataFrame) -> DataFrame:
    """Per customer_id the record with the greatest ``updated`` (null lowest), then source_file."""
    return latest_per_key(records, ["customer_id"],
                          [F.col("updated").desc_nulls_last(), F.col("source_file").desc_nulls_last()])


def parse_profile(c: Column) -> Column:
    """Profile JSON text as a struct; keys match exactly; malformed text gives nulls."""
    return F.from_json(c, PROFILE_TYPE, {"mode": "PERMISSIVE"})


def country_key(profile_text: Column) -> Column:
    """Profile's address country, lower-cased with outer spaces removed (accents kept)."""
    return normalized_key(parse_profile(profile_text)["address"]["country"])


def profile_flat(latest: DataFrame) -> DataFrame:
    p = parse_profile(F.col("profile"))
    return latest.select(
        "customer_id", F.trim("email").alias("email"),
        p["first_name"].alias("first_name"), p["last_name"].alias("last_name"),
        p["gender"].alias("gender"), p["address"]["street"].alias("street"),
        p["address"]["city"].alias("city"), p["address"]["country"].alias("country"))


def tag_iso_code(records: DataFrame, seed: str = "42", column: str = "iso_code") -> DataFrame:
    """Add (or replace) a reproducible country code drawn from the customer id.

    The draw is element floor(9u) of the code list, u from the MD5 of
    ``seed:customer_id``, so equal ids always get the same code.
    """
    code = keyed_choice(ISO_CODE_CHOICES, seed, key_text([F.col("customer_id")]))
    return records.withColumn(column, code)


def email_domains(latest: DataFrame) -> DataFrame:
    domain = email_domain(F.lower(F.trim(F.col("email"))))
    return latest.groupBy(domain.alias("domain")).agg(F.count("customer_id").alias("customers"))


CHECK_REASONS = ["email_missing", "email_form", "profile_missing", "profile_invalid", "updated_missing"]


def record_failures(records: DataFrame) -> DataFrame:
    """Each record with the array of checks it fails (possibly empty)."""
    email = F.trim(F.col("email"))
    profile = F.col("profile")
    failures = F.array_compact(F.array(
        F.when(is_blank("email"), F.lit("email_missing")),
        F.when(~is_blank("email") & ~email.rlike("^[^@]+@[^@]+$"), F.lit("email_form")),
        F.when(profile.isNull() | (profile == F.lit("")), F.lit("profile_missing")),
        F.when(profile.isNotNull() & (profile != F.lit("")) & F.json_object_keys(profile).isNull(),
               F.lit("profile_invalid")),
        F.when(F.col("updated").isNull(), F.lit("updated_missing")),
    ))
    return records.withColumn("reasons", failures)


def check_counts(with_failures: DataFrame) -> DataFrame:
    """Failing rows per reason (all reasons present), plus 'total' with all rows."""
    counts = with_failures.agg(
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in CHECK_REASONS],
        F.count(F.lit(1)).alias("total"))
    pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows"))
                      for r in [*CHECK_REASONS, "total"]])
    return counts.select(F.inline(pairs))


def linked_accounts(records: DataFrame, parts: int = 16) -> DataFrame:
    """Each customer's group: all customers connected through shared email addresses.

    ``group_id`` is the group's smallest customer_id.  Every holder of an
    address is tied to its smallest one, in two steps over ``parts`` groups, so
    that a very common address neither gives all pairs nor meets in one task.
    """
    held = (records.select("customer_id", normalized_key("email").alias("email")).where("email != ''").distinct()
            .withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(parts))))
    firsts = held.groupBy("email", "part").agg(F.min("customer_id").alias("first"))
    least = firsts.groupBy("email").agg(F.min("first").alias("least"))
    links = (held.join(firsts, ["email", "part"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
             .union(firsts.join(least, "email").select("first", "least")).where("a != b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "customer_id")
    return (records.select("customer_id").distinct().join(members, "customer_id", "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("group_id"),
                    F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size")))


def profile_country_codes(records: DataFrame) -> DataFrame:
    """Per customer the country code of the newest record whose profile names a known country, else null.

    Of records changed at the same time, the alphabetically first code counts.
    """
    coded = records.select("customer_id", "updated", lookup(COUNTRY_CODES_BY_KEY, country_key(F.col("profile"))).alias("code"))
    newest_first = F.struct(F.col("updated").isNull(), -F.unix_micros("updated"), F.col("code"))
    return coded.groupBy("customer_id").agg(F.min_by("code", F.when(F.col("code").isNotNull(), newest_first)).alias("code"))


def active_customers(records: DataFrame, orders: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Ids of customers with a record or an order dated at or after ``cutoff``."""
    since = timestamp_literal(cutoff)
    ordered = orders.where(epoch_seconds_to_timestamp("order_timestamp") >= since)
    return records.where(F.col("updated") >= since).select("customer_id").union(ordered.select("customer_id")).distinct()


PERSONAL_COLUMNS = ("email", "profile")


def flag_inactive(held: DataFrame, active: DataFrame) -> DataFrame:
    """Add ``erased``: true where the row's customer is not in ``active``."""
    ids = active.select(F.col("customer_id").cast(held.schema["customer_id"].dataType).alias("customer_id"), F.lit(False).alias("erased"))
    return held.join(ids, "customer_id", "left").select(*held.columns, F.coalesce("erased", F.lit(True)).alias("erased"))


def erase_inactive(held: DataFrame, active: DataFrame, personal: Sequence[str] = PERSONAL_COLUMNS) -> DataFrame:
    """The same rows without the personal data of customers who are not in ``active``."""
    flagged = flag_inactive(held, active)
    return flagged.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in personal else F.col(c) for c in held.columns])
