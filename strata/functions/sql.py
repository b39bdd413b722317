"""Functions made callable from SQL.

Each is registered as a SQL function whose body is a built-in expression, so
SQL callers get the same JVM-side evaluation as the DataFrame API (no Python
worker).
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from strata.functions.lookups import ISO_CODE_CHOICES

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def url_function_name(env: str) -> str:
    return f"email_url_{env}"


def register_email_url(spark: SparkSession, env: str) -> str:
    """Register ``email_url_{env}(email)`` for this session; returns the name."""
    name = url_function_name(env)
    if not _NAME.match(name):
        raise ValueError(f"environment name gives an invalid function name: {name!r}")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(email STRING) RETURNS STRING
        RETURN CASE WHEN instr(email, '@') > 0
               THEN concat('https://www.', substring_index(substring_index(email, '@', 2), '@', -1))
               END"""
    )
    return name


def country_pick_function_name(env: str) -> str:
    return f"country_pick_{env}"


def register_country_pick(spark: SparkSession, env: str, seed: str = "42") -> str:
    """Register ``country_pick_{env}(key)``: the reproducible country code for a key.

    Element floor(9u) of the code list, u from the first 32 bits of
    MD5(seed ':' key), the same draw the DataFrame tag uses.
    """
    name = country_pick_function_name(env)
    if not _NAME.match(name) or "'" in seed:
        raise ValueError(f"invalid function name or seed: {name!r}, {seed!r}")
    codes = ", ".join(f"'{c}'" for c in ISO_CODE_CHOICES)
    n = len(ISO_CODE_CHOICES)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(key STRING) RETURNS STRING
        RETURN get(array({codes}),
                   CAST(shiftright(CAST(conv(substr(md5(concat('{seed}:', key)), 1, 8), 16, 10) AS BIGINT) * {n}, 32)
                        AS INT))"""
    )
    return name
