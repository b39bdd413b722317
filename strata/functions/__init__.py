"""Scalar column expressions, fixed lookups and SQL-callable functions."""

from strata.functions.columns import (
    blank_to_null,
    email_domain,
    email_to_url,
    epoch_seconds_to_timestamp,
    is_blank,
    key_text,
    keyed_choice,
    keyed_hash32,
    keyed_uniform,
    lenient_int,
    lookup,
    normalized_key,
    trim_spaces,
    utc_date_from_epoch,
    utc_date_from_timestamp,
    utc_month_from_epoch,
)
