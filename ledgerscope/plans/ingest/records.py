"""Row-level transformations that validate and enrich raw records for the ledger."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, coalesce, col, format_string, lit, when

from ledgerscope.functions.money import nan_to_null, to_money
from ledgerscope.functions.records import (
    is_storable,
    is_valid,
    reject_reason,
    storage_violation,
    to_flag,
)
from ledgerscope.functions.risk import TIER_THRESHOLDS, TierThresholds, risk_tier
from ledgerscope.schemas import DOUBLE, FLAG_COLUMNS, MONEY_COLUMNS, RAW_FIELDS

ORIGIN_COLUMNS = ("record_id", "batch_id")


class EnrichmentConfig(NamedTuple):
    """Default value for null fraud flags and amount thresholds for risk tiers."""

    missing_flag: bool = True
    limits: TierThresholds = TIER_THRESHOLDS


DEFAULT_ENRICHMENT_CONFIG = EnrichmentConfig()


class ValidationResult(NamedTuple):
    """Accepted records, unchanged, and rejected records with their `reject_reason`."""

    accepted: DataFrame
    rejected: DataFrame


def with_reject_reason(feed: DataFrame) -> DataFrame:
    """Add `reject_reason`: the first validation rule a record fails, or null if it is valid."""
    return feed.withColumn("reject_reason", reject_reason())


def validate(feed: DataFrame) -> ValidationResult:
    """Split records by the amount, type and account rules. Invalid records never fail the job."""
    return ValidationResult(
        feed.filter(is_valid()), with_reject_reason(feed.filter(~is_valid()))
    )


def prepare_loadable_rows(
    feed: DataFrame, config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG
) -> DataFrame:
    """Return the loadable records, enriched and rounded to the ledger's precision."""
    return round_money(enrich(feed.filter(_is_loadable(feed)), config))


def unloadable_reason(feed: DataFrame) -> Column:
    """Return the reason a record cannot be loaded, or null if it is loadable.

    In order of precedence: `malformed` (for records read from CSV), the failed validation rule,
    then the violated table constraint.
    """
    return coalesce(
        when(_is_malformed(feed), "malformed"),
        reject_reason(),
        storage_violation(ledger_values(feed)),
    )


def get_unloadable_records(feed: DataFrame) -> DataFrame:
    """Return the raw records that cannot be loaded, with their `reject_reason`."""
    return feed.filter(~_is_loadable(feed)).withColumn(
        "reject_reason", unloadable_reason(feed)
    )


def ledger_values(feed: DataFrame, missing_flag: bool = True) -> dict[str, Column]:
    """Map ledger column names to unrounded expressions for the raw fields and balance delta.

    NaN becomes null. Null flags default to `missing_flag`, but a flag column that is absent from
    the feed defaults to false.
    """
    feed_columns = set(feed.columns)
    exprs = {}
    for field in RAW_FIELDS:
        expr = col(field.name)
        if field.ledger_name in FLAG_COLUMNS:
            expr = (
                to_flag(expr, missing_flag)
                if field.name in feed_columns
                else lit(False)
            )
        elif field.data_type == DOUBLE:
            expr = nan_to_null(expr)
        exprs[field.ledger_name] = expr
    delta = nan_to_null(exprs["balance_orig_before"] - exprs["balance_orig_after"])
    return {**exprs, "balance_delta": delta}


def rename_to_ledger(feed: DataFrame) -> DataFrame:
    """Rename and reorder the eleven raw fields to match the ledger, leaving values unchanged."""
    renamed = [col(field.name).alias(field.ledger_name) for field in RAW_FIELDS]
    return feed.select(*_origin_columns(feed), *renamed)


def enrich(
    feed: DataFrame, config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG
) -> DataFrame:
    """Apply ledger column names, convert flags to booleans, and add balance delta and risk tier."""
    exprs = ledger_values(feed, config.missing_flag)
    renamed = feed.select(
        *_origin_columns(feed), *[expr.alias(name) for name, expr in exprs.items()]
    )
    return renamed.withColumn("risk_tier", risk_tier(config.limits))


def round_money(enriched: DataFrame) -> DataFrame:
    """Round monetary columns to cents. Apply this last so rules evaluate unrounded values."""
    return enriched.withColumns({name: to_money(col(name)) for name in MONEY_COLUMNS})


def check_constraints(enriched: DataFrame, strict: bool = False) -> DataFrame:
    """Add each row's table constraint `violation` and round monetary values in rows that pass.

    With `strict`, any violation fails the job that evaluates the result, so nothing is written.
    """
    violation = col("violation")
    checked = enriched.withColumn(
        "violation", storage_violation({name: col(name) for name in enriched.columns})
    )
    if strict:
        message = format_string(
            "record %s cannot be stored: %s", "record_id", violation
        )
        checked = checked.filter(assert_true(violation.isNull(), message).isNull())
    return checked.withColumns(
        {name: when(violation.isNull(), to_money(col(name))) for name in MONEY_COLUMNS}
    )


def _is_malformed(feed: DataFrame) -> Column:
    return col("malformed") if "malformed" in feed.columns else lit(False)


def _is_loadable(feed: DataFrame) -> Column:
    return ~_is_malformed(feed) & is_valid() & is_storable(ledger_values(feed))


def _origin_columns(feed: DataFrame) -> list[str]:
    return [name for name in ORIGIN_COLUMNS if name in feed.columns]
