"""Track current and historical values when later files restate the measures of a key (date and five dimensions)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmill.functions.dates import utc_day
from spendmill.operators import periods
from spendmill.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    clean,
    undated_records,
)
from spendmill.operators.merging import KeyedTable, get_max_row_per_key
from spendmill.operators.skew import Lookup, build_hot_key_predicate, spread
from spendmill.schema import FACT_COLUMNS, FACT_KEY, FIELDS, FIELDS_SCHEMA
from spendmill.sources.scratch import materialize, stage

# The row that sorts highest on these columns is the key's current record. The measures are only tiebreakers.
LATEST_RECORD_ORDER = (
    "load_date",
    "source_file_name",
    "spend",
    "conversions",
    "clicks",
    "impressions",
)


def get_latest_records(facts_df: DataFrame) -> DataFrame:
    """Return the latest record for each key, range-partitioned by date. Undated rows have no key and are dropped."""
    return get_max_row_per_key(
        periods.drop_null_dates(facts_df).select(*FACT_COLUMNS),
        FACT_KEY,
        LATEST_RECORD_ORDER,
        in_ranges=True,
    )


def open_current_table(
    spark: SparkSession, path: str, facts_df: DataFrame
) -> KeyedTable:
    """Open the current-state table. If it has never been written, seed it with the latest records in `facts_df`."""
    table = KeyedTable(
        spark, path, f"{FIELDS_SCHEMA}, source_file_name string", FACT_KEY
    )
    if table.stored.version == 0:
        table.upsert(get_latest_records(facts_df), in_date_ranges=True)
    return table


def upsert_staged(
    staged_df: DataFrame,
    table: KeyedTable,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Upsert the latest staged record for each key, and return the raw records that have no date."""
    # Materialize the cleaned rows, or Spark would inline the parsing expressions into the filter and aggregation below.
    cleaned_df = stage(clean(spread(staged_df, "row_id"), FIELDS, rules))
    table.upsert(
        get_max_row_per_key(
            periods.drop_null_dates(cleaned_df),
            FACT_KEY,
            ["landed_at", "row_id"],
            in_ranges=True,
        )
    )
    return undated_records(staged_df, rules)


def build_version_history(facts_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's spend and conversions, with validity intervals based on load time.

    Consecutive identical values share a version, but reverting to earlier values starts a new one. Hot keys that are
    too large for one task are versioned per load day, and the daily results are then merged.
    """
    measures = F.struct("spend", "conversions").alias("figures")
    records_df = periods.drop_null_dates(facts_df).select(
        *FACT_KEY, measures, F.col("load_date").alias("valid_from")
    )
    if (is_hot_key := build_hot_key_predicate(records_df, FACT_KEY)) is None:
        versions_df = _assign_versions(records_df, FACT_KEY)
    else:
        hot_df = get_max_row_per_key(
            records_df.filter(is_hot_key), [*FACT_KEY, "valid_from"], ["figures"]
        )
        daily_df = _assign_versions(
            hot_df.withColumn("load_day", utc_day("valid_from")),
            [*FACT_KEY, "load_day"],
        )
        versions_df = _assign_versions(
            records_df.filter(~is_hot_key), FACT_KEY
        ).unionByName(_merge_daily_versions(materialize(daily_df)))
    return versions_df.select(
        *FACT_KEY, "version", "figures.*", "valid_from", "valid_to"
    )


def _assign_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep and number the rows where a key's measures change. All three windows share one shuffle and sort."""
    # Leading with the date keeps output files sorted by date, so date filters can skip most row groups.
    key_window = Window.partitionBy("date", "_key_hash", *keys[1:]).orderBy(
        "valid_from", F.desc("figures")
    )
    df = df.withColumn("_key_hash", F.xxhash64(*keys))
    for column in ("valid_from", "figures"):
        df = df.withColumn(
            "_repeats", F.col(column).eqNullSafe(F.lag(column).over(key_window))
        ).filter("NOT _repeats")
    version_cols = {
        "version": F.row_number().over(key_window),
        "valid_to": F.lead("valid_from").over(key_window),
    }
    return df.withColumns(version_cols).drop("_key_hash", "_repeats")


def _merge_daily_versions(versions_df: DataFrame) -> DataFrame:
    """Renumber per-day versions across load days, dropping a day's first version if it matches the prior day's last."""
    version = F.col("version")
    day_keys = [*FACT_KEY, "load_day"]
    daily_df = versions_df.groupBy(*day_keys).agg(
        F.count("*").alias("versions"),
        F.min_by("figures", version).alias("opening"),
        F.max_by("figures", version).alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )

    day_window = Window.partitionBy(*FACT_KEY).orderBy("load_day")
    is_continuation = F.col("continues")
    cumulative_versions = F.sum(F.col("versions") - is_continuation.cast("int")).over(
        day_window
    )
    first_change = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    boundaries_df = daily_df.withColumn(
        "continues", F.col("opening").eqNullSafe(F.lag("closing").over(day_window))
    ).select(
        *day_keys,
        is_continuation,
        (cumulative_versions - F.col("versions")).cast("int").alias("shift"),
        F.min(first_change)
        .over(day_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_change"),
    )
    return (
        Lookup(boundaries_df, day_keys)
        .join(versions_df)
        .filter(~(is_continuation & (version == 1)))
        .withColumns(
            {
                "version": version + F.col("shift"),
                "valid_to": F.coalesce("valid_to", "next_change"),
            }
        )
        .drop("load_day", "continues", "shift", "next_change")
    )
