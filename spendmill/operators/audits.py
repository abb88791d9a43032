"""Data quality audits of the fact table: duplicate loads, date gaps, late arrivals and inconsistent spellings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.dates import month_of, utc_day
from spendmill.functions.measures import (
    ADDITIVE_MEASURES,
    exact_sums,
    compute_kpis,
    partial_sums,
    ratio,
    reported,
)
from spendmill.functions.text import folded
from spendmill.operators import periods
from spendmill.operators.components import connected_components
from spendmill.operators.restatements import LATEST_RECORD_ORDER
from spendmill.operators.skew import Lookup, aggregate_by_key_range
from spendmill.schema import (
    CAMPAIGN,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_KEY,
    FIELDS,
    MEASURES,
    FILE_NAME,
)
from spendmill.sources.scratch import materialize


def monthly_control_totals(facts: DataFrame) -> DataFrame:
    """Return monthly row counts, file counts and totals for source reconciliation. Undated rows get a null month."""
    per_file = facts.groupBy(month_of("date").alias("month"), FILE_NAME).agg(
        F.count("*").alias("row_count"), *partial_sums(facts, MEASURES)
    )
    return (
        per_file.groupBy("month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("file_count"),
            *exact_sums(per_file, MEASURES),
        )
        .select("month", "row_count", "file_count", *map(reported, MEASURES))
    )


def audit_double_counting(facts: DataFrame) -> DataFrame:
    """Compare loaded totals with deduplicated totals (latest record per key) for each account and month."""
    dated = periods.drop_null_dates(facts).select(*FACT_COLUMNS)
    latest = F.max(F.struct(*LATEST_RECORD_ORDER)).alias("newest")
    per_key = aggregate_by_key_range(
        dated, FACT_KEY, F.count("*").alias("row_count"), latest, *partial_sums(dated)
    )
    with_net = per_key.withColumns(
        {f"net_{name}": F.col(f"newest.{name}") for name in ADDITIVE_MEASURES}
    )
    monthly = with_net.groupBy("account", month_of("date").alias("month")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.col("row_count") - 1).alias("surplus_rows"),
        *exact_sums(with_net, prefix="loaded_"),
        *exact_sums(with_net, [f"net_{name}" for name in ADDITIVE_MEASURES]),
    )
    return monthly.select(
        *["account", "month", "row_count", "surplus_rows"],
        *map(
            reported,
            ("loaded_spend", "net_spend", "loaded_conversions", "net_conversions"),
        ),
        compute_kpis("loaded_")["CAC"].alias("loaded_cac"),
        compute_kpis("net_")["CAC"].alias("net_cac"),
        ratio(F.col("loaded_spend"), F.col("net_spend")).alias("spend_inflation"),
    )


def audit_file_provenance(facts: DataFrame) -> DataFrame:
    """Summarize each loaded file, including how many of its distinct rows already appeared in an earlier file."""
    files = facts.groupBy(FILE_NAME).agg(
        F.min("load_date").alias("loaded_at"),
        F.count("*").alias("row_count"),
        F.count_if(F.col("date").isNull()).alias("undated_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *exact_sums(facts, ["spend"], prefix="file_"),
    )
    # Replace the file name with an ID that increases in load order: it is cheaper to shuffle and min() needs no sort.
    ordered_files = files.orderBy("loaded_at", FILE_NAME).withColumn(
        "file", F.monotonically_increasing_id()
    )
    files = Lookup(ordered_files, [FILE_NAME])
    distinct_rows = (
        files.join(facts.select(*FIELDS, FILE_NAME)).select(*FIELDS, "file").distinct()
    )

    # Each distinct row is new in exactly one file. Counting first occurrences avoids joining rows to their first file.
    first_files = distinct_rows.groupBy(*FIELDS).agg(F.min("file").alias("file"))
    counts = (
        distinct_rows.select("file", F.lit(False).alias("is_new"))
        .union(first_files.select("file", F.lit(True)))
        .groupBy("file")
        .agg(
            F.count_if(~F.col("is_new")).alias("distinct_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
    )
    return files.rows.join(counts, "file").select(
        FILE_NAME,
        "loaded_at",
        "row_count",
        "undated_rows",
        "first_date",
        "last_date",
        reported("file_spend").alias("spend"),
        "distinct_rows",
        (F.col("distinct_rows") - F.col("new_rows")).alias("known_rows"),
        (F.col("new_rows") == 0).alias("redundant"),
    )


def find_name_variants(facts: DataFrame) -> DataFrame:
    """Return dimension values that are spelling variants of a more frequent `usual_name`, with their totals.

    Reports match names exactly, so these totals are missing from the canonical name's KPIs.
    """
    totals = periods.aggregate_partial_totals(
        facts, DIMENSIONS, F.count("*").alias("row_count")
    )
    names = totals.unpivot(
        ["row_count", *ADDITIVE_MEASURES], DIMENSIONS, "dimension", "name"
    ).filter("name IS NOT NULL")
    spellings = periods.aggregate_totals(
        names, ["dimension", "name"], F.sum("row_count").alias("row_count")
    )
    spellings = materialize(spellings.withColumn("folded", folded(F.col("name"))))

    keys = ["dimension", "folded"]
    most_frequent = F.min(F.struct(-F.col("row_count"), "name"))["name"]
    canonical_names = spellings.groupBy(*keys).agg(
        most_frequent.alias("usual_name"), F.count("*").alias("spellings")
    )
    variants = (
        Lookup(canonical_names.filter("spellings > 1"), keys)
        .join(spellings)
        .filter("name != usual_name")
    )
    return variants.select(
        "dimension",
        "name",
        "usual_name",
        "row_count",
        *map(reported, ADDITIVE_MEASURES),
    )


def missing_days(facts: DataFrame, today: date) -> DataFrame:
    """Find the gaps between each campaign's dates with data, ignoring dates after `today`.

    Each 64-day block is encoded as a bit mask with one bit per day, so the shuffle has one row per block, not per day.
    """
    blocks = (
        facts.filter(F.col("date") <= today)
        .withColumn("bit", F.pmod(F.unix_date("date"), F.lit(64)))
        .groupBy(*CAMPAIGN, F.date_sub("date", "bit").alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .withColumn(
            "bits", F.expr("filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)")
        )
        .withColumn("days", F.transform("bits", lambda bit: F.date_add("block", bit)))
    )
    previous_block_last_day = F.lag(F.array_max("days")).over(
        Window.partitionBy(*CAMPAIGN).orderBy("block")
    )
    return (
        blocks.withColumn(
            "days_before", F.array_prepend("days", previous_block_last_day)
        )
        .selectExpr(
            *CAMPAIGN, "inline(arrays_zip(days_before, days)) AS (earlier, later)"
        )
        .selectExpr(
            *CAMPAIGN,
            "date_add(earlier, 1) AS gap_start",
            "date_sub(later, 1) AS gap_end",
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter("missing_days > 0")
    )


def arrival_lags(facts: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the lag in days between each row's date and its load date, per platform and month.

    Lags are whole days, so their histogram is small and gives exact quantiles without sorting the fact rows.
    """
    keys = ["platform", "month"]
    lag = F.col("lag")
    count = F.col("rows")
    histogram = (
        periods.drop_null_dates(facts)
        .groupBy(
            "platform",
            month_of("date").alias("month"),
            F.datediff(utc_day("load_date"), "date").alias("lag"),
        )
        .agg(F.count("*").alias("rows"), *exact_sums(facts, ("spend",)))
    )
    w = Window.partitionBy(*keys)
    histogram = histogram.withColumns(
        {"so_far": F.sum(count).over(w.orderBy(lag)), "all": F.sum(count).over(w)}
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("all") * percent, lag))

    return histogram.groupBy(*keys).agg(
        F.sum(count).alias("row_count"),
        sum_if(count, lag < 0).alias("early_rows"),
        sum_if(count, lag > late_after_days).alias("late_rows"),
        sum_if(F.col("spend"), lag > late_after_days)
        .cast("double")
        .alias("late_spend"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def find_overlapping_files(facts: DataFrame) -> DataFrame:
    """Group files that share a fact key, directly or transitively. Incomplete keys do not link files."""
    is_complete = " AND ".join(
        ["date IS NOT NULL", *(f"{name} != ''" for name in DIMENSIONS)]
    )
    key_rows = facts.filter(is_complete).select(*FACT_KEY, F.col(FILE_NAME).alias("a"))

    # Linking each of a key's files to its first file connects them all with only one edge per file.
    first_files = aggregate_by_key_range(
        key_rows, FACT_KEY, F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_keys = Lookup(
        first_files.filter("b != last").select(*FACT_KEY, "b"), FACT_KEY
    )
    components = connected_components(
        shared_keys.join(key_rows).select("a", "b")
    ).withColumnRenamed("node", FILE_NAME)

    files = facts.groupBy(FILE_NAME).count().join(components, FILE_NAME, "left")
    files = materialize(
        files.withColumn("component", F.coalesce("component", FILE_NAME))
    )
    groups = files.groupBy("component").agg(
        F.min(FILE_NAME).alias("group_name"),
        F.count("*").alias("group_files"),
        F.sum("count").alias("group_rows"),
    )
    return Lookup(groups, ["component"]).join(files).drop("component", "count")
