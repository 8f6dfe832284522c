"""Market views of the weekly listing snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    percentile_approx,
    product,
    struct,
)

from forecourt.functions.dates import week_start
from forecourt.operators.listings import (
    drop_nulls,
    get_latest_per_key,
    normalize_missing,
    filter_priced,
    drop_missing_segment,
)
from forecourt.operators.lookups import Lookup
from forecourt.operators.medians import compute_grouped_medians
from forecourt.schemas import SEGMENT_KEY
from forecourt.sources.scratch import materialize

GUIDE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return each advert's latest snapshot, with its first price and number of price changes.

    A page has at most one row per day, so window partition size is bounded by the number of days.
    """
    page_window = "PARTITION BY page_id ORDER BY download_date"
    running_window = f"({page_window} ROWS UNBOUNDED PRECEDING)"
    snapshot_cols = (
        "page_id",
        "download_date",
        "dealer",
        "make",
        "model",
        "mileage",
        "price",
    )
    snapshots = (
        normalize_missing(listings)
        .selectExpr(*snapshot_cols, "if(price > 0, price, NULL) AS asked")
        .selectExpr(
            "*", f"asked != lag(asked) IGNORE NULLS OVER ({page_window}) AS changed"
        )
    )
    running_stats = snapshots.selectExpr(
        *snapshot_cols,
        f"min(download_date) OVER {running_window} AS first_date",
        f"count(*) OVER {running_window} AS n_snapshots",
        f"first(asked) IGNORE NULLS OVER {running_window} AS first_price",
        f"count_if(changed) OVER {running_window} AS n_price_changes",
        f"lead(download_date) OVER ({page_window}) AS next_date",
    )
    return running_stats.where("next_date IS NULL").drop("next_date")


def find_relisted_cars(listings: DataFrame) -> DataFrame:
    """Find adverts that relist a car after an earlier advert ended, which makes old stock look new.

    A car is identified by dealer, make, model, year, mileage and colour as first advertised. Each advert is
    matched to the one that ended most recently before it started, with ties broken by earliest start date.
    Adverts are first aggregated to one row per car and day, which bounds window partition size.
    """
    car_key = ["dealer", *SEGMENT_KEY, "vehicle_year", "mileage", "color"]
    valid_listings = drop_nulls(
        normalize_missing(listings).fillna({"color": ""}), car_key
    ).where("mileage > 0")
    first_snapshot_sql = f"min_by(struct({', '.join(car_key)}, if(price > 0, price, NULL) AS price), download_date)"
    adverts = materialize(
        valid_listings.groupBy("page_id")
        .agg(expr(f"{first_snapshot_sql} AS first"), *_date_range_aggregates())
        .select("page_id", "first_date", "last_date", "first.*")
    )
    end_event_sql = """struct(last_date AS ended_on, datediff(last_date, first_date) AS lasted,
        page_id AS previous_page_id, price AS previous_price)"""
    events = adverts.selectExpr(
        *car_key,
        f"stack(2, first_date, NULL, last_date, {end_event_sql}) AS (day, ended)",
    )
    prior_days_window = f"PARTITION BY {', '.join(car_key)} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_adverts = (
        events.groupBy(*car_key, "day")
        .agg(expr("max(ended) AS ended"))
        .selectExpr(
            *car_key,
            "day AS first_date",
            f"max(ended) OVER ({prior_days_window}) AS previous",
        )
        .where("previous IS NOT NULL")
        .select(*car_key, "first_date", "previous.*")
    )
    relisted = (
        Lookup.of(previous_adverts, [*car_key, "first_date"])
        .attach(adverts)
        .where("ended_on IS NOT NULL")
    )
    return relisted.selectExpr(
        "page_id",
        "previous_page_id",
        *SEGMENT_KEY,
        "first_date",
        "datediff(first_date, ended_on) AS days_since_previous",
        "price / previous_price AS price_ratio",
    )


def compute_advert_survival(listings: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival per make: the fraction of adverts still listed after each number of weeks.

    An advert has ended if a later weekly fetch should have included it but didn't. One that is still listed
    is right-censored: it is at risk only in the weeks it is known to have survived, which excludes its latest.
    Adverts seen in the first week of data are excluded because their start date is unknown.
    """
    min_date, max_date = (
        lit(day).cast("date") for day in listings.agg(*_date_range_aggregates()).first()
    )
    adverts = (
        drop_nulls(normalize_missing(listings), ["make"])
        .groupBy("make", "page_id")
        .agg(*_date_range_aggregates())
        .where(datediff("first_date", min_date) >= 7)
    )
    has_ended = datediff(max_date, "last_date") >= 7
    weeks = expr("int(datediff(last_date, first_date) DIV 7)") + has_ended.cast("int")
    by_duration = (
        adverts.where(weeks > 0)
        .groupBy("make", weeks.alias("weeks"))
        .agg(expr("count(*) AS n_adverts"), count_if(has_ended).alias("n_ended"))
    )
    at_risk = by_duration.selectExpr(
        "make",
        "weeks",
        "sum(n_adverts) OVER (PARTITION BY make ORDER BY weeks DESC) AS n_at_risk",
        "n_ended",
    )
    survival = product(expr("1 - n_ended / n_at_risk")).over(
        Window.partitionBy("make").orderBy("weeks")
    )
    return at_risk.withColumn("share_still_listed", survival)


def summarise_segments(listings: DataFrame) -> DataFrame:
    """Return counts and the exact median price for each make and model, including null keys."""
    df = normalize_missing(listings).selectExpr(
        *SEGMENT_KEY, "page_id", "dealer", "if(price > 0, price, NULL) AS price"
    )
    counts = df.groupBy(*SEGMENT_KEY).agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT page_id) AS n_pages"),
        expr("count(DISTINCT dealer) AS n_dealers"),
        expr("count(price) AS n_priced"),
    )
    join_key = struct(*SEGMENT_KEY).alias("segment")
    medians = compute_grouped_medians(df, SEGMENT_KEY, ["price"]).select(
        join_key, expr("price AS median_price")
    )
    return counts.select(join_key, "*").join(medians, "segment").drop("segment")


def get_most_advertised_segment(listings: DataFrame) -> tuple[str | None, str | None]:
    """Return the make and model with the most priced listings, or ``(None, None)``. Ties are broken by name."""
    counts = drop_missing_segment(filter_priced(listings)).groupBy(*SEGMENT_KEY).count()
    largest = counts.orderBy(desc("count"), *SEGMENT_KEY).first()
    return (largest.make, largest.model) if largest else (None, None)


def compute_weekly_segment_prices(listings: DataFrame) -> DataFrame:
    """Compute each segment's weekly median price and week-over-week ratio, deduplicating pages within a week."""
    df = drop_missing_segment(filter_priced(listings)).select(
        "page_id",
        week_start(col("download_date")).alias("week_start"),
        "download_date",
        *SEGMENT_KEY,
        "price",
    )
    pages = get_latest_per_key(df, ["page_id", "week_start"], "download_date")
    prior_week_window = "PARTITION BY make, model ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return compute_grouped_medians(
        pages, ["week_start", *SEGMENT_KEY], ["price"]
    ).selectExpr(
        "week_start",
        *SEGMENT_KEY,
        "n_rows AS n_pages",
        "price AS median_price",
        f"price / max(price) OVER ({prior_week_window}) AS price_ratio",
    )


def build_price_guide(
    listings: DataFrame,
    quantiles: Mapping[str, float] = GUIDE_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate price quantiles per make, model and year, with a relative rank error of at most ``1 / accuracy``."""
    keys = [*SEGMENT_KEY, "vehicle_year"]
    estimates = percentile_approx("price", list(quantiles.values()), accuracy).alias(
        "estimates"
    )
    grouped = (
        drop_nulls(filter_priced(listings), keys)
        .groupBy(*keys)
        .agg(expr("count(*) AS n_rows"), estimates)
    )
    return grouped.selectExpr(
        *keys,
        "n_rows",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def _date_range_aggregates() -> list[Column]:
    return [
        expr("min(download_date) AS first_date"),
        expr("max(download_date) AS last_date"),
    ]
