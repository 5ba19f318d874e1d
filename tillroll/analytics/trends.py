"""Sales over time by artist, country and genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    grouping,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.money import (
    to_decimal,
    cents_to_money,
    divide_money,
    revenue_column,
    summed,
)
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of, format_month, month_of, year_of
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import partitioned_join, lookup
from tillroll.operators.portions import repartition_by_keys
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.series import (
    cumulative,
    fill_gaps,
    growth_percent,
    trailing_mean,
)
from tillroll.plans.catalog import track_artists, track_genres, with_track
from tillroll.plans.sales import (
    line_amounts,
    best_selling_order,
    country_periods,
    customer_lines,
    invoiced_lines,
    sales_by,
    sum_columns,
)
from tillroll.sources.store import Source, Store


def artist_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each artist's monthly revenue, growth, three-month moving average and running total.

    An artist's series runs from their first to their last month with an invoice line. Missing
    months in between are filled with zero revenue.
    """
    store = Store.of(spark, source)
    lines = invoiced_lines(store, month_of("invoice_date").alias("month")).filter(
        all_not_null("month")
    )
    sales = sales_by(
        with_track(store, lines, track_artists(store)), "artist_id", "month"
    )
    monthly_revenue = sales.drop("units_sold").fillna({"cents": 0})
    artist_window = Window.partitionBy("artist_id").orderBy("month")
    return fill_gaps(monthly_revenue, ["artist_id"], "month").select(
        "artist_id",
        format_month("month").alias("year_month"),
        revenue_column(),
        growth_percent("cents", artist_window).alias("mom_growth_percent"),
        trailing_mean("cents", artist_window, 3).alias("moving_avg_3m"),
        cents_to_money(cumulative("cents", artist_window)).alias("cumulative_revenue"),
    )


def monthly_track_chart(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top ``n`` tracks per country and month, with their previous month's rank.

    The previous rank is exact even outside the top ``n``. It is computed only for charted tracks,
    by counting the tracks that rank at or above them, which avoids ranking any month in full.
    """
    store = Store.of(spark, source)
    lines = customer_lines(store, "country", month_of("invoice_date").alias("month"))
    track_sales = sales_by(
        lines.filter(all_not_null("month")), "country", "month", "track_id"
    )
    tracks = store.tracks.select("track_id", "track_name")
    sales_with_names = partitioned_join(
        track_sales, tracks, "track_id", store.portions()
    )
    # Wrap the country in a struct to make joins on it null-safe.
    sales = stage(sales_with_names.withColumn("country", struct("country")))
    chart_keys = ["country", "month"]
    measures = struct("cents", "units_sold")
    tiebreaker = struct("track_name", "track_id")
    # Distinct sales levels are far fewer than tracks, so count per level. Only ties need track names.
    level_counts = stage(sales.groupBy(*chart_keys, measures.alias("level")).count())
    cutoffs = stage(_compute_top_n_cutoffs(level_counts, chart_keys, n))
    candidates = (
        lookup(sales, cutoffs, chart_keys)
        .filter(measures >= col("floor"))
        .drop("floor")
    )
    candidates = repartition_by_keys(candidates, store.portions(), "track_id")
    chart = stage(
        top_k_per_group(
            candidates, chart_keys, n, best_selling_order(), "chart_position"
        )
    )

    previous_keys = chart.selectExpr("country", "month - 1 AS month", "track_id")
    previous_sales = stage(
        sales.join(previous_keys, [*chart_keys, "track_id"], "left_semi").select(
            *chart_keys, measures.alias("measures"), tiebreaker.alias("own")
        )
    )
    higher_levels = lookup(level_counts, previous_sales, chart_keys).filter(
        col("level") > col("measures")
    )
    tie_candidates = sales.withColumns({"measures": measures, "count": lit(1)})
    ties = lookup(tie_candidates, previous_sales, [*chart_keys, "measures"]).filter(
        tiebreaker <= col("own")
    )
    previous_ranks = (
        union_by_name([higher_levels, ties])
        .groupBy("country", (col("month") + 1).alias("month"), "own.track_id")
        .agg(F.sum("count").alias("previous_position"))
    )
    return chart.join(previous_ranks, [*chart_keys, "track_id"], "left").select(
        "country.country",
        format_month("month").alias("year_month"),
        "chart_position",
        "track_id",
        "track_name",
        "units_sold",
        revenue_column(),
        "previous_position",
    )


def daily_revenue_outliers(
    spark: SparkSession, source: Source, baseline_days: int = 28, threshold: int = 3
) -> DataFrame:
    """Find the days on which a country's revenue has an absolute z-score above ``threshold``.

    Each day is compared with the preceding ``baseline_days``. Days without sales count as 0, so
    missing data shows up as a drop. Days whose baseline has zero variance are never flagged.
    """
    daily_sales = stage(country_periods(Store.of(spark, source), "sales_day", day_of))
    last_day = daily_sales.agg(F.max("sales_day")).scalar()
    baseline_window = (
        Window.partitionBy("country")
        .orderBy("sales_day")
        .rowsBetween(-baseline_days, -1)
    )

    # Over n days, z^2 = scaled_diff^2 * (n - 1) / (scaled_variance * n). Both terms are integers, so
    # floating-point error cannot affect a day exactly on the threshold or a zero-variance baseline.
    n = baseline_days
    revenue = to_decimal("cents")
    total = to_decimal("total")
    scaled_diff = revenue * n - total
    scaled_variance = col("squares") * n - total * total
    is_outlier = (scaled_variance > 0) & (
        scaled_diff * scaled_diff * (n - 1) > scaled_variance * (n * threshold**2)
    )
    return (
        fill_gaps(daily_sales, ["country"], "sales_day", through=last_day)
        .withColumns(
            {
                "n_days": count("*").over(baseline_window),
                "total": summed("cents", baseline_window),
                "squares": F.sum(revenue * revenue).over(baseline_window),
            }
        )
        .filter((col("n_days") == n) & is_outlier)
        .select(
            "country",
            "sales_day",
            revenue_column(),
            divide_money("total", "n_days").alias("baseline_revenue"),
            (scaled_diff / sqrt(scaled_variance * (n / (n - 1)))).alias("z_score"),
        )
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all lines by year, country and genre name, with subtotals and exact distinct counts.

    ``grouped_by`` names the columns in a row's grouping set. In those columns, null means unknown.

    A plain cube would expand each line once per grouping set and distinct count. Since an invoice
    has one year and a customer one country, this rolls up in steps instead: lines to invoices with
    and without genre, then to customers with and without year, then to totals with and without
    country. Each step doubles fewer rows than the last, and none needs a distinct aggregation.
    """
    store = Store.of(spark, source)
    genres = track_genres(store).drop("genre_id")
    lines = with_track(
        store, line_amounts(store.invoice_lines), genres, "left", growth=2
    )
    invoices = store.invoices.select(
        "invoice_id",
        "customer_id",
        year_of("invoice_date").alias("year"),
        lit(1).alias("n_invoices"),
    )
    customers = store.customers.select(
        "customer_id", "country", lit(1).alias("n_customers")
    )

    genre_keys = ["by_genre", "genre"]
    year_keys = ["by_year", "year"]
    measures = ["units_sold", "cents"]
    per_invoice = _aggregate_with_subtotals(lines, "genre", ["invoice_id"], measures)
    per_customer = _aggregate_with_subtotals(
        partitioned_join(
            per_invoice, invoices, "invoice_id", store.portions(growth=2), "left"
        ),
        "year",
        ["customer_id", *genre_keys],
        ["n_invoices", *measures],
    )
    cube = _aggregate_with_subtotals(
        partitioned_join(
            per_customer, customers, "customer_id", store.portions(), "left"
        ),
        "country",
        [*year_keys, *genre_keys],
        ["n_customers", "n_invoices", *measures],
    )
    dimensions = ["year", "country", "genre"]
    grouped_by = concat_ws("_", *[when(col(f"by_{name}"), name) for name in dimensions])
    return cube.select(
        when(grouped_by == "", "total").otherwise(grouped_by).alias("grouped_by"),
        *dimensions,
        zeroifnull("n_customers").alias("n_customers"),
        zeroifnull("n_invoices").alias("n_invoices"),
        "units_sold",
        revenue_column(),
    )


def _compute_top_n_cutoffs(
    level_counts: DataFrame, chart_keys: list[str], n: int
) -> DataFrame:
    """Return each chart's ``floor``: the lowest ``level`` with fewer than ``n`` tracks above it."""
    rank_window = Window.partitionBy(*chart_keys).orderBy(desc("level"))
    cumulative_window = rank_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        top_k_per_group(level_counts, chart_keys, n, [desc("level")])
        .withColumn("above", F.sum("count").over(cumulative_window) - col("count"))
        .filter(col("above") < n)
        .groupBy(*chart_keys)
        .agg(F.min("level").alias("floor"))
    )


def _aggregate_with_subtotals(
    df: DataFrame, dimension: str, keys: list[str], measures: list[str]
) -> DataFrame:
    """Sum ``measures`` by ``keys``, with and without ``dimension``, flagged by ``by_<dimension>``."""
    is_grouped = (grouping(dimension) == 0).alias(f"by_{dimension}")
    return df.groupingSets([[*keys, dimension], keys], *keys, dimension).agg(
        is_grouped, *sum_columns(*measures)
    )
