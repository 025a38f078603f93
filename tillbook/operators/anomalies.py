"""Anomaly scoring of daily sales and ledger entries against their peer groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.operators.joins import JoinFn, lookup_join
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently

_MOMENTS = ("n", "sizes", "squares", "credits")
_STORE_ACCOUNT_KEY = ["code", "account_code"]
_ACCOUNT_MONTH_KEY = ["account_code", "month_start"]
# Map keys cannot be null, so a null account uses a sentinel outside the range of account codes.
_ACCOUNT_KEY = f"coalesce(bigint(account_code), {1 << 32})"
_SALES_PROFILE_COLUMNS = ("sales_by_day", "usual_volume")
_PEER_GROUPS = ("store", "account", "ledger")
_REASONS = (
    "no amount",
    "no peers",
    "unusual sign",
    "larger than usual",
    "smaller than usual",
)

# Minimum entries to use a store's own history as the baseline; otherwise fall back to the account.
_MIN_STORE_ENTRIES = 8
_MIN_ACCOUNT_ENTRIES = 30
# Standard deviation floor: amounts within about 10% count as similar, even with zero variance.
_MIN_SPREAD = 0.1


def find_weekday_outliers(
    daily_sales: DataFrame, min_peers: int, max_deviations: int
) -> DataFrame:
    """Return days more than `max_deviations` MADs from the median for their location and weekday.

    Medians are computed in cents, where they are multiples of 0.25 and so exact as doubles.
    """
    peer_window = Window.partitionBy("location_key", "weekday")
    return (
        daily_sales.selectExpr(
            "*", "weekday(business_date) AS weekday", "double(net_sales * 100) cents"
        )
        .withColumns(
            {
                "peers": F.count("*").over(peer_window),
                "median": F.median("cents").over(peer_window),
            }
        )
        .withColumn("mad", F.median(F.expr("abs(cents - median)")).over(peer_window))
        .filter(
            f"peers >= {min_peers} AND mad > 0 AND abs(cents - median) > {max_deviations} * mad"
        )
        .selectExpr(
            *daily_sales.columns,
            "median / 100 AS median_sales",
            "mad / 100 AS mad",
            "(cents - median) / mad AS score",
        )
    )


def score_entries(
    join_ledger: JoinFn, location_codes: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Score ledger entries, given each code's `location_key` and daily `net_sales` per location.

    Adds `location_key`, `day_sales`, `compared_with`, `expected_amount`, `reason` and
    `anomaly_score`. Amounts are compared on a log scale, so a misplaced decimal point has the same
    effect in every store. The expected log amount is the leave-one-out mean of the peer group,
    adjusted for daily sales volume and account seasonality. The score is in standard deviations,
    with an added penalty if the entry's sign is rare among its peers.

    `join_ledger` joins to the ledger, which is shuffled once by `code`. A store's daily sales and
    peer statistics are joined as one row, bounded in size by the number of dates and accounts.
    """
    # Spark underestimates the size of map columns, so hint a sort-merge join to avoid a broadcast.
    sales_profiles = _build_sales_profiles(daily_sales).hint("merge")
    store_profiles = checkpoint(
        location_codes.join(sales_profiles, "location_key", "left")
    )
    ledger = join_ledger(store_profiles)
    slopes = checkpoint(_fit_sales_slopes(_with_size_features(ledger)))
    moments = _monthly_moments(_remove_sales_effect(ledger, slopes))
    peers, seasonal_effects = run_concurrently(
        ledger.sparkSession,
        lambda: checkpoint(_select_peer_groups(moments)),
        lambda: checkpoint(_estimate_seasonal_effects(moments)),
    )
    # Drop the map before the next join, which would otherwise copy it for every entry.
    with_peers = (
        join_ledger(peers)
        .withColumn("peers", F.expr(f"try_element_at(peers, {_ACCOUNT_KEY})"))
        .select("*", "peers.*")
        .drop("peers")
    )
    entries = _remove_sales_effect(join_ledger(store_profiles, with_peers), slopes)
    with_deviations = lookup_join(
        entries, seasonal_effects, _ACCOUNT_MONTH_KEY, null_safe=True
    ).selectExpr(
        "*",
        "try_divide(sizes - size, n - 1) AS mean",
        "try_divide(squares - size * size, n - 1) - mean * mean AS variance",
        f"(size - mean - season) / sqrt(greatest(variance, {_MIN_SPREAD**2}D)) AS deviation",
        "(credits - is_credit + 0.5D) / greatest(n, 1) AS credit_share",
        "greatest(-2 * ln(2 * if(is_credit = 1, credit_share, 1 - credit_share)), 0) AS odd_sign",
    )
    reason_sql = """
        CASE WHEN amount IS NULL THEN 'no amount'
             WHEN deviation IS NULL THEN 'no peers'
             WHEN odd_sign > deviation * deviation THEN 'unusual sign'
             WHEN deviation > 0 THEN 'larger than usual'
             ELSE 'smaller than usual' END"""
    return with_deviations.selectExpr(
        *ledger.drop(*_SALES_PROFILE_COLUMNS).columns,
        "day_sales",
        "compared_with",
        "rint(if(credit_share > 0.5, 100, -100) * expm1(mean + season + trade)) / 100"
        " AS expected_amount",
        f"{reason_sql} AS reason",
        "rint(1e4 * sqrt(deviation * deviation + odd_sign)) / 1e4 AS anomaly_score",
    )


def pack_scores(scored: DataFrame) -> DataFrame:
    """Encode scored entries compactly for sorting, preserving their order by score.

    The two labels become one small integer and rounded values become whole numbers, which compress well.
    """
    group_index = f"array_position(array{_PEER_GROUPS}, compared_with) - 1"
    reason_index = f"array_position(array{_REASONS}, reason) - 1"
    return scored.selectExpr(
        "* EXCEPT (expected_amount, compared_with, reason, anomaly_score)",
        "rint(expected_amount * 100) AS expected_cents",
        f"({group_index}) * {len(_REASONS)} + {reason_index} AS labels",
        "rint(anomaly_score * 1e4) AS score_points",
    )


def unpack_scores(packed: DataFrame) -> DataFrame:
    """Decode the columns encoded by `pack_scores`."""
    return packed.selectExpr(
        "* EXCEPT (expected_cents, labels, score_points)",
        "expected_cents / 100 AS expected_amount",
        f"get(array{_PEER_GROUPS}, int(labels DIV {len(_REASONS)})) AS compared_with",
        f"get(array{_REASONS}, int(labels % {len(_REASONS)})) AS reason",
        "score_points / 1e4 AS anomaly_score",
    )


def _build_sales_profiles(daily_sales: DataFrame) -> DataFrame:
    """Aggregate each location's positive sales into `sales_by_day` and their mean log, `usual_volume`."""
    by_location = daily_sales.filter("net_sales > 0").groupBy("location_key")
    return by_location.agg(
        F.expr(
            "map_from_entries(collect_list(struct(business_date, net_sales))) AS sales_by_day"
        ),
        F.avg(F.ln("net_sales")).alias("usual_volume"),
    )


def _with_size_features(ledger: DataFrame) -> DataFrame:
    """Add `size` (log amount), `day_sales` and `busyness` (log sales minus the location's mean log)."""
    return (
        ledger.withColumn(
            "day_sales", F.try_element_at("sales_by_day", "business_date")
        )
        .selectExpr(
            "*",
            "log1p(abs(amount)) AS size",
            "ln(day_sales) - usual_volume AS busyness",
        )
        .drop(*_SALES_PROFILE_COLUMNS)
    )


def _fit_sales_slopes(entries: DataFrame) -> DataFrame:
    """Fit each account's within-store elasticity to sales: near 1 for food, 0 for rent."""
    return (
        entries.groupBy(*_STORE_ACCOUNT_KEY)
        .agg(
            F.regr_sxy("size", "busyness").alias("xy"),
            F.regr_sxx("size", "busyness").alias("xx"),
        )
        .groupBy("account_code")
        .agg(
            F.expr(
                "round(least(greatest(try_divide(sum(xy), sum(xx)), 0), 1), 6) AS slope"
            )
        )
    )


def _remove_sales_effect(ledger: DataFrame, slopes: DataFrame) -> DataFrame:
    """Add `month_start`, `is_credit`, and `size` net of `trade`, the effect of daily sales."""
    return (
        lookup_join(
            _with_size_features(ledger), slopes, ["account_code"], null_safe=True
        )
        .withColumn("month_start", month_start("business_date"))
        .selectExpr(
            "*",
            "int(amount > 0) AS is_credit",
            "coalesce(slope * busyness, 0) AS trade",
        )
        .withColumn("size", F.expr("size - trade"))
    )


def _monthly_moments(entries: DataFrame) -> DataFrame:
    """Compute moments per store, account and month, plus `own_mean`, the mean size across months."""
    moments = entries.groupBy(*_STORE_ACCOUNT_KEY, "month_start").agg(
        F.count("size").alias("n"),
        F.sum("size").alias("sizes"),
        F.expr("sum(size * size) AS squares"),
        F.sum("is_credit").alias("credits"),
    )
    window = Window.partitionBy(*_STORE_ACCOUNT_KEY)
    store_mean = F.try_divide(F.sum("sizes").over(window), F.sum("n").over(window))
    return checkpoint(moments.withColumn("own_mean", store_mean))


def _estimate_seasonal_effects(moments: DataFrame) -> DataFrame:
    """Estimate each account's monthly offset from store means, shrunk toward 0 for small samples."""
    effect_sql = f"coalesce(sum(sizes - n * own_mean) / (sum(n) + {_MIN_ACCOUNT_ENTRIES}), 0) AS season"
    return moments.groupBy(*_ACCOUNT_MONTH_KEY).agg(F.expr(effect_sql))


def _select_peer_groups(moments: DataFrame) -> DataFrame:
    """Build each store's `peers` map from account to the moments of the narrowest large-enough group."""

    def sum_moments(group: str) -> Column:
        sums = (F.sum(name).cast("double").alias(name) for name in _MOMENTS)
        return F.struct(*sums, F.lit(group).alias("compared_with")).alias(group)

    store_moments = moments.groupBy(*_STORE_ACCOUNT_KEY).agg(sum_moments("store"))
    account_moments = moments.groupBy("account_code").agg(sum_moments("account"))
    ledger_moments = moments.agg(sum_moments("ledger")).first().ledger.asDict()
    peers = (
        F.when(F.col("store.n") >= _MIN_STORE_ENTRIES, F.col("store"))
        .when(F.col("account.n") >= _MIN_ACCOUNT_ENTRIES, F.col("account"))
        .otherwise(
            F.struct(
                *(F.lit(value).alias(name) for name, value in ledger_moments.items())
            )
        )
    )
    with_account = lookup_join(
        store_moments, account_moments, ["account_code"], null_safe=True
    )
    peers_by_account = F.map_from_entries(
        F.collect_list(F.struct(F.expr(_ACCOUNT_KEY), peers))
    )
    return with_account.groupBy("code").agg(peers_by_account.alias("peers"))
