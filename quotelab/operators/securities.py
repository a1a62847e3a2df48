"""Security reference data: profiles, name history, and entity resolution of codes into companies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    struct,
    unix_date,
    zeroifnull,
)

from quotelab.functions.numbers import total
from quotelab.functions.text import null_if_empty, trim
from quotelab.operators.cleaning import drop_undated
from quotelab.operators.closes import (
    filter_identified_quotes,
    filter_priced_quotes,
    with_year,
)
from quotelab.operators.frequencies import count_values
from quotelab.operators.outliers import find_iqr_outliers
from quotelab.scaling.components import find_connected_components
from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import materialize
from quotelab.schema import CLOSE_COLUMNS


def security_profiles(quotes: DataFrame) -> DataFrame:
    """Return one row per security with its latest name, date range, trading activity, and mean and median close."""
    valid_quotes = drop_undated(filter_identified_quotes(quotes))
    activity = valid_quotes.groupBy("code").agg(
        count("*").alias("n_rows"),
        count_distinct("seance").alias("trading_days"),
        F.min("seance").alias("first_seance"),
        F.max("seance").alias("last_seance"),
        total("quantite_negociee").alias("total_volume"),
    )
    names = (
        valid_quotes.filter(col("valeur") != "")
        .groupBy("code", "valeur")
        .agg((-unix_date(F.max("seance"))).alias("age"))
        .groupBy("code")
        .agg(
            F.min(struct("age", "valeur"))["valeur"].alias("latest_name"),
            count("*").alias("n_names"),
        )
    )
    price_stats = count_values(
        filter_priced_quotes(valid_quotes), "cloture", ["code"]
    ).summary.select(
        "code", col("mean").alias("mean_close"), col("median").alias("median_close")
    )
    profiles = (
        activity.join(names, "code", "left")
        .join(price_stats, "code", "left")
        .fillna(0, ["n_names"])
    )
    period_cols = ("n_rows", "trading_days", "first_seance", "last_seance")
    return profiles.select(
        "code",
        "latest_name",
        "n_names",
        *period_cols,
        "mean_close",
        "median_close",
        "total_volume"
    )


def security_close_outliers(quotes: DataFrame) -> DataFrame:
    """Return closes outside the IQR fences of their security and year, such as those with a misplaced decimal point."""
    valid_quotes = (
        filter_priced_quotes(quotes)
        .withColumn("code", trim(col("code")))
        .filter(col("code") != "")
    )
    outliers = find_iqr_outliers(with_year(valid_quotes), "cloture", ["code", "annee"])
    return outliers.select("annee", *CLOSE_COLUMNS, "fence_low", "fence_high")


def build_name_history(quotes: DataFrame) -> DataFrame:
    """Return one row per run of a code's consecutive sessions under the same name.

    If a code has several names in one session, the lexicographically smallest is used.
    """
    named_quotes = drop_undated(filter_identified_quotes(quotes)).filter(
        col("valeur") != ""
    )
    code_window = Window.partitionBy("code").orderBy("seance")
    return (
        named_quotes.groupBy("code", "seance")
        .agg(F.min("valeur").alias("valeur"))
        .withColumns(
            {
                "renamed": col("valeur") != lag("valeur").over(code_window),
                "is_last": lead("seance").over(code_window).isNull(),
            }
        )
        .withColumn("run", count_if("renamed").over(code_window))
        .groupBy("code", "run", "valeur")
        .agg(
            F.min("seance").alias("first_seance"),
            F.max("seance").alias("last_seance"),
            count("*").alias("n_sessions"),
            bool_or("is_last").alias("is_current"),
        )
        .select(
            "code", "first_seance", "last_seance", "valeur", "n_sessions", "is_current"
        )
    )


def link_security_identities(quotes: DataFrame) -> DataFrame:
    """Group codes into companies by shared names, transitively across name and code changes.

    Each code is linked only to the smallest code for each of its names, so the edge count is linear rather than
    quadratic in the number of codes sharing a name. A company is identified by its smallest code.
    """
    code_names = filter_identified_quotes(quotes).select(
        "code", null_if_empty(col("valeur")).alias("valeur")
    )
    pairs = materialize(code_names.distinct())
    code = col("code")
    names = (
        pairs.table.filter(col("valeur").isNotNull())
        .groupBy("valeur")
        .agg(F.min(code).alias("peer"), count("*").alias("n_rows"))
    )
    edges = skew_safe_join(
        pairs.table, names, ["valeur"], max_bytes=2 * pairs.n_bytes
    ).filter(code != col("peer"))
    roots = find_connected_components(
        edges.withColumnRenamed("code", "node")
    ).withColumnRenamed("node", "code")

    # Attribute each name to its smallest code so that it is counted only once.
    name_counts = names.groupBy(col("peer").alias("code")).agg(
        count("*").alias("n_own_names")
    )
    members = materialize(
        pairs.table.select(code)
        .distinct()
        .join(roots, "code", "left")
        .join(name_counts, "code", "left")
        .select(code, coalesce("peer", code).alias("company_code"), "n_own_names")
    )
    companies = members.table.groupBy("company_code").agg(
        count("*").alias("n_rows"), zeroifnull(F.sum("n_own_names")).alias("n_names")
    )
    joined = skew_safe_join(
        members.table, companies, ["company_code"], max_bytes=members.n_bytes
    )
    return joined.select(
        code, "company_code", col("n_rows").alias("n_codes"), "n_names"
    )
