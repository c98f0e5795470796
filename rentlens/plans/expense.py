"""Expense score: how low a listing's rent plus fees is relative to the highest in its market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline

from rentlens.functions.arithmetic import ieee_divide
from rentlens.functions.ranges import is_priced, known_rent, range_defect, strict_range
from rentlens.plans.rejects import build_rejects
from rentlens.plans.scope import Scope


def priced(scope: Scope) -> Scope:
    """Restrict the scope to listings that have a price."""
    return scope.where(is_priced(col("price_range")))


def parse_amount_ranges(df: DataFrame, column: str) -> DataFrame:
    """Parse the range in `column` into `low` and `high`, dropping rows that fail strict parsing."""
    return df.select("*", inline(array(strict_range(col(column))))).where(
        "low IS NOT NULL"
    )


def known_rents(properties: DataFrame) -> DataFrame:
    """Return each listing's `property`, `zip` and `rent` (null if unknown)."""
    rent = known_rent(col("price_range"))
    return properties.select(col("id").alias("property"), "zip", rent.alias("rent"))


def build_cost_rows(expenses: DataFrame, scope: Scope) -> DataFrame:
    """Union the scope's parseable rents (`is_rent`) and fees; may include out-of-scope fees."""
    cost_cols = ("property", "low", "high")
    rents = parse_amount_ranges(priced(scope).listings, "price_range")
    fees = parse_amount_ranges(scope.thin_out(expenses), "cost")
    return rents.selectExpr(*cost_cols, "true AS is_rent", *scope.market).unionByName(
        fees.selectExpr(*cost_cols, "false AS is_rent"), allowMissingColumns=True
    )


def expense_totals(expenses: DataFrame, scope: Scope) -> DataFrame:
    """Sum rent and fees into `min_total` and `max_total` per in-scope property with a valid rent.

    Rents and fees are unioned and aggregated together to avoid join skew on hot property keys.
    """
    totals = (
        build_cost_rows(expenses, scope)
        .groupBy("property")
        .agg(
            F.sum("low").alias("min_total"),
            F.sum("high").alias("max_total"),
            *(F.max(column).alias(column) for column in ("is_rent", *scope.market)),
        )
    )
    return totals.where("is_rent").drop("is_rent")


def with_cost_ratios(totals: DataFrame, scope: Scope) -> DataFrame:
    """Add the market's largest totals and their ratios to each property's totals."""
    with_market_max = scope.with_market_figures(
        totals,
        largest_min_total=F.max("min_total"),
        largest_max_total=F.max("max_total"),
    )
    return with_market_max.withColumns(
        {
            f"{bound}_ratio": ieee_divide(
                col(f"largest_{bound}_total"), col(f"{bound}_total")
            )
            for bound in ("min", "max")
        }
    )


def compute_expense_scores(totals: DataFrame, scope: Scope) -> DataFrame:
    """Add `expense_score` to `expense_totals`: 2 for the highest cost, Infinity for zero cost."""
    return with_cost_ratios(totals, scope).selectExpr(
        "property", "min_total", "max_total", "min_ratio + max_ratio AS expense_score"
    )


def get_rejected_rents(listings: DataFrame) -> DataFrame:
    """Return reject records for listings whose price range fails strict parsing."""
    return build_rejects(
        listings, "rental_property", "price_range", range_defect(col("price_range"))
    )


def refused_fees(expenses: DataFrame) -> DataFrame:
    """Return reject records for fees whose cost fails strict parsing."""
    return build_rejects(expenses, "expenses", "cost", range_defect(col("cost")))


def expense_rejects(expenses: DataFrame, scope: Scope) -> DataFrame:
    """Return the rejected rents and fees of in-scope listings that have a price."""
    scope = priced(scope)
    return get_rejected_rents(scope.listings).unionByName(
        scope.sifted(expenses, refused_fees)
    )
