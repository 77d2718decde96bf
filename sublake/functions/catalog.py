"""The plan catalog and the two rules compiled from it: price and tier.

Matching is exact, byte for byte: no trimming and no case folding. Tier
does not follow price, so both are listed per plan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sublake.schemas import PRICE_TYPE

# The 14 catalog plans: name, monthly price, service tier.
PLAN_CATALOG: tuple[tuple[str, str, str], ...] = (
    ("Basic", "6.00", "Low"),
    ("Bronze", "8.00", "Normal"),
    ("Business", "10.00", "High"),
    ("Diamond", "14.00", "High"),
    ("Essential", "9.00", "Normal"),
    ("Free Trial", "0.00", "Low"),
    ("Gold", "25.00", "High"),
    ("Platinum", "9.00", "High"),
    ("Premium", "13.00", "High"),
    ("Professional", "17.00", "Normal"),
    ("Silver", "11.00", "Normal"),
    ("Standard", "13.00", "Normal"),
    ("Starter", "5.00", "Low"),
    ("Student", "2.00", "Low"),
)

PLAN_NAMES: tuple[str, ...] = tuple(p for p, _, _ in PLAN_CATALOG)
HIGH_PLANS: tuple[str, ...] = tuple(p for p, _, t in PLAN_CATALOG if t == "High")
NORMAL_PLANS: tuple[str, ...] = tuple(p for p, _, t in PLAN_CATALOG if t == "Normal")
DEFAULT_TIER = "Low"
DEFAULT_PRICE = "0.00"

SQL_FUNCTION_NAME = "fn_subscription_sla"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sla_tier(plan: Column | str) -> Column:
    """High, Normal or Low for a plan value; never NULL."""
    p = _col(plan)
    return (
        F.when(p.isin(*HIGH_PLANS), F.lit("High"))
        .when(p.isin(*NORMAL_PLANS), F.lit("Normal"))
        .otherwise(F.lit(DEFAULT_TIER))
    )


def plan_price(plan: Column | str) -> Column:
    """The catalog price as decimal(4,2); 0.00 for unknown plans and NULL."""
    p = _col(plan)
    expr = None
    for name, price, _ in PLAN_CATALOG:
        value = F.lit(Decimal(price)).cast(PRICE_TYPE)
        expr = F.when(p == name, value) if expr is None else expr.when(p == name, value)
    return expr.otherwise(F.lit(Decimal(DEFAULT_PRICE)).cast(PRICE_TYPE))


def is_catalog_plan(plan: Column | str) -> Column:
    """True when the value is exactly one of the catalog plans."""
    return F.coalesce(_col(plan).isin(*PLAN_NAMES), F.lit(False))


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sla_function_sql(name: str = SQL_FUNCTION_NAME) -> str:
    """DDL of the session SQL function that applies the tier rule.

    A SQL function body runs inside the JVM, so calling it costs no
    Python worker and keeps whole-stage code generation.
    """
    high = ", ".join(_quote(p) for p in HIGH_PLANS)
    normal = ", ".join(_quote(p) for p in NORMAL_PLANS)
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(plan STRING) RETURNS STRING "
        f"RETURN CASE WHEN plan IN ({high}) THEN 'High' "
        f"WHEN plan IN ({normal}) THEN 'Normal' ELSE '{DEFAULT_TIER}' END"
    )


def register_sla_function(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register the tier rule as a session SQL function; safe to repeat."""
    spark.sql(sla_function_sql(name))
    return name


def sql_price_case(col: str) -> str:
    """The price rule as a portable SQL CASE expression."""
    branches = " ".join(f"WHEN {col} = {_quote(p)} THEN {pr}" for p, pr, _ in PLAN_CATALOG)
    return f"CAST(CASE {branches} ELSE {DEFAULT_PRICE} END AS DECIMAL(4,2))"


def sql_tier_case(col: str) -> str:
    """The tier rule as a portable SQL CASE expression."""
    high = ", ".join(_quote(p) for p in HIGH_PLANS)
    normal = ", ".join(_quote(p) for p in NORMAL_PLANS)
    return (
        f"CASE WHEN {col} IN ({high}) THEN 'High' WHEN {col} IN ({normal}) THEN 'Normal' "
        f"ELSE '{DEFAULT_TIER}' END"
    )
