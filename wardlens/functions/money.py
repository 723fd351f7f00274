"""Expressions for claim amounts. All arithmetic uses decimals, and null amounts are treated as 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike
from wardlens.schema import MONEY_TOTAL


def charged_amount() -> Column:
    """Return the amount billed on a claim."""
    return F.zeroifnull("total_charge")


def collected_amount() -> Column:
    """Return the sum of insurance and patient payments on a claim."""
    return F.zeroifnull("insurance_paid") + F.zeroifnull("patient_paid")


def outstanding_amount() -> Column:
    """Return a claim's outstanding balance regardless of payment status, negative if overpaid."""
    return charged_amount() - collected_amount()


def to_money(amount: ColumnLike) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return F.zeroifnull(amount).cast(MONEY_TOTAL)


def money_sum(amount: ColumnLike) -> Column:
    """Aggregate amounts into an exact total, or 0 for empty input."""
    return to_money(F.sum(amount))


def round_to_whole_units(amount: ColumnLike) -> Column:
    """Round an amount to whole currency units, half away from zero."""
    return F.round(amount, 0).cast("decimal(22,0)")
