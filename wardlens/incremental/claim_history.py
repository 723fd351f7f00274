"""Type 2 slowly changing dimension (SCD) table that tracks each claim's payment status over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.money import to_money, outstanding_amount
from wardlens.hospital import Source, open_hospital
from wardlens.incremental.feeds import (
    DEFAULT_BATCHES,
    MESSAGE_ORDER,
    init_state_folder,
    iter_unprocessed_batches,
)
from wardlens.operators.ordered import sort_within_groups
from wardlens.schema import BILLING_FEED, COUNT, ID, MONEY_TOTAL, TEXT, TIME, struct
from wardlens.session import create_local_dataframe
from wardlens.sources.change_table import ChangeTable
from wardlens.sources.folders import Location, join_path
from wardlens.sources.scratch import resolve_output_folder, staged

_PERIODS = struct(
    encounter_id=ID,
    period_no=COUNT,
    payment_status=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    messages=COUNT,
    closing_balance=MONEY_TOTAL,
)


def claim_status_history(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Update the stored claim status history with unprocessed billing messages, and return it.

    A late-arriving message can split or shift existing periods, so all periods of each claim in a batch are
    recomputed from its stored messages. New messages never reduce the period count, so upserts are sufficient.
    """
    history = ChangeTable(
        spark,
        resolve_output_folder(spark, target, "claim_history"),
        _PERIODS,
        ["encounter_id", "period_no"],
    )
    state = init_state_folder(
        history,
        BILLING_FEED.name,
        lambda _: create_local_dataframe(spark, [], _PERIODS),
    )
    message_log = ChangeTable(
        spark,
        join_path(state, "messages"),
        BILLING_FEED.schema,
        ["encounter_id", "message_id"],
    )
    for batch, messages in iter_unprocessed_batches(
        open_hospital(spark, source), [BILLING_FEED], state, batches
    ):
        message_log.apply(messages.distinct(), batch=batch)
        with staged(messages.select("encounter_id").distinct()) as keys, staged(
            message_log.read(only=keys)
        ) as claim_messages:
            history.apply(build_status_periods(claim_messages), batch=batch)
    return history.read()


def build_status_periods(messages: DataFrame) -> DataFrame:
    """Collapse each claim's deduplicated messages into periods of unchanged status. The last is open-ended."""
    is_period_end = F.isnull("next_changed_at") | ~F.equal_null(
        "payment_status", "next_status"
    )
    return (
        sort_within_groups(messages, ["encounter_id"], MESSAGE_ORDER)
        .lead(next_changed_at="changed_at", next_status="payment_status")
        .number_runs("period_no", is_period_end)
        .rows.groupBy("encounter_id", "period_no", "payment_status")
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.max(F.when(is_period_end, F.col("next_changed_at"))).alias("valid_to"),
            F.count("*").alias("messages"),
            to_money(F.max(F.when(is_period_end, outstanding_amount()))).alias(
                "closing_balance"
            ),
        )
    )
