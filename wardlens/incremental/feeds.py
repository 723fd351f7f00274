"""Shared batching and checkpointing for the encounter and billing change feeds.

Each message holds the full new row of one encounter or claim. Messages can be late, out of order or
duplicated; event order is defined by ``changed_at``, then ``message_id``. A new file can contain any
``received_at``, so jobs track the feed parts they have consumed instead of a timestamp watermark.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.hospital import Hospital
from wardlens.operators.joins import union_all
from wardlens.operators.ranking import get_latest_per_key
from wardlens.schema import COUNT, TEXT, TIME, Table, struct
from wardlens.session import create_local_dataframe
from wardlens.sources.change_table import BatchId, ChangeTable
from wardlens.sources.folders import join_path, literal_pattern
from wardlens.sources.parquet import list_table_files, read_folders
from wardlens.sources.releases import Release, get_current_release, publish

MESSAGE_ORDER = ["changed_at", "message_id"]
DEFAULT_BATCHES = 3
# Maximum parts per intake (a staged copy of new messages). Larger backlogs span several intakes.
PARTS_PER_INTAKE = 1000

# A part is a file (size in bytes) or, for a DataFrame-backed feed, an arrival date (size in messages).
_PARTS = struct(feed=TEXT, part=TEXT, size=COUNT)


def init_state_folder(
    table: ChangeTable, load: str, build_initial_rows: Callable[[str], DataFrame]
) -> str:
    """Return the folder holding the checkpoints and auxiliary tables for ``table``, initializing it if needed.

    If the table is new or was built from a different ``load``, the state is reset: ``build_initial_rows`` is called
    with a new folder and returns the table's contents, and all messages are treated as unprocessed.
    """
    state_root = join_path(table.target, "state")
    if table.notes().get("load") != load:
        with publish(table.spark, state_root) as state:
            initial_rows = build_initial_rows(state.folder)
        table.replace(initial_rows, load=load, state=state.name, batch=None)
    return join_path(state_root, table.notes()["state"])


def iter_unprocessed_batches(
    hospital: Hospital, feeds: Sequence[Table], state: str, count: int = 1
) -> Iterator[tuple[BatchId, DataFrame]]:
    """Yield messages not yet checkpointed in ``state``, split by ``received_at`` into ``count`` batches per intake.

    New parts are first staged in an intake and marked as consumed once all its batches have been processed. After a
    restart, the intake is replayed with the same increasing batch IDs, so each table applies each batch exactly once.
    """
    if count < 1:
        raise ValueError("a feed is applied in at least one batch")
    all_messages = _union_feeds([hospital.table(feed) for feed in feeds])
    spark = all_messages.sparkSession
    intake_root = join_path(state, "intakes")
    checkpoint = ChangeTable(spark, join_path(state, "consumed"), _PARTS, [])
    intake = get_current_release(spark, intake_root)
    has_more = True
    while has_more:
        if intake is None or intake.number == checkpoint.last_batch():
            new_parts = union_all(
                _list_feed_parts(hospital, feed) for feed in feeds
            ).join(checkpoint.read(), _PARTS.names, "anti")
            parts = new_parts.orderBy("part").limit(PARTS_PER_INTAKE).collect()
            if not parts:
                return
            with publish(spark, intake_root, parts=parts, periods=count) as intake:
                _union_feeds(
                    [_read_messages(hospital, feed, parts) for feed in feeds]
                ).write.parquet(intake.folder)
            has_more = len(parts) == PARTS_PER_INTAKE
        yield from _split_into_batches(
            intake, read_folders(spark, [intake.folder], all_messages.schema)
        )
        checkpoint.apply(
            create_local_dataframe(spark, intake.notes["parts"], _PARTS).coalesce(1),
            batch=intake.number,
        )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each encounter."""
    return get_latest_per_key(messages, ["encounter_id"], MESSAGE_ORDER)


def _list_feed_parts(hospital: Hospital, feed: Table) -> DataFrame:
    messages = hospital.table(feed)
    if hospital.folder is None:
        part_sizes = messages.groupBy(_received_date()).count()
    else:
        part_sizes = list_table_files(
            messages.sparkSession, hospital.folder, [feed]
        ).select("path", "length")
    return part_sizes.toDF("part", "size").select(
        F.lit(feed.name).alias("feed"), "part", "size"
    )


def _read_messages(
    hospital: Hospital, feed: Table, parts: Sequence[tuple]
) -> DataFrame:
    messages = hospital.table(feed)
    part_names = [part for feed_name, part, _ in parts if feed_name == feed.name]
    if hospital.folder is None:
        return messages.filter(_received_date().isin(part_names))
    return read_folders(
        messages.sparkSession, list(map(literal_pattern, part_names)), feed.schema
    )


def _split_into_batches(
    intake: Release, messages: DataFrame
) -> Iterator[tuple[BatchId, DataFrame]]:
    start, end = messages.agg(F.min("received_at"), F.max("received_at")).first()
    count = intake.notes["periods"] if start else 0
    for index, cutoff in enumerate(
        sorted({start + (end - start) * step / count for step in range(1, count + 1)})
    ):
        # Cast from a string because a datetime literal would be shifted by the session time zone.
        in_batch = F.col("received_at") <= F.lit(cutoff.isoformat()).cast(TIME)
        yield f"{intake.number:09d}.{index:09d}", messages.filter(in_batch)
        messages = messages.filter(~in_batch)


def _union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    return (
        feeds[0]
        if len(feeds) == 1
        else feeds[0].unionByName(_union_feeds(feeds[1:]), allowMissingColumns=True)
    )


def _received_date() -> Column:
    return F.col("received_at").cast("date").cast(TEXT)
