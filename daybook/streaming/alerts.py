"""Streaming jobs for alerts. Malformed payloads are skipped without failing the stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, to_json

from daybook.operators.alerts import (
    ALERT_KEYS,
    get_latest_alert_states,
    parse_alerts,
    update_group_states,
    daily_rollback_requests,
)
from daybook.plans.recovery import plan_new_rollback_requests
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.store import Change, TableStore, replace
from daybook.storage.tables import ALERT_GROUPS, ALERT_MEMBERS, ROLLBACK_REQUESTS
from daybook.storage.upserts import look_up, upsert
from daybook.streaming.batches import run_into_store


def stream_alert_groups(
    alerts: DataFrame, store_dir: str, every: timedelta | None = None
) -> DataFrame:
    """Maintain the current firing state of each alert group. A late alert never overrides a newer one.

    Each micro-batch looks up only the members it contains and updates their group counts incrementally.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> list[Change]:
        member_key = to_json(array(*ALERT_KEYS)).alias("member")
        incoming_df = checkpoint_to_shared_dir(get_latest_alert_states(batch_df))
        previous_df = look_up(
            store, ALERT_MEMBERS, incoming_df.select(member_key)
        ).drop("member")
        updated_df = get_latest_alert_states(previous_df.unionByName(incoming_df))
        return [
            upsert(store, ALERT_MEMBERS, updated_df.select("*", member_key)),
            replace(
                ALERT_GROUPS,
                update_group_states(store.read(ALERT_GROUPS), previous_df, updated_df),
            ),
        ]

    return run_into_store(
        parse_alerts(alerts), store_dir, ALERT_GROUPS.name, process_batch, every
    ).read(ALERT_GROUPS)


def stream_rollback_days(
    alerts: DataFrame, store_dir: str, every: timedelta | None = None
) -> DataFrame:
    """Append at most one rollback request per day, when that day's first critical alert fires."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> list[Change]:
        return [plan_new_rollback_requests(store, daily_rollback_requests(batch_df))]

    store = run_into_store(
        parse_alerts(alerts), store_dir, ROLLBACK_REQUESTS.name, process_batch, every
    )
    return store.read(ROLLBACK_REQUESTS)
