"""Feed ingestion into the raw zone, where the latest delivery per source name replaces earlier ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from daybook.operators.frames import union_sources
from daybook.operators.keyed import broadcast_if_small
from daybook.operators.routing import RouteRule, route_content
from daybook.session import checkpoint_to_shared_dir
from daybook.sources.feed import Feed
from daybook.sources.files import FILE_FEED, to_feed_deliveries
from daybook.sources.incoming_folder import (
    delivery_id,
    build_deliveries_df,
    list_deliveries,
)
from daybook.storage.folders import ListedFile
from daybook.storage.store import Change, TableStore, append, replace
from daybook.storage.tables import LANDED_DELIVERIES, RAW_ZONE

SHARD_BYTES = 512 << 20

_DELIVERY_KEY = ["feed", "delivery_id"]


def list_pending_files(lake: TableStore, incoming_dir: str) -> list[ListedFile]:
    """List the latest file per name under ``incoming_dir``, unless it or a newer one has already landed."""
    files = list_deliveries(lake.spark, incoming_dir)
    deliveries = to_feed_deliveries(build_deliveries_df(lake.spark, files)).withColumn(
        "feed", lit(FILE_FEED)
    )
    pending_ids = {
        row.delivery_id
        for row in _find_pending_deliveries(
            deliveries, lake.read(LANDED_DELIVERIES)
        ).collect()
    }
    return [file for file in files if delivery_id(file) in pending_ids]


def land_raw(
    lake: TableStore,
    feeds: Sequence[Feed],
    rules: Sequence[RouteRule] = (),
    shard_bytes: int = SHARD_BYTES,
    run_no: int | None = None,
) -> list[Change]:
    """Return the changes that land ``feeds``, or an empty list if every delivery is already landed or superseded.

    A directory per source name would create millions of small files, so each batch hashes a feed's source
    names into new partitions holding about ``shard_bytes`` of deliveries. Replacing a delivery later
    rewrites only its shard, regardless of the size of the original batch or of the zone. A recurring
    extraction tags the new records with its ``run_no``.
    """
    landed = lake.read(LANDED_DELIVERIES)
    deliveries = union_sources(
        *(feed.deliveries.withColumn("feed", lit(feed.name)) for feed in feeds)
    )
    pending = checkpoint_to_shared_dir(_find_pending_deliveries(deliveries, landed))
    pending_count, pending_bytes, stale_shards = pending.agg(
        count("*"), F.sum("size"), collect_set("replaced.shard")
    ).first()
    if not pending_count:
        return []

    shard_count = math.ceil((pending_bytes or 1) / shard_bytes)
    shard = concat_ws(
        "-", "feed", lit(lake.version), pmod(xxhash64("source_name"), lit(shard_count))
    )
    records = union_sources(
        *(feed.records.withColumn("feed", lit(feed.name)) for feed in feeds)
    )
    pending_keys = broadcast_if_small(pending.select(*_DELIVERY_KEY), pending_count)
    rows = route_content(
        records.join(pending_keys, _DELIVERY_KEY, "left_semi"), rules
    ).drop("data_type")
    rows = rows.withColumns({"run_no": lit(run_no).cast("int"), "shard": shard})
    if shard_count > 1:
        rows = rows.hint("rebalance", "shard")
    if stale_shards:
        # Skip reading shards in which every source name is replaced, such as the database extract's shard.
        retained_deliveries = landed.filter(col("shard").isin(stale_shards)).join(
            pending, ["feed", "source_name"], "left_anti"
        )
        shards_to_rewrite = retained_deliveries.agg(collect_set("shard")).first()[0]
        superseded_keys = broadcast_if_small(
            pending.dropna(subset=["replaced"]).select("feed", "replaced.delivery_id"),
            pending_count,
        )
        rows = rows.unionByName(
            lake.read(RAW_ZONE, shards_to_rewrite).join(
                superseded_keys, _DELIVERY_KEY, "left_anti"
            )
        )
    return [
        replace(RAW_ZONE, rows, stale_shards),
        append(LANDED_DELIVERIES, pending.withColumn("shard", shard)),
    ]


def _find_pending_deliveries(incoming: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest delivery per source name if not yet landed. ``replaced`` is the landed one it supersedes."""
    recency = struct("arrived_at", "delivery_id")
    all_deliveries = union_sources(
        incoming, landed.withColumns({"is_landed": lit(True), "size": lit(0)})
    )
    landed_recency = when(col("is_landed"), recency)
    latest = all_deliveries.groupBy("feed", "source_name").agg(
        F.max(recency).alias("newest"),
        max_by("size", recency).alias("size"),
        F.max(landed_recency).alias("newest_landed"),
        max_by(struct("delivery_id", "shard"), landed_recency).alias("replaced"),
    )
    pending = latest.filter(~col("newest").eqNullSafe(col("newest_landed")))
    return pending.select("feed", "source_name", "newest.*", "size", "replaced")
