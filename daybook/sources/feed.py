"""Schema and container type shared by the three customer feeds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.schemas import CUSTOMER, STRING, build_schema

# Schema of a raw customer record, before its string fields are cast to their target types.
CUSTOMER_STRING_SCHEMA = build_schema(**dict.fromkeys(CUSTOMER.names, STRING))


class Feed(NamedTuple):
    """Accepted deliveries from one source, ready to be landed.

    ``deliveries`` has ``source_name``, ``arrived_at``, a unique ``delivery_id`` and, if known, the
    ``size`` in bytes. It is separate from the records because an empty delivery still replaces an
    earlier one with the same source name.
    ``records`` has ``source_name``, ``delivery_id``, ``data_type`` and the customer columns.
    """

    name: str
    deliveries: DataFrame
    records: DataFrame
