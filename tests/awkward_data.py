"""Generate small, low-cardinality input tables with frequent ties, nulls and boundary values.

All people, addresses, log lines and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from daybook.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND, utc_datetime

ZERO_DURATION = timedelta()
BIG_ID = 2**40

NAMES = [
    None,
    "",
    "Ada",
    " Ada ",
    "ada",
    'A, "B" \\',
    "two\r\nlines",
    "Zoë",
    "￮",
    "😀" * 247,
    "😀" * 248,
]
EMAILS = [
    None,
    "",
    "a@x.test",
    "A@X.TEST",
    "a@x.test\n",
    " a@x.test",
    "a@x.t",
    "é@x.test",
    "É@x.test",
]
PHONES = [None, "", "n/a", "+1 (555) 010", "1555010", "５５５", "9" * 50, "9" * 51]
STATUSES = [None, "active", "inactive", "pending", "unknown", "Active", ""]
FINITE_VALUES = [
    None,
    0.0,
    -1.005,
    1.65,
    500.0,
    500.01,
    1000.0,
    1000.001,
    99999999.994,
    99999999.995,
]
VALUES = [*FINITE_VALUES, *FINITE_VALUES, math.nan, math.inf]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "-7.50", "0.01", "1.49", "1.65", "500.00", "99999999.99"]),
]
SEGMENTS = [None, "low_value", "low_value", "high_value", "s" * 51]
TIERS = [None, "basic", "basic", "premium"]
HOSTS = ["hub", "hub", "edge"]


class TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def customer_id(self) -> int | None:
        return (
            7
            if self.random.random() < 1 / 3
            else self.pick([None, BIG_ID, *range(-4, 45)])
        )

    def near_midnight(self, days: range) -> datetime:
        offsets = [
            ZERO_DURATION,
            ZERO_DURATION,
            -MICROSECOND,
            MICROSECOND,
            2 * HOUR,
            2 * HOUR + MICROSECOND,
            13 * HOUR,
        ]
        return utc_datetime(2024, 3, 1) + self.pick(days) * DAY + self.pick(offsets)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def customer(self, values: list = VALUES) -> dict:
        return {
            "id": self.customer_id(),
            "name": self.pick(NAMES),
            "email": self.pick(EMAILS),
            "phone": self.pick(PHONES),
            "created_at": self.maybe(self.near_midnight(range(-40, 0, 4))),
            "updated_at": self.maybe(
                self.near_midnight(
                    self.pick([range(0, 2), range(-1, 17), range(14, 15)])
                )
            ),
            "status": self.pick(STATUSES),
            "value": self.pick(values),
        }

    def customer_json(self) -> str:
        fields = self.customer(FINITE_VALUES) | self.pick(
            [{}, {}, {"id": "tmp-1"}, {"value": "n/a", "ID": 3}]
        )
        sampled = self.random.sample(list(fields.items()), self.pick([6, 8, 8]))
        return json.dumps(
            dict(sampled)
            | self.pick([{}, {"updated_at": "2024-03-02T01:30:00+01:30"}]),
            default=str,
        )

    def customer_csv(self) -> str:
        fields = list(
            (
                self.customer()
                | {"name": self.pick(NAMES[:6]), "email": self.pick(EMAILS[:4])}
            ).values()
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            self.pick([fields] * 4 + [fields[:7], [*fields, "extra"]])
        )
        return buffer.getvalue()

    def raw_customers(self) -> list[dict]:
        return self.with_repeats(
            [
                self.customer() | {"landed_at": self.near_midnight(range(15))}
                for _ in range(400)
            ]
        )

    def api_responses(self) -> list[dict]:
        def make_body() -> str | None:
            page = f"[{','.join(self.customer_json() for _ in range(self.random.randrange(4)))}]"
            return self.pick(
                [page] * 8
                + [None, "", page[:-2], page + " x", "{}", "[1]", "[{},null]"]
            )

        return [
            {
                "request_id": request_id,
                "url": "https://api.invalid/customers",
                "file_name": f"page{self.random.randrange(12)}.json",
                "fetched_at": self.near_midnight(self.pick([range(2), range(15)])),
                "http_status": self.pick([200] * 6 + [None, 201, 503]),
                "body": make_body(),
            }
            for request_id in range(60)
        ]

    def incoming_files(self) -> list[dict]:
        def make_content(extension: str) -> dict:
            records = range(self.random.randrange(5))
            line_end = self.pick(["\n", "\r\n"])
            if extension == ".parquet":
                return {
                    "parquet_rows": self.maybe(
                        [self.maybe(self.customer()) for _ in records]
                    )
                }
            if extension.startswith(".json"):
                lines = [
                    self.pick(
                        [self.customer_json()] * 6
                        + ["", " ", '{"id":', "[{}]", "{} {}"]
                    )
                    for _ in records
                ]
            else:
                lines = [
                    "header",
                    *(
                        self.pick([self.customer_csv()] * 6 + ["", '7,"cut, off'])
                        for _ in records
                    ),
                ]
            return {
                "body": self.maybe(line_end.join(lines) + self.pick(["", line_end]))
            }

        extensions = self.random.choices(
            [".csv", ".json", ".parquet"] * 3 + [".CSV", ".csv.tmp", ".jsonl"], k=80
        )
        return [
            {
                "delivery_id": delivery_id,
                "file_name": self.pick(["a", "A", "page1", "", "x/y=%", "b", "c", "d"])
                + extension,
                "arrived_at": self.near_midnight(range(1)),
                "data_type": self.pick(
                    [None, "", "customer", "customer_delta", "_delta\n", "Customer"]
                ),
            }
            | make_content(extension)
            for delivery_id, extension in enumerate(extensions)
        ]

    def customer_transactions(self) -> list[dict]:
        def make_timestamp() -> datetime:
            return self.near_midnight(
                self.pick([range(0, 3), range(-29, 36, 17), range(14, 30, 15)])
            )

        rows = [
            {
                "transaction_id": self.pick(
                    [None, None, -1, 5, BIG_ID, self.random.randrange(50)]
                ),
                "customer_id": self.customer_id(),
                "amount": self.pick(AMOUNTS),
                "transaction_date": self.maybe(make_timestamp()),
                "category": self.pick(
                    [None, "", "food", "Food", "￮", "😀" * 100, "x" * 101]
                ),
            }
            for _ in range(250)
        ]
        return self.with_repeats(rows)

    def stored_customer(self, customer_id: int) -> dict:
        return {
            "customer_id": customer_id,
            "full_name": self.pick([None, f"Ada (ID: {customer_id})"]),
            "email": self.pick([*EMAILS, *[None] * 6, "1"]),
            "phone": self.pick([None, "", str(self.random.randrange(25))]),
            "status": self.pick(STATUSES),
            "tier_name": self.pick(TIERS),
            "customer_segment": self.pick(SEGMENTS),
            "original_value": self.pick(AMOUNTS),
            "discounted_value": self.pick(AMOUNTS[:6]),
            "created_at": self.maybe(self.near_midnight(range(-20, 0, 3))),
            "updated_at": self.maybe(self.near_midnight(range(-2, 12))),
            "load_date": self.maybe(self.near_midnight(range(-1, 2))),
        }

    def dwh_customers(self) -> list[dict]:
        return [
            self.stored_customer(customer_id)
            for customer_id in [BIG_ID, *self.random.sample(range(-4, 80), 60)]
        ]

    def customers_backup(self) -> list[dict]:
        return self.with_repeats(
            [self.stored_customer(self.customer_id() or 0) for _ in range(150)]
        )

    def enriched_zone(self) -> list[dict]:
        rows = []
        for run_date in (date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)):
            for customer_id in self.random.sample(range(-4, 50), 25):
                row = self.customer() | {
                    "id": customer_id,
                    "status": "active",
                    "customer_segment": "low_value",
                }
                for copy in self.random.sample(
                    ["live", "backup", "Live"], self.pick([1, 2, 3])
                ):
                    rows.append(
                        row
                        | self.pick([{}, {}, {"name": None}])
                        | {"run_date": run_date, "zone_copy": copy}
                    )
        return rows

    def customer_metrics(self) -> list[dict]:
        return [
            {
                "metric_date": date(2024, 2, 29) + days * DAY,
                "segment": "low_value",
                "tier": tier,
                "customer_count": 1,
            }
            for days in range(4)
            for tier in ("basic", "trial")
        ]

    def dq_checks(self) -> list[dict]:
        return [
            {
                "check_date": date(2024, 3, 1) - self.random.randrange(3) * DAY,
                "check_name": self.pick(
                    ["customer_count", "null_emails", "Null_emails"]
                ),
                "passed": self.pick([True, False]),
                "records_checked": 1,
            }
            for _ in range(20)
        ]

    def on_the_minute(self) -> datetime:
        return (
            utc_datetime(2024, 3, 1)
            + self.random.randrange(-15, 15) * 5 * MINUTE
            + self.pick([ZERO_DURATION] * 3 + [MICROSECOND])
        )

    def log_line(self) -> str:
        ts = self.on_the_minute()
        timestamps = [
            f"{ts:%Y-%m-%d %H:%M:%S,%f}9",
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f"{ts:%Y-%m-%dT%H:%M:%S}-0130",
        ]
        timestamp = self.pick(
            timestamps * 3 + ["2024-02-30 10:00:00", "2024-03-01 25:00:00"]
        )
        status = self.pick(["started", "succeeded", "failed", "Failed"])
        task_msg = f"{status} task=t{self.pick('12')} run=r{self.pick('1234')} attempt={self.pick(['1', '01', '2', '2 '])}"
        error_msg = (
            f"disk {self.pick('abcdefghijkl')} {self.random.randrange(20)} - full"
        )
        level = self.pick(
            ["ERROR"] * 5 + ["INFO", "Warning", "error", "eRRor", "VERBOSE"]
        )
        entry = f"{timestamp} {level} - {self.pick([task_msg, task_msg, error_msg, error_msg, '', f'saw {timestamps[0]} ERROR - x'])}"
        return self.pick([entry, entry, entry, f"[relay] {entry}", "", "  at frame 1"])

    def log_lines(self) -> list[dict]:
        line_keys = {
            (
                self.pick(HOSTS),
                self.pick(["a.log", "a.log", "b.LOG"]),
                self.random.randrange(1, 60) * 400,
                ingest_hour,
            )
            for ingest_hour in self.random.choices(range(3), k=500)
        }
        rows = [
            {
                "host": host,
                "log_file": name,
                "line_no": line_no,
                "ingested_at": utc_datetime(2024, 3, 1, ingest_hour),
            }
            | {"raw": self.log_line()}
            for host, name, line_no, ingest_hour in sorted(line_keys)
        ]
        return self.with_repeats(
            rows
            + [row | {"ingested_at": row["ingested_at"] + DAY} for row in rows[::9]]
        )

    def metric_samples(self) -> list[dict]:
        labels_by_metric = {
            "up": [{}, {"environment": "staging"}, {"environment": "", "team": None}],
            "node_cpu_seconds_total": [
                {"mode": "idle", "cpu": "0"},
                {"mode": "idle", "cpu": "1"},
                {"mode": "Idle"},
            ],
            "node_memory_MemTotal_bytes": [{}],
            "node_memory_MemAvailable_bytes": [{}, {"numa": ""}, {"numa": "1"}],
            "airflow_dagrun": [
                {"state": "running"},
                {"state": "success"},
                {"state": "queued"},
            ],
            "airflow_task_duration": [
                {"task_id": "clean_raw_data"},
                {"task_id": "enrich_clean_data"},
                {},
            ],
            "spark_metrics_records_processed_total": [{}],
            "dq_checks_passed": [{"check_name": "null_emails"}, {"check_name": ""}],
            "dq_checks_null_values": [
                {"a": "1", "a1": "2", "service": "old"},
                {f"n{i}": "v" for i in range(14)},
            ],
        }
        targets = [
            {"job": "etl-nodes", "instance": "hub:9100"},
            {"job": "etl-nodes", "instance": ":1"},
            {"job": "etl-services", "instance": "edge::"},
            {"job": "etl-processes", "instance": "[::1]:9256"},
            {"job": "etl-services", "instance": ""},
        ]
        rows = []
        for metric in self.random.choices(
            [*labels_by_metric, "up", "node_cpu_seconds_total"], k=150
        ):
            labels = list(
                (self.pick(targets) | self.pick(labels_by_metric[metric])).items()
            )
            ts = utc_datetime(2024, 3, 1, self.pick([1, 2, 7]), 54)
            value = 0.0
            for _ in range(12):
                ts += (
                    self.pick([0, 7.5, 15, 15, 15, 22.5, 37.5, 60, 300, 0.000001])
                    * SECOND
                )
                value = self.pick(
                    [value, value, 0.0, 0.0, 1.0, 8.5, math.nan, -math.inf]
                )
                self.random.shuffle(labels)
                rows.append(
                    {"metric": metric, "labels": list(labels), "ts": ts, "value": value}
                )
        return self.with_repeats(rows)

    def alerts(self) -> list[dict]:
        def make_payload() -> str:
            labels = {
                "alertname": self.pick(["Down", "Down", None]),
                "severity": self.pick(["critical", "critical", "Critical", None]),
                "instance": self.maybe(self.pick(HOSTS)),
            }
            status = self.pick(["firing"] * 5 + ["resolved"] * 3 + ["FIRING", None])
            text = json.dumps(
                {"labels": self.pick([labels] * 9 + ["none"]), "status": status}
            )
            return self.pick(
                [text] * 15 + [text[:-1], f"[{text}]", f"{text}}}", "", "timed out"]
            )

        return self.with_repeats(
            [
                {"received_at": self.on_the_minute(), "payload": make_payload()}
                for _ in range(400)
            ]
        )
