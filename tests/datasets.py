"""Synthetic raw tables for tests. All people, addresses, numbers and messages are fictitious."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from forecourt.rules import AS_OF
from forecourt.sources.schemas import TABLES
from tests.comparison import RAW_TABLES
from tests.helpers import create_arrow_table

HOT_CUSTOMER_ID = "c00"

_KNOWN_IDS = [f"c{number:02}" for number in range(1, 40)]
_UNKNOWN_IDS = ["x1", "x2", "x3", "C01", "c01 ", ""]
_PADDING = [
    "",
    "",
    "",
    " ",
    "\t\n",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
_NAMES = "ana anna ane an aan naa aná b bb bo bo🚗 bo🚙 cy di ed élo elo fe gil hu ivo jo".split()
_CHANNELS = ["email", "email", "sms", "phone", "Email", "sms ", "", None]
_OUTCOMES = ["interested"] * 12 + ["no_answer"] * 18 + ["Interested", "opt_out", None]
_TRANSACTION_TYPES = ["purchase", "service", "test_drive"] * 4 + [
    "service",
    "accessory",
    "PURCHASE",
    None,
]
_AMOUNTS = [
    Decimal(text) for text in "100 100 100 200 0.01 0 -100 99999.99".split()
] + [None]

# Days before the as-of time, chosen so that many pairs are exactly one business period apart.
# Daylight saving begins on day 83 in the test session's time zone.
_DAYS_BACK = [
    -1,
    0,
    7,
    14,
    30,
    83,
    90,
    97,
    120,
    180,
    183,
    270,
    360,
    363,
    365,
    366,
    455,
    546,
    731,
]
_TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, 0, 1, -1, 1e-6, 1800, 3600, 3601, 9000, 64800)
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write the records as raw tables in ``data_dir``; omitted tables are written empty."""
    for name in RAW_TABLES:
        write_part_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_part_file(data_dir: Path, name: str, records: list) -> None:
    """Atomically add a part file to a table, as an upstream system would."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(create_arrow_table(TABLES[name], records), table_dir / ".uploading")
    (table_dir / ".uploading").rename(part_path)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read the records of each raw table in ``data_dir``."""
    return {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in RAW_TABLES
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables from low-cardinality values so that ties and boundary cases are common.

    The data is skewed: one customer has a third of the facts and one email a third of the customer
    records. A null id survives deduplication, and one id survives under two emails.
    """
    generator = _RecordGenerator(seed)
    customers = [
        generator.customer(generator.choice([*_KNOWN_IDS, None])) for _ in range(75)
    ] + [
        generator.customer(customer_id)
        | {"email": f"own{index}@example.test", "state": "SP"}
        for index, customer_id in enumerate([HOT_CUSTOMER_ID, None, "c01", "c01"])
    ]
    sync_records = [
        generator.customer(
            generator.choice(_KNOWN_IDS[:12] + _UNKNOWN_IDS[:2] + ["new"])
        )
        | {
            "sync_id": i,
            "synced_at": AS_OF - timedelta(days=generator.choice([1, 200, 900])),
        }
        for i in range(30)
    ]
    return {
        "raw_customers": generator.with_copies(customers),
        "raw_interactions": generator.with_copies(
            [generator.interaction() for _ in range(420)]
        ),
        "raw_transactions": generator.with_copies(
            [generator.transaction() for _ in range(700)]
        ),
        "raw_campaigns": generator.with_copies(
            [generator.campaign() for _ in range(22)]
        ),
        "customer_sync": generator.with_copies(sync_records),
        "dealer_logs": generator.with_copies(
            [generator.dealer_log(i) for i in range(200)]
        ),
        "crm_webhooks": [generator.delivery(i) for i in range(300)],
        "churn_labels": [
            {
                "customer_id": customer_id,
                "churned": generator.random() < 0.4,
                "holdout": generator.random() < 0.3,
            }
            for customer_id in _KNOWN_IDS[:30] + _UNKNOWN_IDS
        ],
    }


class _RecordGenerator(random.Random):
    def with_copies(self, records: list[dict]) -> list[dict]:
        duplicates = self.choices(records, k=len(records) // 10) + records[:1] * (
            len(records) // 10
        )
        return self.sample(records + duplicates, len(records) + len(duplicates))

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def moment(self) -> datetime:
        return (
            AS_OF - timedelta(days=self.choice(_DAYS_BACK)) + self.choice(_TIME_OFFSETS)
        )

    def fact_owner(self) -> str | None:
        other_id = self.maybe(self.choice(_KNOWN_IDS + _UNKNOWN_IDS))
        return HOT_CUSTOMER_ID if self.random() < 0.35 else other_id

    def customer(self, customer_id: str | None) -> dict:
        name = "nobody" if self.random() < 0.35 else self.choice(_NAMES)
        email = self.choice([str.lower, str.upper])(f"{name}@example.test")
        email = self.choice([email] * 12 + ["", name])
        phone = f"119000000{self.randrange(40):02}"
        fullwidth = "".join(
            chr(ord("\N{FULLWIDTH DIGIT ZERO}") + int(digit)) for digit in phone
        )
        phones = [
            phone,
            f"({phone[:2]}) {phone[2:]}",
            f"+55 {phone}",
            phone[3:],
            fullwidth,
            "n/a",
        ]
        return {
            "customer_id": customer_id,
            "email": self.maybe(self.choice(_PADDING) + email + self.choice(_PADDING)),
            "phone": self.maybe(self.choice(phones)),
            "birth_date": self.maybe(datetime(self.choice([1950, 1970, 1990]), 1, 1)),
            "created_at": self.maybe(
                AS_OF - timedelta(days=self.choice([0, 183, 366, 900, 900]))
            ),
            "state": self.choice(["SP", "SP", "RJ", "sp", None]),
            "segment": self.choice(["retail", "fleet", "Fleet", None]),
        }

    def interaction(self) -> dict:
        customer_id = self.fact_owner()
        event_time = self.moment()
        if customer_id in _KNOWN_IDS[::2]:
            event_time -= timedelta(days=180)
        return {
            "interaction_id": self.maybe(f"i{self.randrange(300)}"),
            "customer_id": customer_id,
            "interaction_date": self.maybe(event_time),
            "channel": self.choice(_CHANNELS),
            "campaign_id": self.choice(
                ["k0", "k0", "k1", "k2", "k3", "k4", "k9", None, None]
            ),
            "outcome": self.choice(_OUTCOMES),
            "duration_seconds": self.choice([60.0, 1.5, 0.0, -5.0, float("nan"), None]),
            "notes": self.choice([None, None, "", "NA", ' a, "b"\\\r\nc 🚗 ']),
            "loaded_at": event_time
            + timedelta(hours=self.choice([0, 2, 3, 24, 5000, -24])),
        }

    def transaction(self) -> dict:
        event_time = self.moment()
        return {
            "transaction_id": self.maybe(f"t{self.randrange(400)}"),
            "customer_id": self.fact_owner(),
            "transaction_date": self.maybe(event_time),
            "transaction_type": self.choice(_TRANSACTION_TYPES),
            "amount": self.choice(_AMOUNTS),
            "loaded_at": event_time + timedelta(hours=self.choice([0, 2, 24, 9000])),
        }

    def campaign(self) -> dict:
        return {
            "campaign_id": self.maybe(f"k{self.randrange(7)}"),
            "channel": self.choice(_CHANNELS),
            "start_date": self.maybe(self.moment()),
            "end_date": self.maybe(self.moment()),
        }

    def dealer_log(self, log_id: int) -> dict:
        return {
            "log_id": log_id,
            "dealer_code": self.choice(["d0", "d1", f"d{self.randrange(40)}"]),
            "transaction_id": self.maybe(f"t{self.randrange(300, 450)}"),
            "logged_at": self.maybe(self.moment()),
        }

    def delivery(self, delivery_id: int) -> dict:
        seconds = self.choice([0, 1, 1800, 7200, 7201, 9000])
        event_time = datetime(2024, 3, 10) + timedelta(seconds=seconds)
        data = {
            "transaction_id": self.maybe(
                self.choice(["t0", *[f"t{self.randrange(30)}"] * 2])
            ),
            "customer_id": self.fact_owner(),
            "amount": self.choice([12, 0.125, -0.125, 1e30, None]),
        }
        invalid_timestamps = [str(event_time), "2024-02-30T00:00:00"]
        event = {
            "event_id": self.maybe(
                self.choice(["e0", *[f"e{self.randrange(150)}"] * 2])
            ),
            "event_type": self.choice(
                ["test_drive", "email_sent"] * 4 + ["TEST_DRIVE", None]
            ),
            "occurred_at": self.choice(
                [event_time.isoformat()] * 12 + invalid_timestamps
            ),
            "data": data,
        }
        payload = json.dumps(event)
        return {
            "delivery_id": delivery_id,
            "received_at": event_time + timedelta(hours=self.choice([0, 2, 2, 3, 900])),
            "payload": self.choice(
                [payload] * 20 + [payload[:-1], f"[{payload}]", "{}", None]
            ),
        }
