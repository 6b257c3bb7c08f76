"""Small synthetic tables that are far dirtier than real data, including corrupted messages.

Values are sampled from short lists that cover every boundary, so ties and edge cases are common.
One hot key accounts for a third of each table's rows, and one row per feed is heavily duplicated.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from comptoir.domain.values import CATEGORIES, SENSOR_TYPES
from tests.builders import line

TICK = timedelta(microseconds=1)
STORE_IDS = [1, 2, 0, -3, 2**40]
PRODUCT_IDS = [1, 2, 3, 4, 5, 10, 0, -5, 2**40]
CUSTOMER_IDS = [1, 0, -7, 2**53 + 1, *range(10, 40)]
DEVICE_IDS = [1, 2, 3, 4, 0, 2**33]
UNKNOWN_ID = 999

# Chosen so that event bursts span midnight, a DST transition and the period boundaries.
BURST_START_TIMES = [
    datetime(2023, 12, 31, 23),
    datetime(2024, 1, 31, 23),
    datetime(2024, 2, 16, 12),
    datetime(2024, 2, 16, 18),
    datetime(2024, 2, 17, 14),
    datetime(2024, 3, 3, 23),
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 3, 31, 23),
]
LAGS = [
    timedelta(minutes=m)
    for m in (0, 0, 0, 1, 1, 4, 5, 9, 10, 10, 10, 60, 70, 1440, 3000)
]
LAGS += [-TICK, timedelta(minutes=10) + TICK]
PRICES = ["5.99", "10.00", "10.00", "10.00", "12.50", "20.00", "999.99"]
EDGE_CASE_PRICES = ["5.98", "1000.00", "0.00", "-3.00", None]
NAMES = [
    *(
        "Durand",
        " DURAND ",
        "éTÉ  sous-VIDE",
        "D'Azil",
        'dit "Zu"',
        'L\'An "fils"',
        "a\\n",
    ),
    *(
        "x\ty\r\n",
        "De\xa0Lys",
        "Fleur 🌿",
        "{a}: 2, 'name': b",
        "None",
        "ｚ",
        "",
        "  ",
        None,
    ),
]
EMAILS = [
    "a@x.test",
    " A@X.test",
    "b@x.test",
    "c@x.test",
    "é@x.test",
    "É@x.test",
    "none",
    "",
    None,
]
INVALID_PAYLOADS = [None, b"", b"null", b"[]", b"ping", b"\xff\xfe{}", b"{}"]


class _DirtyDataGenerator(random.Random):
    def key(self, ids: list[int]) -> int | None:
        return ids[0] if self.random() < 1 / 3 else self.mostly(ids, [UNKNOWN_ID, None])

    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.1 else common_values)

    def times(self) -> tuple[datetime | None, datetime]:
        event_time = self.choice(BURST_START_TIMES) + timedelta(
            minutes=10 * self.randrange(13)
        )
        event_time += self.mostly(
            [timedelta(0)], [TICK, -TICK, timedelta(milliseconds=250)]
        )
        return self.mostly(
            [event_time], [None, event_time, datetime(2000, 1, 1)]
        ), event_time + self.choice(LAGS)

    def quantity(self) -> int | None:
        return self.mostly([1, 2, 3], [0, -1, 4, None])

    def payment(self) -> str | None:
        return self.mostly(["CB", "CB", "ESPECE"], ["cb", "CB ", "", None])

    def sale(self) -> dict:
        line_items = [
            self.mostly(
                [line(self.key(PRODUCT_IDS), self.quantity(), price)], [None, line(2)]
            )
            for price in (
                self.mostly(PRICES, EDGE_CASE_PRICES) for _ in range(self.randrange(7))
            )
        ]
        total = sum(
            (item["quantite"] or 0) * (item["prix_unitaire"] or 0)
            for item in line_items
            if item
        )
        event_time, received_at = self.times()
        return {
            "client_id": self.key(CUSTOMER_IDS[:12]),
            "magasin_id": self.key(STORE_IDS),
            "date_achat": event_time,
            "montant_total": self.mostly(
                [Decimal(total)], [None, total + Decimal("0.01")]
            ),
            "mode_paiement": self.payment(),
            "details": self.mostly([line_items], [None, line_items]),
            "metadata": self.mostly(
                [{"source": "till", "timestamp": Decimal("17.5")}], [None]
            ),
            "received_at": received_at,
        }

    def reading(self) -> dict:
        event_time, received_at = self.times()
        return {
            "capteur_id": self.key(DEVICE_IDS[:-1]),
            "produit_id": self.key(PRODUCT_IDS[:6]),
            "magasin_id": self.key(STORE_IDS),
            "niveau_stock": self.mostly([0, 0, 0, 9, 10, 50, 100], [-1, 101, None]),
            "event_time": event_time,
            "received_at": received_at,
        }

    def head_count(self) -> dict:
        event_time, received_at = self.times()
        return {
            "camera_id": self.key(DEVICE_IDS[:-1]),
            "nombre_clients": self.mostly(range(16), [-1, 16, None]),
            "event_time": event_time,
            "received_at": received_at,
        }

    def contact(self) -> dict:
        return {
            "client_id": self.choice(
                [self.key(CUSTOMER_IDS), self.key(CUSTOMER_IDS), None]
            ),
            "email": self.choice(EMAILS),
            "name": self.choice(NAMES),
        }

    def message(self) -> dict:
        topic, event = self.choice(
            [
                ("transactions", self.sale()),
                (
                    "stock-events",
                    {"type": self.mostly(["stock_update"], ["x"])} | self.reading(),
                ),
                ("frequentation-events", {"type": "frequentation"} | self.head_count()),
                (
                    "client-topic",
                    self.contact() | {"received_at": self.choice(BURST_START_TIMES)},
                ),
            ]
        )
        received_at = event.pop("received_at")
        if "event_time" in event:
            event["timestamp"] = event.pop("event_time")
        payload = (
            repr(event)
            if topic == "client-topic"
            else json.dumps(event, default=_to_json_value)
        )
        wrong_type_payload = payload.replace('_id": 1,', '_id": "1",')
        return {
            "topic": self.mostly(
                [topic], [topic, topic, "", "essai/é", "2024", "Transactions"]
            ),
            "msg_key": self.choice([None, b"1", b"1", b"", b"\xff"]),
            "msg_value": self.mostly(
                [payload.encode()],
                [
                    *INVALID_PAYLOADS,
                    *[payload[:-1].encode(), wrong_type_payload.encode()] * 3,
                ],
            ),
            "received_at": received_at,
        }

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        ids = self.sample([*range(-5, 3 * len(rows)), 2**45], len(rows))
        return [row | {id_column: row_id} for row, row_id in zip(rows, ids)]

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
        return self.sample(rows, len(rows))


def _to_json_value(value: datetime | Decimal) -> str | float:
    return value.isoformat() if isinstance(value, datetime) else float(value)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    birth_dates = [
        date(1943, 3, 31),
        date(1943, 4, 1),
        date(1984, 2, 29),
        date(1994, 3, 31),
        None,
    ]
    birth_dates += [
        date(2006, 3, 31),
        date(2006, 4, 1),
        date(2024, 3, 31),
        date(2024, 4, 1),
    ]
    signup_times = [
        *BURST_START_TIMES,
        datetime(2022, 3, 31),
        datetime(2022, 3, 31) - TICK,
        None,
    ]
    locations = [
        "Rayon 1",
        "Rayon 20",
        "Rayon 21",
        "Rayon 07",
        "r 00 b 3",
        "Réserve",
        None,
    ]
    tickets = generator.numbered("ticket_id", [generator.sale() for _ in range(80)])
    return {
        "magasin": [
            {
                "magasin_id": store_id,
                "nom": generator.choice(["Centre", None]),
                "ville": generator.choice(NAMES),
                "region": generator.choice(["Nord", "Sud", None]),
            }
            for store_id in [*STORE_IDS, 77]
        ],
        "produit": [
            {
                "produit_id": product_id,
                "nom": generator.choice(NAMES),
                "categorie": generator.mostly(
                    CATEGORIES[:3], ["sport", "E\u0301lectronique", None]
                ),
                "prix": (price := generator.mostly(PRICES, EDGE_CASE_PRICES))
                and Decimal(price),
                "stock": generator.mostly([0, 1, 1, 50, 100], [-1, 101, None]),
            }
            for product_id in [*PRODUCT_IDS, *range(20, 50)]
        ],
        "client": [
            {
                "client_id": customer_id,
                "nom": generator.choice([*NAMES, *NAMES[:2] * 8]),
                "prenom": generator.choice(["Zoé", "ZOÉ ", "", None]),
                "email": generator.choice([*EMAILS, *[None] * 6]),
                "date_naissance": generator.choice(birth_dates),
                "sexe": generator.mostly(["H", "F", "AUTRE"], ["h", None]),
                "ville": generator.choice(["Lys", None]),
                "date_inscription": generator.choice(signup_times),
            }
            for customer_id in CUSTOMER_IDS
        ],
        "capteur": [
            {
                "capteur_id": sensor_id,
                "type_capteur": generator.choice([*SENSOR_TYPES, "Balance", None]),
                "emplacement": location,
            }
            for sensor_id, location in zip([*DEVICE_IDS, 9], locations)
        ],
        "camera": [
            {"camera_id": camera_id, "magasin_id": store_id}
            for camera_id, store_id in zip(DEVICE_IDS, [1, 1, 2, None, UNKNOWN_ID, 2])
        ],
        "contact": generator.repeated([generator.contact() for _ in range(150)] + [{}]),
        "ticket": tickets,
        "ticket_ligne": generator.repeated(
            [
                {
                    "ticket_id": ticket["ticket_id"],
                    "line_no": line_no,
                    "produit_id": generator.key(PRODUCT_IDS),
                    "quantite": generator.quantity(),
                }
                for ticket in [*tickets, {"ticket_id": -UNKNOWN_ID}]
                for line_no in generator.sample(range(-1, 12), generator.randrange(6))
            ]
        ),
        "vente": generator.numbered(
            "sale_id", generator.repeated([generator.sale() for _ in range(500)])
        ),
        "releve_stock": generator.repeated(
            generator.numbered("reading_id", [generator.reading() for _ in range(500)])
        ),
        "frequentation": generator.repeated(
            generator.numbered(
                "reading_id", [generator.head_count() for _ in range(400)]
            )
        ),
        "bus_message": generator.repeated(
            generator.numbered("message_id", [generator.message() for _ in range(600)])
        ),
    }
