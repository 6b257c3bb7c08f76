"""Domain constants shared across the retail chain's systems. All ranges are inclusive."""

from datetime import date
from decimal import Decimal

# Allowed values for the reference tables.
CATEGORIES = (
    "Électronique",
    "Vêtements",
    "Alimentation",
    "Maison",
    "Sport",
    "Beauté",
    "Livres",
    "Jouets",
)
SEXES = ("H", "F", "AUTRE")
SENSOR_TYPES = (
    "Stock RFID",
    "Compteur clients",
    "Capteur température",
    "Détecteur mouvement",
)
AISLES = tuple(f"Rayon {number}" for number in range(1, 21))
PRICE_RANGE = (Decimal("5.99"), Decimal("999.99"))
STOCK_RANGE = (0, 100)
AGE_RANGE = (18, 80)
SIGNUP_YEARS = 2

# Allowed values for events, with the expected share of sales for each payment mode.
PAYMENT_SHARES = {"CB": 0.6, "ESPECE": 0.2, "VIREMENT": 0.2}
LINE_COUNT_RANGE = (1, 5)
QUANTITY_RANGE = (1, 3)
HEAD_COUNT_RANGE = (0, 15)

# Composite key for a shelf: one product in one store.
SHELF_KEY = ("magasin_id", "produit_id")

# Default reporting period.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 3, 31)

# Default seed for deterministic random values.
SEED = 42
