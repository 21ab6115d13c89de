"""Write small hand-made lab tables to a folder, for tests.

Every row here is made up for the tests; missing tables are written empty.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from labtally.sources.schemas import LAB_SCHEMAS

STANDARD_TABS = [
    (1, "all", "All", None), (2, "crown-bridge", "Crown & Bridge", "Crown & Bridge"),
    (3, "implant", "Implant", "Implant"), (4, "full-arch", "Full Arch", "Full Arch"),
    (5, "high-esthetics", "High Esthetics", "High Esthetics"),
    (6, "digital-product", "Printed Product", "Printed Product"),
    (7, "analog-dentures", "Analog Denture", "Analog Denture"), (8, "hardware", "Hardware", "Hardware"),
    (9, "samples", "Samples", "Samples"), (10, "other", "Other", None),
]

D = dt.date(2026, 5, 4)
E = dt.date(2026, 4, 30)
T0 = dt.datetime(2026, 5, 5, 8, 0, 0)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_lab(spark, root: str, **tables) -> str:
    tables.setdefault("tabs", STANDARD_TABS)
    for name, schema in LAB_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def ship(date, l1, l2, case, account, shipped, on_time, tat, remake, fault):
    return (date, l1, l2, case, account, shipped, on_time, tat, remake, fault, T0)


CB = ("Restorative", "Crown & Bridge")
NG = ("Removable", "Nightguard")

SHIPMENTS = [
    ship(D, *CB, "C1", "A1", True, True, 3, False, None),
    ship(D, *CB, "C1", "A1", True, False, None, False, None),      # any row on time counts
    ship(D, *CB, "C2", "A1", True, None, 5, True, "Lab Fault"),    # NULL on-time flag
    ship(D, *CB, "C3", " A2", True, True, 20, False, None),        # University, padded key
    ship(D, *CB, "C4", None, True, True, 4, True, "lab error"),    # NULL account, substring fault
    ship(D, *CB, "C5", "A9", False, True, None, True, "Doctor"),   # not shipped, unknown account
    ship(D, *CB, "", "A1", True, True, None, False, None),         # blank case
    ship(D, "Restorative", "", "C6", "A1", True, True, 1, False, None),  # blank L2
    ship(dt.date(2024, 3, 31), *CB, "C7", "A1", True, True, 2, False, None),  # before the floor
    ship(D, *NG, "C8", "A1", True, False, 2, False, None),         # two TAT rows
    ship(D, *NG, "C8", "A1", True, False, 6, False, None),
]

ACCOUNTS = [("A1", "Practice One", "Private", T0), ("A2 ", "Clinic Two", " UNIVERSITY ", T0),
            ("A2", "Clinic Two", "University", T0), (None, "Unnamed", "University", T0)]

CASES = [("C1", "A1", "Digital", E, T0), ("C1", "A1", "Digital", E, T0), ("C2", "A1", "Analog", E, T0),
         ("C2", "A1", "Digital", E, T0), ("C3", "A2", "Digital", E, T0), ("C8", "A1", "Analog", E, T0)]
