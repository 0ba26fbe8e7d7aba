"""Sample feeds small enough to verify by hand. Each sale exercises one load rule."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.building import write_files

SALES_CSV = """\
date,warehouse_id,warehouse_name,product_id,product_name,units_sold,revenue
2025-12-31,1,North,1,Kettle,10,100.00
2025-12-31,1,North,2,Lamp,5,250.00
2025-12-31,2,Pier,1,Kettle,4,40.00
2026-01-02,1,North,1,Kettle,7,70.00
2026-01-02,1,North,2,Lamp,2,100.00
2026-01-02,2,Pier,1,Kettle,3,30.00
2026-01-02,2,Pier,2,Lamp,1,50.00
"""
ENERGY_CSV = """\
report_date,location,city,energy_kwh,solar_pct,notes
31/12/2025,North,Tacoma,100.01,10.0,
31/12/2025,Pier,Mobile,50.0,0.0,"meter checked, ok"
02/01/2026,North,Tacoma,200.0,12.5,
01/02/2026,Pier,Mobile,999.0,3.0,
"""
NEGATIVE_WASTE = "20251231,North,Kettle,Kitchen,-3.0,99.0\n"
WASTE_CSV = f"""\
trans_date,wh_name,prod_name,category,waste_kg,co2_kg
{NEGATIVE_WASTE}\
20251231,North,Lamp,Lighting,2.0,
20251231,Pier,Kettle,Kitchen,0.0,1.0
20260102,North,Kettle,Kitchen,4.0,NA
20260102,North,Lamp,Lighting,,8.0
20260102,Pier,Kettle,Kitchen,5.0,2.0
20260103,North,Kettle,Kitchen,1.0,4.0
20260103,Pier,Kettle,Kitchen,1.0,9.0
"""
# Pier is missing from the site lookup.
SITES = [("North", "Tacoma", "West")]

DECEMBER = date(2025, 12, 31)
JANUARY = date(2026, 1, 2)

# Expected fact rows: (date, location, product, units, revenue, CO2, energy, waste).
FACTS = [
    # The sale is loaded even though its waste record is rejected.
    (DECEMBER, 1, 1, 10, 100, 0, Decimal("20.002"), 0),
    # A category with no CO2 values has no median to impute.
    (DECEMBER, 1, 2, 5, 250, 0, Decimal("20.002"), 2),
    # Zero waste is valid, and a site's only product is still allocated a fifth of the energy.
    (DECEMBER, 2, 1, 4, 40, 1, 10, 0),
    # CO2 is imputed as the median of 1, 2, 4 and 9, computed after filtering but before the join.
    (JANUARY, 1, 1, 7, 70, 3, 40, 4),
    # A waste record with a null weight is dropped, including its CO2 value.
    (JANUARY, 1, 2, 2, 100, 0, 40, 0),
    # 01/02/2026 parses as 1 February, so no energy record matches.
    (JANUARY, 2, 1, 3, 30, 2, 0, 5),
    (JANUARY, 2, 2, 1, 50, 0, 0, 0),
]
KNOWN_SITE_FACTS = [fact for fact in FACTS if fact[1] == 1]


def write_feed_files(
    directory: Path,
    sales: str = SALES_CSV,
    energy: str = ENERGY_CSV,
    waste: str = WASTE_CSV,
) -> str:
    return write_files(
        directory, {"sales/a.csv": sales, "energy/a.csv": energy, "waste/a.csv": waste}
    )
