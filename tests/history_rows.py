"""Small invented history tables for the tests."""

from __future__ import annotations

import datetime as dt

from carteira.schemas import HISTORY_SCHEMA

LOADED = dt.datetime(2025, 3, 10, 21, 0, tzinfo=dt.timezone.utc)


def history_df(spark, rows, index_code="IBOV"):
    """rows: (Data, ticker, company, Setor, quantity); the other columns are filled in."""
    out = []
    for data, ticker, company, setor, qty in rows:
        try:
            day = dt.datetime.strptime(data, "%d-%m-%Y").date()
        except (TypeError, ValueError):
            day = dt.date(2025, 3, 10)
        out.append((index_code, day, ticker, company, "ON NM", qty, 1.0, data, setor, 1.0, 1.0,
                    f"raw/{index_code}/{day:%d-%m-%Y}.parquet", LOADED))
    return spark.createDataFrame(out, HISTORY_SCHEMA)


# Invented rows pinning the refine's rules: "28-02-2025" sorts after both March
# dates as text but is older; ALFA has two share classes; BETA needs 64 bits and
# falls; IGUAL is unchanged and NOVA new (both 0); MUDA changed sector and SAIU
# left; VOLTA skipped the previous date; NULO has a null quantity and SEMSETOR a
# null sector; RUIM carries an impossible date.
GOLDEN = [
    ("28-02-2025", "ALFA3", "ALFA", "Energia", 1),
    ("28-02-2025", "VOLT3", "VOLTA", "Varejo", 70),
    ("07-03-2025", "ALFA3", "ALFA", "Energia", 100),
    ("07-03-2025", "ALFA4", "ALFA", "Energia", 50),
    ("07-03-2025", "BETA3", "BETA S/A", "Bancos", 5000000000),
    ("07-03-2025", "IGUA3", "IGUAL", "Bancos", 60),
    ("07-03-2025", "MUDA3", "MUDA", "Varejo", 40),
    ("07-03-2025", "NULO3", "NULO", "Bancos", 20),
    ("07-03-2025", "SAIU3", "SAIU", "Varejo", 30),
    ("07-03-2025", "SEMS3", "SEMSETOR", None, 10),
    ("10-03-2025", "ALFA3", "ALFA", "Energia", 120),
    ("10-03-2025", "ALFA4", "ALFA", "Energia", 55),
    ("10-03-2025", "BETA3", "BETA S/A", "Bancos", 4000000000),
    ("10-03-2025", "IGUA3", "IGUAL", "Bancos", 60),
    ("10-03-2025", "MUDA3", "MUDA", "Energia", 45),
    ("10-03-2025", "NOVA3", "NOVA", "Saúde", 80),
    ("10-03-2025", "NULO3", "NULO", "Bancos", None),
    ("10-03-2025", "SEMS3", "SEMSETOR", None, 15),
    ("10-03-2025", "VOLT3", "VOLTA", "Varejo", 90),
    ("31-04-2025", "RUIM3", "RUIM", "Bancos", 999),
]

GOLDEN_DELTA = {
    ("IBOV", "ALFA", "Energia", "10-03-2025", 175, 150, 25),
    ("IBOV", "BETA S/A", "Bancos", "10-03-2025", 4000000000, 5000000000, -1000000000),
    ("IBOV", "IGUAL", "Bancos", "10-03-2025", 60, 60, 0),
    ("IBOV", "MUDA", "Energia", "10-03-2025", 45, None, 0),
    ("IBOV", "NOVA", "Saúde", "10-03-2025", 80, None, 0),
    ("IBOV", "NULO", "Bancos", "10-03-2025", None, 20, None),
    ("IBOV", "SEMSETOR", None, "10-03-2025", 15, None, 0),
    ("IBOV", "VOLTA", "Varejo", "10-03-2025", 90, None, 0),
}
