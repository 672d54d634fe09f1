"""A small invented panel for unit tests.

Five members of one area and its published aggregate, two indicators with
opposite directions, three periods with a deliberate gap (2015-2023 absent).
All codes, names and numbers are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

ENTITY_SCHEMA = "entity string, entity_name string, is_member boolean, is_aggregate boolean, area string"
INDICATOR_SCHEMA = ("indicator string, indicator_name string, unit string, short_unit string, "
                    "gap_unit string, label string, higher_is_better boolean, dataset string, "
                    "breakdown_code string, unit_code string")
VALUE_SCHEMA = "entity string, period int, indicator string, value decimal(12,3)"
REQUEST_SCHEMA = ("request_id bigint, focus string, start_period int, end_period int, "
                  "indicator string, top_k int, requested_at timestamp")

ENTITIES = [
    ("PL", "Poland", True, False, "EU"),
    ("DE", "Germany", True, False, "EU"),
    ("SE", "Sweden", True, False, "EU"),
    ("MT", "Malta", True, False, "EU"),
    ("CZ", "Czechia", True, False, "EU"),
    ("EU27_2020", "European Union", False, True, "EU"),
]

INDICATORS = [
    ("GHG_PC", "Greenhouse gas emissions per capita", "tonnes per capita", "t/cap", "t/cap",
     '"GHG per capita"', False, "sdg_13_10", "TOTX4_MEMO", "T_HAB"),
    ("REN_SHARE", "Share of renewable energy", "percent", "%", "p.p.", None, True,
     "nrg_ind_ren", "REN", "PC"),
]

# entity -> (GHG_PC 2013, 2014, 2024), (REN_SHARE 2013, 2014, 2024); None is missing.
CELLS = {
    "PL": ((10, 9.5, 9), (10, 12, 16)),
    "DE": ((12, None, 9), (14, 15, 22)),
    "SE": ((6, 5, 4), (50, 52, None)),
    "MT": ((None, 7, 3.5), (0, 4, 16)),
    "CZ": ((13, 12, 11), (None, None, None)),
    "EU27_2020": ((9, 8.5, 7), None),
}
PERIODS = (2013, 2014, 2024)


def _dec(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.001"))


def values_rows():
    rows = []
    for entity, (ghg, ren) in CELLS.items():
        for series, code in ((ghg, "GHG_PC"), (ren, "REN_SHARE")):
            if series is None:
                continue
            for period, v in zip(PERIODS, series):
                rows.append((entity, period, code, _dec(v)))
    return rows


def frames(spark, values=None, entities=None, indicators=None):
    e = spark.createDataFrame(entities or ENTITIES, ENTITY_SCHEMA)
    i = spark.createDataFrame(indicators or INDICATORS, INDICATOR_SCHEMA)
    v = spark.createDataFrame(values if values is not None else values_rows(), VALUE_SCHEMA)
    return v, e, i


def requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)
