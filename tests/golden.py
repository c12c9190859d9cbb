"""A hand-sized panel with planted dirty rows; every name and number is made up for the tests."""

from __future__ import annotations

from datetime import datetime

from panelrates.sources.readers import Inputs
from panelrates.sources.schemas import COUNTRY_CODES, COUNTRY_INDICATORS, THREAT_COUNTS

V = "Threatened taxa: Vertebrates (count)"
I = "Threatened taxa: Invertebrates (count)"
P = "Threatened taxa: Plants (count)"
T = "Threatened taxa: Total (count)"
POP = "Population, all persons"
AREA = "Area, land and water (km2)"
DENS = "Persons per km2 of land"


def _ts(year: int) -> datetime:
    return datetime(year, 6, 1, 12, 0, 0)


COUNTS = [
    (1, "Alfa", 2004, V, 10, None, "s", _ts(2005)),
    (1, "Alfa", 2004, I, 4, None, "s", _ts(2005)),
    (1, "Alfa", 2004, P, 6, 'revised, "late"', "s", _ts(2005)),
    (1, "Alfa", 2004, T, 20, None, "s", _ts(2005)),
    (1, "Alfa", 2022, V, 19, None, "s", _ts(2023)),
    (2, "Bravo", 2004, V, 20, None, "s", _ts(2005)),
    (2, "Bravo", 2022, V, 21, None, "s", _ts(2023)),
    (2, "Bravo", 2022, "Fungi", 2, None, "s", _ts(2023)),
    (3, "Charlie", 2003, P, 1, None, "s", _ts(2004)),
    (3, "Charlie", 2004, P, 5, None, "s", _ts(2005)),
    (3, "Charlie", 2010, P, None, None, "s", _ts(2011)),
    (3, "Charlie", 2010, V, 3, None, "s", _ts(2020)),
    (4, "Delta", 2004, V, 100, None, "s", _ts(2005)),
    (5, "Echo", 2022, V, 7, None, "s", _ts(2023)),
    (6, "Foxtrot", 2022, V, 1, None, "s", _ts(2023)),
    (7, "Golf", 2004, V, 100, None, "s", _ts(2005)),
    (8, "Hotel", 2004, T, 9, None, "s", _ts(2005)),
    (99, "Zulu", 2004, V, 100, None, "s", _ts(2005)),
]

CODES = [
    ("Alfa", "ALF", "North", "Alfa", 1),
    ("Bravo, The", "BRV", "North", "Bravó", 2),
    ("Charlie", "CHA", "South", "Charlie", 3),
    ("Delta", "DEL", "South", "Delta", 4),
    ("Echo", "ECH", "East", "Echo", 5),
    ("Foxtrot", "FOX", "East", "Foxtrot", 6),
    ("Golf", "GOL", "South", "Golf", 7),
    ("Hotel", "HOT", "North", "Hotel", 8),
]


def _ind(name, code, series, value):
    return (name, code, series, "X", None, value, None)


INDICATORS = [
    _ind("Alfa", "ALF", POP, "1000"),
    _ind("Alfa", "ALF", POP, "1000"),
    _ind("Alfa", "ALF", AREA, "95000"),
    _ind("Alfa", "ALF", DENS, "0,01"),
    _ind("Bravo, The", "BRV", POP, "3000"),
    _ind("Bravo, The", "BRV", AREA, "105000"),
    _ind("Charlie", "CHA", POP, "500"),
    _ind("Charlie", "CHA", AREA, "100000,0"),
    _ind("Delta", "DEL", POP, ".."),
    _ind("Delta", "DEL", AREA, "7000"),
    _ind("Echo", "ECH", POP, "200"),
    _ind("Echo", "ECH", AREA, ".."),
    _ind("Foxtrot", "FOX", POP, "300"),
    _ind("Foxtrot", "FOX", AREA, "62,5"),
    _ind("Golf Rep.", "GOL", POP, "900"),
    _ind("Golf Rep.", "GOL", AREA, "4000"),
    _ind("Hotel", "HOT", POP, "50"),
    _ind("Hotel", "HOT", AREA, "999"),
    _ind("World", "WLD", POP, "9999"),
    (None, None, None, None, None, None, None),
]


def golden_inputs(spark, counts=COUNTS, codes=CODES, indicators=INDICATORS) -> Inputs:
    return Inputs(
        counts=spark.createDataFrame(counts, THREAT_COUNTS),
        codes=spark.createDataFrame(codes, COUNTRY_CODES),
        indicators=spark.createDataFrame(indicators, COUNTRY_INDICATORS),
    )
