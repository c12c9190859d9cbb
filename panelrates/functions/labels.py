"""Label maps and chart constants of the threatened-species analysis.

The values below are the label conventions of the raw inputs and of the chart
tables; they are plain data so that a caller can pass different maps.
"""

from __future__ import annotations

# Raw taxon-group labels of the count feed and their short names.
SERIES_LABELS: dict[str, str] = {
    "Threatened taxa: Vertebrates (count)": "Vertebrates",
    "Threatened taxa: Invertebrates (count)": "Invertebrates",
    "Threatened taxa: Plants (count)": "Plants",
    "Threatened taxa: Total (count)": "Total",
}

# Indicator labels of the area-indicator extract and the measure each one fills.
INDICATOR_LABELS: dict[str, str] = {
    "Population, all persons": "population",
    "Area, land and water (km2)": "area",
    "Persons per km2 of land": "density",
}

# The measures produced by the dimension pivot, in output order.
MEASURES: tuple[str, ...] = ("population", "area", "density")

# Chart colour of each region; any other region is drawn in DEFAULT_COLOUR.
REGION_COLOURS: dict[str, str] = {
    "Austral": "#2E86AB",
    "Boreal": "#D1495B",
    "Centra": "#EDAE49",
    "Orient": "#66A182",
    "Pelagia": "#5B3E96",
}
DEFAULT_COLOUR = "#7F7F7F"

# Cohort chart: the highlighted area and its grey peers.
FOCUS_COLOUR = "#B03A2E"
PEER_COLOUR = "#B0B0B0"

# Rates are counts per this many km2 of reporting area.
RATE_SCALE = 100000

# Year axis of the saved charts: inclusive limits and tick years.
YEAR_LIMITS: tuple[int, int] = (2004, 2022)
TICK_YEARS: tuple[int, ...] = (2004, 2010, 2015, 2020)

# Series label that marks provider-supplied totals, dropped from the panel.
TOTAL_PATTERN = "Total"

# Bar-group width of side-by-side bars (the usual plotting default).
DODGE_WIDTH = 0.9
