"""Defaults of the forecasting workload, kept in one place.

Every function takes these as arguments; the values here are only the
defaults a caller gets when it passes nothing.
"""

from __future__ import annotations

import datetime as dt

# Zones of this state take part in the spatial join.
STATE_CODE = "NY"

# Weather station whose daily readings become features (the city-centre station).
STATION_ID = "USW00077001"

# Daily weather elements used as features, in the column order of the model table.
WEATHER_ELEMENTS = ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]

# Each modelled year covers January to March.
PERIOD_FIRST_MONTH = 1
PERIOD_END_MONTH = 4  # exclusive

TRAIN_YEAR = 2015
TEST_YEAR = 2016

# All history at hand, for tables that aren't tied to one year's months (end exclusive).
SPAN_START = dt.date(2015, 1, 1)
SPAN_END = dt.date(2016, 4, 1)

# Row offsets of the lag features: one day, one week and two weeks of hourly rows.
LAGS = {"lag_1d_cnt": 24, "lag_7d_cnt": 168, "lag_14d_cnt": 336}

# Trailing frames of the rolling features, in rows before the current one.  The
# names are historical: the "14d" pair spans 7 days and the "21d" pair 14 days.
ROLLING = {
    "avg_14d_cnt": ("mean", 168),
    "avg_21d_cnt": ("mean", 336),
    "std_14d_cnt": ("std", 168),
    "std_21d_cnt": ("std", 336),
}

# Grid cell edge, in degrees, used to index polygons for the spatial join.
CELL_SIZE = 0.01

# Random forest defaults: 20 trees, every feature at each split.
FOREST_TREES = 20
FOREST_MAX_DEPTH = 12
FOREST_MAX_BINS = 256
FOREST_SEED = 42
