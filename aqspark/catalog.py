"""Domain constants: the parameter catalogue, WHO limits and risk bands."""

from __future__ import annotations

#: Parameters the poller keeps (exact, case-sensitive match on the sensor's
#: parameter name).
ALLOWED_PARAMETERS = (
    "pm25", "pm10", "pm1", "pm4", "no2", "no", "nox", "o3", "so2", "co",
    "co2", "bc", "temperature", "humidity",
)

#: Display names of the catalogued parameters; any other parameter is shown
#: as its own code.
DISPLAY_NAMES = {
    "pm25": "PM2.5",
    "pm10": "PM10",
    "pm1": "PM1",
    "pm4": "PM4",
    "no2": "Nitrogen Dioxide",
    "no": "Nitric Oxide",
    "nox": "Nitrogen Oxides",
    "o3": "Ozone",
    "so2": "Sulfur Dioxide",
    "co": "Carbon Monoxide",
    "co2": "Carbon Dioxide",
    "bc": "Black Carbon",
    "temperature": "Temperature",
    "humidity": "Humidity",
}

#: Categories of the catalogued parameters; anything else is ``Other``.
CATEGORIES = {
    "pm25": "Particulate Matter",
    "pm10": "Particulate Matter",
    "pm1": "Particulate Matter",
    "pm4": "Particulate Matter",
    "no2": "Nitrogen Compounds",
    "no": "Nitrogen Compounds",
    "nox": "Nitrogen Compounds",
    "o3": "Ozone",
    "so2": "Sulfur Compounds",
    "co": "Carbon Compounds",
    "co2": "Carbon Compounds",
    "bc": "Black Carbon",
    "temperature": "Meteorological",
    "humidity": "Meteorological",
}
OTHER_CATEGORY = "Other"

#: WHO guideline limits in µg/m³; other parameters have none.
WHO_THRESHOLDS = {
    "pm25": 15.0,
    "pm10": 45.0,
    "no2": 25.0,
    "o3": 60.0,
    "so2": 40.0,
}

#: Molar masses of the gases in g/mol, to convert mixing ratios.
MOLAR_MASSES = {
    "no2": 46.0055,
    "nox": 46.0055,
    "no": 30.006,
    "o3": 47.998,
    "so2": 64.066,
    "co": 28.010,
    "co2": 44.010,
}

#: Litres that a mole of gas fills at 25 °C and 1 atm.
MOLAR_VOLUME = 24.45

#: The unit of the WHO limits, in both spellings of its first letter.
MICROGRAMS = ("\u00b5g/m³", "\u03bcg/m³")

#: Parameters that are measured but are not pollutants.
NON_POLLUTANTS = ("temperature", "humidity")

#: PM2.5 health-risk bands on the daily mean: (upper bound inclusive, score,
#: label); above the last bound the score is 6, Hazardous.
RISK_BANDS = (
    (15.0, 1, "Good"),
    (35.0, 2, "Moderate"),
    (55.0, 3, "Unhealthy for Sensitive Groups"),
    (150.0, 4, "Unhealthy"),
    (250.0, 5, "Very Unhealthy"),
)
TOP_RISK = (6, "Hazardous")

#: Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_008.8

#: Poller defaults: search radius, stations kept per city, reading lookback.
STATION_RADIUS_M = 25_000.0
STATIONS_PER_CITY = 10
LOOKBACK_HOURS = 20

#: The parameter whose daily mean drives the risk bands and league table.
PM25 = "pm25"
TEMPERATURE = "temperature"
