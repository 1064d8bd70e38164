"""Column names and labels shared across the service."""

# Label of the total row that reporting offices append after their regional rows.
TOTAL_LABEL = "India"

# The former and current names of a renamed region.
RENAMED_REGION = ("Orissa", "Odisha")

# Cumulative count columns, in order of precedence for ranking duplicate reports.
COUNT_MEASURES = ["confirmed", "recovered", "deaths"]

# Maps each cumulative count to its daily change column.
CHANGE_COLUMN_BY_COUNT = {
    "confirmed": "new_cases",
    "deaths": "new_deaths",
    "recovered": "new_recovered",
}

# Maps each rate to its numerator. The denominator is always confirmed cases.
RATE_NUMERATORS = {"recovery_rate": "recovered", "death_rate": "deaths"}

REGION_DAY_KEYS = ["region", "report_date"]
REPORT_COLUMNS = ["row_id", *REGION_DAY_KEYS, *COUNT_MEASURES]
