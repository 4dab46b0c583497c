"""Column layout, null tokens, scope and descriptions of the campaign tables.

The cleaned campaign table ("projects") has sixteen flat columns, one row per
campaign id.  Everything upstream of the cast is text, exactly as a CSV reader
returns it without type inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns shared by every export layout, in table order.
SHARED_COLUMNS = [
    "id", "name", "category", "main_category", "currency", "deadline", "goal",
    "launched", "pledged", "state", "backers", "country", "usd_pledged",
]

# Aligned USD columns that only the newer layout carries.
ALIGNED_USD_COLUMNS = ["usd_goal_real", "usd_pledged_real"]

# Column order of the cleaned table.
PROJECT_COLUMNS = SHARED_COLUMNS + ["snapshot_year"] + ALIGNED_USD_COLUMNS

TEXT_COLUMNS = ["name", "category", "main_category", "currency", "state", "country"]
TIMESTAMP_COLUMNS = ["launched", "deadline"]
DOUBLE_COLUMNS = ["goal", "pledged", "backers", "usd_pledged", "usd_goal_real", "usd_pledged_real"]
NUMERIC_COLUMNS = [
    "id", "goal", "pledged", "backers", "usd_pledged", "snapshot_year",
    "usd_goal_real", "usd_pledged_real",
]

PROJECTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("deadline", T.TimestampNTZType()),
    T.StructField("goal", T.DoubleType()),
    T.StructField("launched", T.TimestampNTZType()),
    T.StructField("pledged", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("backers", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("usd_pledged", T.DoubleType()),
    T.StructField("snapshot_year", T.LongType()),
    T.StructField("usd_goal_real", T.DoubleType()),
    T.StructField("usd_pledged_real", T.DoubleType()),
])

# Cell texts that a CSV reader treats as missing (the pandas default NA set),
# matched exactly, without trimming.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Analysis scope: finished campaigns of US creators in US dollars.
FINISHED_STATES = ["successful", "failed"]
SUCCESS_STATE = "successful"
SCOPE_COUNTRY = "US"
SCOPE_CURRENCY = "USD"
SCOPE_TEXT = f"country={SCOPE_COUNTRY}, currency={SCOPE_CURRENCY}"
DEDUPE_RULE = "One row per id: later snapshot_year first, then smallest remaining values in column order."
SUMMARY_DESCRIPTION = (
    "Rows and success rate per export year after the scope filters (finished, "
    "US creators, USD, positive goal) and before keeping one row per campaign id."
)

# Human descriptions of the cleaned columns, looked up by lower-cased name.
COLUMN_DESCRIPTIONS = {
    "id": "64-bit integer key; unique, and null in at most one row",
    "name": "Title text as typed by its creator; null if it was a missing-value token",
    "category": "One of the platform's fine-grained topics, each within a main_category",
    "main_category": "One of 15 topics; null if missing",
    "currency": "Always USD, in the case the export used",
    "deadline": "Timestamp without zone; midnight where only a date was exported, null if unreadable",
    "goal": "Number in units of currency; null if unreadable",
    "launched": "Timestamp without zone; null if unreadable",
    "pledged": "Number in units of currency; null if unreadable",
    "state": "successful or failed, never null",
    "backers": "Count of people who pledged; null if unreadable",
    "country": "Always US, in the case the export used",
    "usd_pledged": "US dollars as converted by the platform on its own; null if unreadable",
    "snapshot_year": "2016 or 2018: the file generation that supplied this row",
    "usd_goal_real": "US dollars, above zero; comparable between both years",
    "usd_pledged_real": "US dollars, 0 if unknown; comparable between both years",
}
DEFAULT_DESCRIPTION = "Extra column carried over unchanged."

# Base file names of the two exports, matched without regard to case.
EXPORT_TABLES = {2016: "export_2016", 2018: "export_2018"}
