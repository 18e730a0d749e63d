"""Column expressions for daily weather labels and summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels a chat model may return. The dashboard rules use `mild` instead of `windy`.
MODEL_LABELS = ("clear", "cloudy", "rainy", "windy")
MAX_SUMMARY_WORDS = 20

# Dashboard rule thresholds: daily rainfall in mm and daily mean temperature in °C.
RAINY_THRESHOLD_MM = 1
CLEAR_MIN_TEMP = 26
CLOUDY_MAX_TEMP = 8

# Template for the dashboard's French summary of the daily mean temperature.
SUMMARY_FORMAT = "Temp moyenne: %s°C"


def is_model_label(label: Column) -> Column:
    """Return whether `label` exactly matches one of `MODEL_LABELS`; false for null."""
    return F.coalesce(label.isin(*MODEL_LABELS), F.lit(False))


def is_rainy() -> Column:
    return F.col("total_precipitation") > RAINY_THRESHOLD_MM


def rule_label() -> Column:
    """Return the dashboard label from the first matching rule. A null measurement matches no rule."""
    avg_temp = F.col("avg_temp_2m")
    return (
        F.when(is_rainy(), "rainy")
        .when(avg_temp >= CLEAR_MIN_TEMP, "clear")
        .when(avg_temp <= CLOUDY_MAX_TEMP, "cloudy")
        .otherwise("mild")
    )


def rule_based_summary() -> Column:
    """Format the dashboard summary, rounding half away from zero and avoiding negative zero."""
    avg_temp = F.col("avg_temp_2m")
    overflow_fallback = F.when(avg_temp.isNotNull(), F.format_string("%.1f", avg_temp))
    formatted_temp = F.coalesce(
        avg_temp.try_cast("decimal(38,1)").cast("string"), overflow_fallback, F.lit("")
    )
    return F.format_string(SUMMARY_FORMAT, formatted_temp)


def word_count(text: Column) -> Column:
    """Count words delimited by spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\r\n]+")), F.lit(0))
