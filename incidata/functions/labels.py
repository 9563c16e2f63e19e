"""Display labels built from report keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for a missing value, and between the parts of a label.
DASH = "—"


def shown(value: Column) -> Column:
    """The text unchanged, a dash for null."""
    return F.coalesce(value, F.lit(DASH))


def sex_modality_label(sex: Column, modality: Column) -> Column:
    """The initial of sex joined to the circumstance, e.g. 'F — ROBBERY'; a null part is shown as a dash."""
    return F.concat(shown(F.substring(sex, 1, 1)), F.lit(f" {DASH} "), shown(modality))


def month_label(year: Column, month: Column) -> Column:
    """'yyyy-MM' of a year and month."""
    return F.format_string("%04d-%02d", year, month)
