"""Column expressions used by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in Spark SQL
functions, so the work stays inside the JVM and whole-stage code generation.
"""

from mercator.functions.labels import (
    coded_label_code,
    coded_label_name,
    partner_display_fallback,
)
from mercator.functions.numeric import pct_of, round_half_away
from mercator.functions.parsing import (
    parse_date_text,
    parse_decimal_text,
    parse_double_text,
    parse_int_text,
)
