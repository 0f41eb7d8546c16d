"""Coded labels of the form ``CODE - Name``.

Partner labels look like ``ABC - Name`` and chapter labels like ``06 - Name``.
Two rules apply:

* the *coded-label* rule (summaries): the code is the text before the first
  ``" - "``; the name drops that prefix only when the label's first hyphen is
  the one inside that separator and at least one character precedes it, so
  ``X-K - Name`` keeps its full text;
* the *display* rule (partner pickers): an override if one exists, else the
  text after the first ``" - "``, else the label itself.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercator.constants import CODE_SEPARATOR

# A non-empty, hyphen-free prefix followed by the separator, at the start.
_HYPHEN_FREE_PREFIX = r"^[^-]+ - "


def _has_separator(label: Column) -> Column:
    return F.instr(label, CODE_SEPARATOR) > 0


def _after_first_separator(label: Column) -> Column:
    return F.substring(label, F.instr(label, CODE_SEPARATOR) + F.lit(len(CODE_SEPARATOR)), 1 << 30)


def coded_label_code(label: Column) -> Column:
    """Text before the first ``" - "``; null when the label has none."""
    return F.when(
        _has_separator(label), F.substring(label, F.lit(1), F.instr(label, CODE_SEPARATOR) - 1)
    )


def coded_label_name(label: Column) -> Column:
    """The label without its code prefix, when the prefix is hyphen-free."""
    return F.when(label.rlike(_HYPHEN_FREE_PREFIX), _after_first_separator(label)).otherwise(label)


def partner_display_fallback(label: Column) -> Column:
    """Text after the first ``" - "`` (no hyphen rule), else the label."""
    return F.when(_has_separator(label), _after_first_separator(label)).otherwise(label)
