"""Domain constants shared by the operators.

These are the fixed labels and thresholds of the trade data model. Operators
take them as keyword parameters with these defaults, so a caller can override
any of them.
"""

# Province label carried by records of the national (all-province) files.
NATIONAL_PROVINCE = "Canada (Total)"

# Province id of the national file in landed file names (``MM_0.json``).
NATIONAL_PROV_ID = 0

# Partner number of the United States in decoded records.
US_COUNTRY_CODE = "9"

# Prefix of the United States partner label; the partner exclusion filter
# removes labels that start with it.
US_PARTNER_PREFIX = "USA - "

# Landing-tree roots for the two trade flows.
EXPORT_ROOT = "raw"
IMPORT_ROOT = "raw_imports"

# Separator between a code and a name in coded labels such as "ABC - Name".
CODE_SEPARATOR = " - "

# Category given to chapters that fall in no category range.
OTHER_CATEGORY = "Other"
OTHER_CATEGORY_COLOR = "#CCCCCC"

# Risk bands on the top-1 concentration share, in percent (inclusive bounds).
HIGH_RISK_PCT = 50.0
MODERATE_RISK_PCT = 30.0
HIGH_RISK = "High Risk"
MODERATE_RISK = "Moderate Risk"
DIVERSIFIED = "Diversified"

# Default dependency alert threshold, in percent of a province's total.
DEPENDENCY_ALERT_PCT = 50.0

# Default top-N sizes of the rankings.
TOP_DESTINATIONS_N = 10
TOP_PROVINCES_N = 13
TOP_CHAPTERS_N = 20
TOP_HEADINGS_N = 20
CONCENTRATION_N = 10
TRADE_FLOWS_N = 200
PIVOT_PARTNERS_N = 10
COMMODITY_OPTIONS_LIMIT = 1000
