"""Column functions: parsers, masks, derived flags, bands and aggregate helpers.

Every function takes and returns ``Column`` objects built from Spark's built-in
expressions, so they run inside whole-stage code generation and never call Python
per row.  Parsers are lenient: text that does not parse gives NULL under ANSI mode
too, because they use the ``try_*`` family rather than plain casts.
"""

from cardlake.functions.parse import (
    parse_currency,
    parse_yes_no,
    lenient_int,
    lenient_long,
    lenient_double,
    lenient_cast,
    trim_text,
    parse_month_year,
    parse_timestamp,
    parse_date_part,
    date_parts,
    utc_date,
    parse_json_map,
    parse_json_field_map,
)
from cardlake.functions.mask import mask_sha256, mask_last_four
from cardlake.functions.derive import (
    band,
    age_group,
    credit_score_band,
    debt_to_income,
    flag_transaction_error,
    flag_card_present,
    CARD_PRESENT_METHODS,
    VALID_METHODS,
    ONLINE_METHOD,
)
from cardlake.functions.aggregates import (
    sum_abs_amount,
    avg_abs_amount,
    conditional_count,
    sum_where,
    fraud_rate,
)

__all__ = [
    "parse_currency", "parse_yes_no", "lenient_int", "lenient_long", "lenient_double",
    "lenient_cast", "trim_text", "parse_month_year", "parse_timestamp", "parse_date_part", "date_parts",
    "utc_date", "parse_json_map", "parse_json_field_map", "mask_sha256", "mask_last_four",
    "band", "age_group", "credit_score_band", "debt_to_income", "flag_transaction_error",
    "flag_card_present", "CARD_PRESENT_METHODS", "VALID_METHODS", "ONLINE_METHOD",
    "sum_abs_amount", "avg_abs_amount", "conditional_count", "sum_where", "fraud_rate",
]
