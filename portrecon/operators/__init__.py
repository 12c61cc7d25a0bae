"""Operators the jobs are composed of: pattern joins and generic relational steps."""

from portrecon.operators.patterns import match_patterns
from portrecon.operators.relational import (
    check_constraints,
    drop_ambiguous_keys,
    entities_in_set,
    exclude_security_types,
    filter_exposure,
    first_row_per_key,
    last_value_per_key,
    require_non_empty,
    restrict_to_universe,
    unmatched_keys,
    update_from,
    update_where,
    valid_listings,
)

__all__ = [
    "match_patterns",
    "check_constraints",
    "drop_ambiguous_keys",
    "entities_in_set",
    "exclude_security_types",
    "filter_exposure",
    "first_row_per_key",
    "last_value_per_key",
    "require_non_empty",
    "restrict_to_universe",
    "unmatched_keys",
    "update_from",
    "update_where",
    "valid_listings",
]
