"""Column expressions: identifiers, names, lists and cell values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from chemtab.functions.ids import (COMPOUND_ID_ORDER, REACTION_ID_ORDER, compound_repo_id,
                                   reaction_repo_id)
from chemtab.functions.lists import joined_list, sorted_distinct
from chemtab.functions.text import (cell_value, condition_key, direction_word,
                                    has_placeholder_name, products_placeholder,
                                    quote_if_comma, rule_name, starts_with_rxn,
                                    stereo_suffix, unwrap_products)

__all__ = [
    "COMPOUND_ID_ORDER", "REACTION_ID_ORDER", "compound_repo_id", "reaction_repo_id",
    "joined_list", "sorted_distinct", "cell_value", "condition_key", "direction_word",
    "has_placeholder_name", "products_placeholder", "quote_if_comma", "rule_name",
    "starts_with_rxn", "stereo_suffix", "unwrap_products",
]
