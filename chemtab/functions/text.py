"""Text-valued column expressions of both exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- rule export -------------------------------------------------------------

def direction_word(direction: Column | str = "direction") -> Column:
    """'reverse' for direction -1, 'forward' for anything else (also null)."""
    return F.when(_c(direction) == -1, F.lit("reverse")).otherwise(F.lit("forward"))


def stereo_suffix(is_stereo: Column | str = "isStereo") -> Column:
    """'|isStereo>' for stereo rules (flag 1), '>' otherwise (also null)."""
    return F.when(_c(is_stereo) == 1, F.lit("|isStereo>")).otherwise(F.lit(">"))


def rule_name(reaction_id: Column | str = "reaction_id",
              repo_rxn_id: Column | str = "repo_rxn_id",
              substrate_cpd: Column | str = "rule_substrate_cpd",
              diameter: Column | str = "diameter",
              direction: Column | str = "direction",
              is_stereo: Column | str = "isStereo") -> Column:
    """``<reaction|repo id|compound|diameter|direction[|isStereo]>``.

    Null as soon as any named part is null (``concat`` semantics).
    """
    return F.concat(
        F.lit("<"), _c(reaction_id).cast("string"), F.lit("|"), _c(repo_rxn_id), F.lit("|"),
        _c(substrate_cpd), F.lit("|"), _c(diameter).cast("string"), F.lit("|"),
        direction_word(direction), stereo_suffix(is_stereo))


def products_placeholder(total: Column | str = "total_stoichios") -> Column:
    """'Any' once per product unit joined by ';' (at least once); null for null."""
    total = _c(total)
    reps = F.greatest(total, F.lit(1)).cast("int")
    return F.when(total.isNotNull(), F.array_join(F.array_repeat(F.lit("Any"), reps), ";"))


# The product side of a template ends the text and is wrapped in parentheses.
# (?d): only '\n' ends a line, so '.' crosses '\r'; \z: the very end of the text.
_WRAPPED_PRODUCTS = r"(?d)>>\((.*)\)\z"


def unwrap_products(smarts: Column | str = "SMARTS",
                    total: Column | str = "total_stoichios") -> Column:
    """Drop the outer parentheses of the product side when total > 1.

    The earliest ``>>(`` from which the rest of the text up to its final
    ``)`` lies on one line is unwrapped (greedy: ``A>>(B).(C)`` gives
    ``A>>B).(C``).  Other texts, and rules with total null or <= 1, keep
    their template unchanged.
    """
    smarts, total = _c(smarts), _c(total)
    return F.when(total > 1, F.regexp_replace(smarts, _WRAPPED_PRODUCTS, ">>$1")) \
        .otherwise(smarts)


def starts_with_rxn(text: Column | str) -> Column:
    """True when the text starts with r, x, n in any ASCII letter case.

    Leading blanks count as characters; null gives false.
    """
    return F.coalesce(_c(text).rlike("^(?i)rxn"), F.lit(False))


# --- observation export --------------------------------------------------------

def condition_key(environment_id: Column | str = "environment_id",
                  organism_id: Column | str = "organism_id",
                  project_id: Column | str = "project_id") -> Column:
    """``eop_E<env>-O<org>-P<proj>`` in plain decimal; null if any id is null."""
    return F.concat(F.lit("eop_E"), _c(environment_id).cast("string"),
                    F.lit("-O"), _c(organism_id).cast("string"),
                    F.lit("-P"), _c(project_id).cast("string"))


def cell_value(action: Column | str = "action",
               confidence: Column | str = "confidence") -> Column:
    """Signed confidence of one observation.

    Intake (I) is negative, excretion (E) positive; not detected (N) and
    detected in control (D) have no value.
    """
    action, confidence = _c(action), _c(confidence)
    return F.when(action == "I", -confidence).when(action == "E", confidence) \
        .otherwise(F.lit(None).cast("double"))


def has_placeholder_name(name: Column | str = "cpd_name") -> Column:
    """True for placeholder names: 'unk' in any ASCII case and at least one more character."""
    return F.coalesce(_c(name).rlike("^(?is)unk."), F.lit(False))


def quote_if_comma(text: Column | str) -> Column:
    """Wrap the text in double quotes when it holds a comma (inner quotes untouched)."""
    text = _c(text)
    return F.when(text.contains(","), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(text)
