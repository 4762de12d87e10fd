"""Compound-by-condition matrix from observations.

An observation records that a compound was taken up (I), excreted (E), not
detected (N) or detected in a control (D) under one condition, an
environment-organism-project triple named ``eop_E<env>-O<org>-P<proj>``.

The matrix holds, per (compound, condition) cell, the last valid observation
(largest observation id), decoded to a signed confidence: negative for
intake, positive for excretion, empty for N and D.

Scale notes.  Observations are reduced to cells before anything else: the
per-cell winner is the largest observation id with the action and
confidence taken ``max_by`` that id, fixed-width buffers that Spark combines
map-side in a hash aggregate, so a compound holding a large share of all
rows ships one partial row per cell and task.  The check that the compound exists
runs on the (much smaller) cells, which is exact because every observation of
a cell has the same compound.  The condition keys number at most the
combinations of the fixed dimension tables; the wide layout collects them as
its column names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtab.functions.text import cell_value, condition_key
from chemtab.operators.joins import broadcast_each_if_small, broadcast_if_small
from chemtab.schemas import CONDITION_COLUMNS

VALID_ACTIONS = ("I", "E", "N", "D")
CONDITION_IDS = ("environment_id", "organism_id", "project_id")
# Condition keys in one block of the dense long matrix, and the most that are
# broadcast when a matrix is cut to its first keys.
KEYS_PER_BLOCK = 1_000
MAX_BROADCAST_KEYS = 10_000
# Lots into which compounds are dealt where they meet a block of condition keys.
COMPOUND_LOTS = 200
# Width of the observation id range of one piece of a split condition list,
# hence the most entries a piece can hold.
IDS_PER_PIECE = 100_000
# Bound on the fixed dimension tables (environments, organisms, projects)
# below which they are broadcast.
MAX_DIMENSION_ROWS = 100_000


def with_condition_key(observations: DataFrame, name: str = "env_org_proj_id") -> DataFrame:
    return observations.withColumn(name, condition_key(*CONDITION_IDS))


def condition_keys_per_observation(observations: DataFrame) -> DataFrame:
    """``id, env_org_proj_id`` for every observation."""
    return observations.select("id", condition_key(*CONDITION_IDS).alias("env_org_proj_id"))


class ConditionDimensions(NamedTuple):
    """The three dimension tables renamed for joining, each broadcast when small."""

    env: DataFrame
    org: DataFrame
    prj: DataFrame


def condition_dimensions(environments: DataFrame, organisms: DataFrame,
                         projects: DataFrame) -> ConditionDimensions:
    """Rename the dimension tables and decide, by a bounded count, which to broadcast.

    Build it once and pass it to several operators to check the sizes once.
    """
    env = environments.select(F.col("id").alias("environment_id"),
                              F.col("env_name").alias("environment_name"))
    org = organisms.select(F.col("id").alias("organism_id"),
                           F.col("common_name").alias("organism_name"), "NCBI_taxid")
    prj = projects.select(F.col("id").alias("project_id"), "project_name", "contributor",
                          "project_description")
    return ConditionDimensions(*broadcast_each_if_small([env, org, prj], MAX_DIMENSION_ROWS))


def observed_triples(observations: DataFrame) -> DataFrame:
    """Distinct (environment, organism, project) triples, all three non-null.

    Aggregated map-side first, so only the few distinct triples are shuffled.
    """
    return observations.where(F.col("environment_id").isNotNull()
                              & F.col("organism_id").isNotNull()
                              & F.col("project_id").isNotNull()) \
        .select(*CONDITION_IDS).distinct()


def condition_attributes(observations: DataFrame, environments: DataFrame,
                         organisms: DataFrame, projects: DataFrame) -> DataFrame:
    """Condition table: one row per observed triple whose three ids all exist.

    Columns: env_org_proj_id, environment_name, organism_name, project_name,
    NCBI_taxid, contributor, project_description.  The observations are
    reduced to distinct triples before the (broadcast) dimension joins.
    Dimension ids are unique, so each triple gives one row.
    """
    return conditions_with(observations,
                           condition_dimensions(environments, organisms, projects))


def conditions_with(observations: DataFrame, dims: ConditionDimensions) -> DataFrame:
    """:func:`condition_attributes` with prepared dimensions."""
    env, org, prj = dims
    triples = observed_triples(observations)
    joined = triples.join(env, "environment_id").join(org, "organism_id") \
        .join(prj, "project_id")
    # Triples are distinct and dimension ids unique, so rows are distinct already.
    return joined.select(condition_key(*CONDITION_IDS).alias("env_org_proj_id"),
                         *CONDITION_COLUMNS[1:])


def condition_lists(observations: DataFrame) -> DataFrame:
    """Per condition key, its observations as (id, compound_id, action, confidence).

    Entries are sorted by observation id; unknown actions and nulls are kept.
    The list of one condition is one output row by definition, so its size is
    the size of that condition's share of the data; at scale use
    :func:`condition_list_pieces`, which bounds every row.
    """
    keyed = observations.where(F.col("environment_id").isNotNull()
                               & F.col("organism_id").isNotNull()
                               & F.col("project_id").isNotNull())
    grouped = keyed.groupBy(*CONDITION_IDS).agg(
        F.array_sort(F.collect_list(F.struct("id", "compound_id", "action", "confidence")))
        .alias("entries"))
    return grouped.select(condition_key(*CONDITION_IDS).alias("env_org_proj_id"), "entries",
                          F.size("entries").cast("long").alias("n_entries"))


def list_pieces(keyed: DataFrame, ids_per_piece: int = IDS_PER_PIECE) -> DataFrame:
    """Observations of each condition in pieces of bounded size, in id order.

    ``keyed`` has ``env_org_proj_id`` (non-null) and the observation columns
    ``id, compound_id, action, confidence``.  A piece holds the observations
    of one key whose ids share ``id div ids_per_piece``; ids are unique, so no
    piece has more than ``ids_per_piece`` entries however large the key's
    share of the data.  Columns: ``env_org_proj_id, piece, first_pos`` (the
    1-based position of the piece's first entry in the key's whole list),
    ``entries`` (sorted by id) and ``n_entries``.  The positions come from a
    running sum over per-piece counts, so only one small row per piece is
    ever ordered within a key.
    """
    width = int(ids_per_piece)
    # Integral floor division, exact for every bigint id (also negative ones).
    pieced = keyed.withColumn("piece", F.expr(f"(id - pmod(id, {width})) div {width}"))
    grouped = pieced.groupBy("env_org_proj_id", "piece").agg(
        F.array_sort(F.collect_list(F.struct("id", "compound_id", "action", "confidence")))
        .alias("entries"))
    counts = pieced.groupBy("env_org_proj_id", "piece").agg(F.count("*").alias("n"))
    before = Window.partitionBy("env_org_proj_id").orderBy("piece") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("env_org_proj_id", "piece", "n",
                            (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1)
                            .alias("first_pos"))
    return grouped.join(offsets, ["env_org_proj_id", "piece"]).select(
        "env_org_proj_id", "piece", "first_pos", "entries",
        F.col("n").alias("n_entries"))


def condition_list_pieces(observations: DataFrame,
                          ids_per_piece: int = IDS_PER_PIECE) -> DataFrame:
    """:func:`condition_lists` split into bounded pieces (see :func:`list_pieces`).

    Concatenating a key's ``entries`` in ``piece`` order gives its whole list.
    This is the form to use at scale: a whole list is one row, and a
    condition holding a large share of the observations makes a row no task
    can hold.
    """
    keyed = observations.select("id", "compound_id", "action", "confidence",
                                condition_key(*CONDITION_IDS).alias("env_org_proj_id")) \
        .where(F.col("env_org_proj_id").isNotNull())
    return list_pieces(keyed, ids_per_piece)


def explode_condition_lists(lists: DataFrame) -> DataFrame:
    """Comma-joined text lists per condition back to one typed row per observation.

    Input columns: ``env_org_proj_id, cpd_ids, actions, confidences`` (texts
    aligned by position; an empty element stands for null) and, when a
    condition's lists come in several pieces, ``first_pos``: the position of
    the piece's first element in the whole list (1 when absent).  Output:
    ``env_org_proj_id, pos`` (1-based), ``compound_id`` (bigint), ``action``,
    ``confidence`` (double).  Non-empty text that does not parse is an error
    (ANSI casts).
    """
    first = F.col("first_pos") if "first_pos" in lists.columns else F.lit(1)
    split = lists.select("env_org_proj_id", first.cast("long").alias("first"),
                         F.split("cpd_ids", ",").alias("c"),
                         F.split("actions", ",").alias("a"),
                         F.split("confidences", ",").alias("v"))
    zipped = split.select("env_org_proj_id", "first", F.arrays_zip("c", "a", "v").alias("z"))
    exploded = zipped.select("env_org_proj_id", "first", F.posexplode("z").alias("p", "e"))
    return exploded.select(
        "env_org_proj_id", (F.col("first") + F.col("p")).cast("int").alias("pos"),
        _parse(F.col("e.c"), "long").alias("compound_id"), F.col("e.a").alias("action"),
        _parse(F.col("e.v"), "double").alias("confidence"))


def _parse(text, dtype: str):
    """Typed value of a list element: empty text is null, other text must parse."""
    return F.when(text != "", text.cast(dtype))


def _actions() -> Column:
    return F.array(*[F.lit(a) for a in VALID_ACTIONS])


def last_observations(rows: DataFrame) -> DataFrame:
    """Per (compound, triple): id, action and confidence of the row with the largest id.

    ``rows`` hold valid actions only.  The id is a ``max`` and the action (as
    its position in :data:`VALID_ACTIONS`) and confidence are ``max_by`` the
    id; every buffer is fixed-width, so Spark combines them map-side in a hash
    aggregate rather than sorting each task's rows.  Ids are unique, so the
    three aggregates describe the same observation.
    """
    code = F.array_position(_actions(), F.col("action"))
    won = rows.groupBy("compound_id", *CONDITION_IDS).agg(
        F.max("id").alias("id"), F.max_by(code, "id").alias("_code"),
        F.max_by("confidence", "id").alias("confidence"))
    return won.select("compound_id", *CONDITION_IDS, "id",
                      F.element_at(_actions(), F.col("_code").cast("int")).alias("action"),
                      "confidence")


def valid_observations(observations: DataFrame) -> DataFrame:
    """Observations that can be placed: action exactly I, E, N or D, all four ids present."""
    return observations.where(F.col("action").isin(*VALID_ACTIONS)
                              & F.col("compound_id").isNotNull()
                              & F.col("environment_id").isNotNull()
                              & F.col("organism_id").isNotNull()
                              & F.col("project_id").isNotNull())


def cell_winners(observations: DataFrame) -> DataFrame:
    """Per (compound, triple): the valid observation with the largest id.

    Valid: action exactly I, E, N or D, compound and all three condition ids
    non-null.  Columns: compound_id, the three ids, id, action, confidence.
    """
    return last_observations(valid_observations(observations))


def known_winners(observations: DataFrame, compounds: DataFrame) -> DataFrame:
    """:func:`cell_winners` of the compounds in the compound table.

    The observations are read once and reduced before the join, after which a
    compound has at most one row per condition.
    """
    known = compounds.select(F.col("id").alias("compound_id"))
    return cell_winners(observations).join(known, "compound_id", "left_semi")


def matrix_cells(observations: DataFrame, compounds: DataFrame) -> DataFrame:
    """Long matrix: ``compound_id, env_org_proj_id, action, value``, one row per cell.

    Cells of compounds that are not in the compound table are left out.
    Conditions need not exist in the dimension tables.
    """
    return known_winners(observations, compounds).select(
        "compound_id", condition_key(*CONDITION_IDS).alias("env_org_proj_id"),
                       "action", cell_value("action", "confidence").alias("value"))


def condition_keys(cells: DataFrame) -> list[str]:
    """The sorted distinct condition keys of a cell table: the columns of the wide matrix.

    There are at most as many as combinations of the fixed dimension tables.
    """
    return [r[0] for r in cells.select("env_org_proj_id").distinct()
            .orderBy("env_org_proj_id").collect()]


def matrix_limit(cells: DataFrame, max_conditions: int) -> DataFrame:
    """Cells of at most ``max_conditions`` condition keys (the first in key order).

    ``max_conditions <= 0`` keeps every cell.  The chosen keys number at
    most ``max_conditions`` and at most the distinct keys; a bounded count
    decides whether they are broadcast (it reads ``cells``, so pass a written
    table rather than a long plan).
    """
    if max_conditions is None or max_conditions <= 0:
        return cells
    chosen = cells.select("env_org_proj_id").distinct().orderBy("env_org_proj_id") \
        .limit(max_conditions)
    chosen = broadcast_if_small(chosen, MAX_BROADCAST_KEYS)
    return cells.join(chosen, "env_org_proj_id", "left_semi").select(*cells.columns)


def matrix_dense_cells(cells: DataFrame, compounds: DataFrame,
                       keys: list[str] | None = None,
                       keys_per_block: int = KEYS_PER_BLOCK) -> DataFrame:
    """Dense long matrix: every compound with every condition key of ``cells``.

    Columns: compound_id, env_org_proj_id, observed, action, value.  The keys
    are a table, dealt into blocks of about ``keys_per_block``; a compound
    meets each block once, together with its own cells of that block, so no
    row grows with the number of keys.  ``keys`` replaces the keys of ``cells``.
    """
    if keys is None:
        named = cells.select("env_org_proj_id").distinct()
    else:
        named = cells.sparkSession.createDataFrame([(k,) for k in keys], "env_org_proj_id string")
    n_blocks = -(-named.count() // keys_per_block)
    block = F.pmod(F.xxhash64("env_org_proj_id"), F.lit(max(n_blocks, 1))).cast("int")
    blocks = named.groupBy(block.alias("_block")) \
        .agg(F.collect_list("env_org_proj_id").alias("_keys"))
    own = cells.groupBy("compound_id", block.alias("_block")).agg(F.map_from_entries(F.collect_list(
        F.struct("env_org_proj_id", F.struct("action", "value")))).alias("_cells"))
    # Each block of keys is there once per lot of compounds, so that no task gets all compounds of a block.
    lot = F.pmod(F.xxhash64("compound_id"), F.lit(COMPOUND_LOTS)).cast("int")
    blocks = blocks.withColumn("_lot", F.explode(F.sequence(F.lit(0), F.lit(COMPOUND_LOTS - 1))))
    ids = compounds.select(F.col("id").alias("compound_id"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1))).alias("_block"))
    dense = ids.join(own, ["compound_id", "_block"], "left").withColumn("_lot", lot).join(blocks, ["_block", "_lot"]) \
        .select("compound_id", "_cells", F.explode("_keys").alias("env_org_proj_id"))
    cell = F.try_element_at("_cells", "env_org_proj_id")
    return dense.select("compound_id", "env_org_proj_id", cell.isNotNull().alias("observed"),
                        cell["action"].alias("action"), cell["value"].alias("value"))


def matrix_wide(cells: DataFrame, compounds: DataFrame,
                keys: list[str] | None = None) -> DataFrame:
    """Wide matrix: ``compound_id`` plus one double column per condition key.

    One row per compound of the compound table, observed or not; a cell is
    null when unobserved or not detected (N, D).  Columns follow the sorted
    key order, however many there are.
    """
    keys = condition_keys(cells) if keys is None else keys
    ids = compounds.select(F.col("id").alias("compound_id"))
    if not keys:
        return ids
    wide = cells.groupBy("compound_id").pivot("env_org_proj_id", keys).agg(F.first("value"))
    return ids.join(wide, "compound_id", "left")


def matrix_key_check(observations: DataFrame, compounds: DataFrame,
                     environments: DataFrame, organisms: DataFrame,
                     projects: DataFrame) -> DataFrame:
    """Upload check: observed compound ids and condition keys without a matching row.

    ``kind, key_value, n_observations``: 'unknown_compound' for compound ids
    of valid observations missing from the compound table; 'unknown_condition'
    for condition keys (of valid observations of known compounds) missing from
    the condition table.  Observations are counted per (compound, triple)
    first, map-side, and only those counts are checked.
    """
    return key_check_with(observations, compounds,
                          condition_dimensions(environments, organisms, projects))


def key_check_with(observations: DataFrame, compounds: DataFrame,
                   dims: ConditionDimensions) -> DataFrame:
    """:func:`matrix_key_check` with prepared dimensions."""
    valid = observations.where(F.col("action").isin(*VALID_ACTIONS)
                               & F.col("compound_id").isNotNull())
    counts = valid.groupBy("compound_id", *CONDITION_IDS).agg(F.count("*").alias("n"))
    known = compounds.select(F.col("id").alias("compound_id"))

    unknown_cpd = counts.join(known, "compound_id", "left_anti") \
        .groupBy("compound_id").agg(F.sum("n").alias("n_observations")) \
        .select(F.lit("unknown_compound").alias("kind"),
                F.col("compound_id").cast("string").alias("key_value"), "n_observations")

    env, org, prj = dims
    triples = counts.join(known, "compound_id", "left_semi") \
        .where(F.col("environment_id").isNotNull() & F.col("organism_id").isNotNull()
               & F.col("project_id").isNotNull()) \
        .groupBy(*CONDITION_IDS).agg(F.sum("n").alias("n_observations"))
    flagged = triples \
        .join(env.select("environment_id", F.lit(True).alias("_env")), "environment_id", "left") \
        .join(org.select("organism_id", F.lit(True).alias("_org")), "organism_id", "left") \
        .join(prj.select("project_id", F.lit(True).alias("_prj")), "project_id", "left")
    unknown_cond = flagged \
        .where(F.col("_env").isNull() | F.col("_org").isNull() | F.col("_prj").isNull()) \
        .select(F.lit("unknown_condition").alias("kind"),
                condition_key(*CONDITION_IDS).alias("key_value"), "n_observations")
    return unknown_cpd.unionByName(unknown_cond)


QUARANTINE_REASONS = ("unknown_action", "missing_confidence", "unknown_compound",
                      "unknown_condition")


def observation_quarantine(observations: DataFrame, compounds: DataFrame,
                           environments: DataFrame, organisms: DataFrame,
                           projects: DataFrame) -> DataFrame:
    """Observations that cannot be placed in the matrix, with the first failing check.

    Checks in order: 'unknown_action', 'missing_confidence' (I or E without
    confidence), 'unknown_compound', 'unknown_condition'.  Columns: id,
    compound_id, action, reason.  The observations are read once and joined
    with the compound ids directly, so that adaptive execution can split a
    compound with a large share of them; the dimension checks use broadcast id
    sets of bounded size.
    """
    env, org, prj = condition_dimensions(environments, organisms, projects)
    known = compounds.select(F.col("id").alias("compound_id"), F.lit(True).alias("_known"))
    obs = observations.select("id", "compound_id", "action", "confidence", *CONDITION_IDS)
    flagged = obs.join(known, "compound_id", "left") \
        .join(env.select(F.col("environment_id").alias("_env")),
              obs.environment_id == F.col("_env"), "left") \
        .join(org.select(F.col("organism_id").alias("_org")),
              obs.organism_id == F.col("_org"), "left") \
        .join(prj.select(F.col("project_id").alias("_prj")),
              obs.project_id == F.col("_prj"), "left")
    action = F.col("action")
    reason = F.when(action.isNull() | ~action.isin(*VALID_ACTIONS), F.lit("unknown_action")) \
        .when(action.isin("I", "E") & F.col("confidence").isNull(), F.lit("missing_confidence")) \
        .when(F.col("_known").isNull(),
              F.lit("unknown_compound")) \
        .when(F.col("_env").isNull() | F.col("_org").isNull() | F.col("_prj").isNull(),
              F.lit("unknown_condition"))
    return flagged.select("id", "compound_id", "action", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
