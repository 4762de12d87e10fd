"""chemtab: reaction-rule tables and metabolite matrices on Spark.

Two families of tables are built from relational biochemistry data:

* rule-per-row exports, which join reaction rules with their reaction
  templates, substrate and product compounds, stoichiometries, EC numbers and
  InChIKeys, name every compound and reaction by a preferred repository id and
  emit one fully described rule per row (``chemtab.plans.rules_export``);
* compound-by-condition matrices, which turn intake / excretion observations
  made under environment-organism-project conditions into a condition table,
  an annotated compound table and a signed-confidence matrix in long and wide
  form, with key-consistency checks (``chemtab.plans.observation_export``).

Everything is expressed with DataFrame operations so that Catalyst plans the
work and it runs distributed; no row-at-a-time Python is used.
"""

__version__ = "0.1.0"
