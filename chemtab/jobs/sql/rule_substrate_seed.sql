-- Every rule with its substrate's seed id.
with cs as (
  select id, inchi_key, seed as cpd from chemical_species where seed is not null
)
select r.reaction_id, r.substrate_id, r.diameter, r.isStereo, cs.cpd as rule_substrate_cpd
from rules r join cs on cs.id = r.substrate_id
