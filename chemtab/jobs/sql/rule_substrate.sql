-- Every rule with its substrate's preferred id.
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
)
select r.reaction_id, r.substrate_id, r.diameter, r.isStereo, cs.cpd as rule_substrate_cpd
from rules r join cs on cs.id = r.substrate_id
