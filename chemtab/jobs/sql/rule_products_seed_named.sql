-- Every product row with its product's seed id.
with cs as (
  select id, inchi_key, seed as cpd from chemical_species where seed is not null
)
select rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo, rp.product_id,
       rp.stochiometry, cs.cpd as repo_prod_id
from rule_products rp join cs on cs.id = rp.product_id
