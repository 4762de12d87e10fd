-- Per rule key: sorted (product id, repository id, stoichiometry) pairs.
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
)
select rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo,
       list({'product_id': rp.product_id, 'repo_prod_id': cs.cpd, 'stochiometry': rp.stochiometry}
            order by rp.product_id, rp.stochiometry nulls first) as products,
       cast(count(*) as integer) as n_products,
       sum(rp.stochiometry) as total_stoichios
from rule_products rp join cs on cs.id = rp.product_id
group by rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo
