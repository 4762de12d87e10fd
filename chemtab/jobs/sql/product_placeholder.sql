-- Per rule key of diameter 16: total and the 'Any' placeholder.
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
)
select reaction_id, substrate_id, diameter, isStereo, total,
       case when total is not null
            then substr(repeat('Any;', cast(greatest(total, 1) as integer)), 1,
                        4 * cast(greatest(total, 1) as integer) - 1) end as Products
from (
  select rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo, sum(rp.stochiometry) as total
  from rule_products rp join cs on cs.id = rp.product_id
  where rp.diameter = 16
  group by rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo
) g
