-- Per rule key: product id list, stoichiometry list and total.
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
),
prod as (
  select rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo,
         string_agg(cs.cpd, ',' order by rp.product_id, rp.stochiometry nulls first) as rule_prod_ids,
         string_agg(cast(rp.stochiometry as varchar), ','
                    order by rp.product_id, rp.stochiometry nulls first) as rule_prod_stoichios,
         sum(rp.stochiometry) as total_stoichios
  from rule_products rp join cs on cs.id = rp.product_id
  
  group by rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo
)
select * from prod
