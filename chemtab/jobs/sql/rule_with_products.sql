-- Rules of diameter 16 joined to their product lists.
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
  where rp.diameter = 16
  group by rp.reaction_id, rp.substrate_id, rp.diameter, rp.isStereo
)
select r.reaction_id, r.substrate_id, r.direction, r.diameter, r.isStereo, r.score,
       s.smarts_string as SMARTS, cs.cpd as rule_substrate_cpd,
       prod.rule_prod_ids, prod.rule_prod_stoichios, prod.total_stoichios
from rules r
join smarts s on s.id = r.smarts_id
join cs on cs.id = r.substrate_id
join prod on prod.reaction_id = r.reaction_id and prod.substrate_id = r.substrate_id
         and prod.diameter = r.diameter and prod.isStereo = r.isStereo
where r.diameter = 16
