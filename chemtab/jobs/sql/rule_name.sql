-- Rule names of the any-mode export (diameter 16).
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
),
rx as (
  select id, seed as repo_rxn_id from reactions where seed is not null and regexp_matches(seed, '^[rR][xX][nN]')
),
ec as (
  select reaction_id, string_agg(distinct ec_number, ',' order by ec_number) as ec_numbers
  from reaction_links where role = 'ec' group by reaction_id
),
sub as (
  select l.reaction_id,
         string_agg(distinct cs.cpd, ',' order by cs.cpd) as ids,
         string_agg(distinct cs.inchi_key, ',' order by cs.inchi_key) as inchis
  from reaction_links l join cs on cs.id = l.chemical_id
  where l.role = 'substrate' group by l.reaction_id
),
prd as (
  select l.reaction_id,
         string_agg(distinct cs.cpd, ',' order by cs.cpd) as ids,
         string_agg(distinct cs.inchi_key, ',' order by cs.inchi_key) as inchis
  from reaction_links l join cs on cs.id = l.chemical_id
  where l.role = 'product' group by l.reaction_id
),
info as (
  select rx.id, rx.repo_rxn_id, ec.ec_numbers,
         sub.ids as rxn_substrate_ids, sub.inchis as rxn_substrate_inchis,
         prd.ids as rxn_product_ids, prd.inchis as rxn_product_inchis
  from rx left join ec on ec.reaction_id = rx.id
          left join sub on sub.reaction_id = rx.id
          left join prd on prd.reaction_id = rx.id
),
rl as (
  select r.*, cs.cpd as rule_substrate_cpd
  from rules r join cs on cs.id = r.substrate_id
  where r.diameter = 16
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
select rl.reaction_id, rl.substrate_id as rule_substrate_id, rl.direction, rl.isStereo,
       '<' || cast(rl.reaction_id as varchar) || '|' || info.repo_rxn_id || '|'
           || rl.rule_substrate_cpd || '|' || cast(rl.diameter as varchar) || '|'
           || case when rl.direction = -1 then 'reverse' else 'forward' end
           || case when rl.isStereo = 1 then '|isStereo>' else '>' end as Name
from rl
join prod on prod.reaction_id = rl.reaction_id and prod.substrate_id = rl.substrate_id
         and prod.diameter = rl.diameter and prod.isStereo = rl.isStereo
join info on info.id = rl.reaction_id
join smarts s on s.id = rl.smarts_id
