-- Distinct EC numbers of each reaction with a seed id.
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
),
rx as (
  select id, seed as repo_rxn_id from reactions where seed is not null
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
)
select rx.id, rx.repo_rxn_id, ec.ec_numbers
from rx
left join ec on ec.reaction_id = rx.id
left join sub on sub.reaction_id = rx.id
left join prd on prd.reaction_id = rx.id
