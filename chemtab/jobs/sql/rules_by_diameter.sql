-- Rules of diameter 16 with template text and substrate id.
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
)
select r.reaction_id, r.substrate_id, r.direction, r.diameter, r.isStereo, r.score,
       s.smarts_string as SMARTS, cs.cpd as rule_substrate_cpd
from rules r
join smarts s on s.id = r.smarts_id
join cs on cs.id = r.substrate_id
where r.diameter = 16
