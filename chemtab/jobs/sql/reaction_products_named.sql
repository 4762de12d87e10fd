-- Product links with the species' preferred id and InChIKey.
with cs as (
  select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd from chemical_species
)
select l.reaction_id, l.chemical_id, cs.cpd as product_cpd, cs.inchi_key
from reaction_links l join cs on cs.id = l.chemical_id
where l.role = 'product'
