-- Distinct (species id, InChIKey, preferred id) triples.
select distinct id as chem_sp_id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as cpd_id
from chemical_species
