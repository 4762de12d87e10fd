-- The chemical species table as stored.
select id, seed, bigg, kegg, metacyc, mnxm, inchi_key
from chemical_species
