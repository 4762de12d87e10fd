-- Preferred repository id of each chemical species.
select id, inchi_key, coalesce(seed, bigg, kegg, metacyc, mnxm) as repo_cpd_id
from chemical_species
