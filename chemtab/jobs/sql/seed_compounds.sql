-- Species with a seed id, named by it.
select id, inchi_key, seed as repo_cpd_id
from chemical_species
where seed is not null
