-- Reactions with a seed id, named by it.
select id, seed as repo_rxn_id
from reactions
where seed is not null
