-- Preferred repository id of each reaction.
select id, coalesce(seed, bigg, kegg, metacyc, mnxr) as repo_rxn_id
from reactions
