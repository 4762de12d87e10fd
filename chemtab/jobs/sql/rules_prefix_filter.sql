-- Rules of diameter 16 whose reaction's seed id starts with rxn (ASCII case ignored).
select r.reaction_id, r.substrate_id, r.diameter, x.seed as repo_rxn_id
from rules r join reactions x on x.id = r.reaction_id
where r.diameter = 16 and x.seed is not null and regexp_matches(x.seed, '^[rR][xX][nN]')
