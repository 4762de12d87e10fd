-- Every rule with its template text.
select r.reaction_id, r.substrate_id, r.smarts_id, r.diameter, r.direction, r.isStereo, r.score,
       s.smarts_string
from rules r join smarts s on s.id = r.smarts_id
