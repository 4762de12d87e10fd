-- Per condition key, its observations ordered by id, split by id range into
-- pieces of 100000 ids; first_pos is where a piece starts in the whole list.
with pieces as (
    select 'eop_E' || environment_id || '-O' || organism_id || '-P' || project_id
               as env_org_proj_id,
           (id - ((id % 100000) + 100000) % 100000) // 100000 as piece,
           list({'id': id, 'compound_id': compound_id, 'action': action,
                 'confidence': confidence} order by id) as entries,
           count(*) as n_entries
    from observations
    where environment_id is not null and organism_id is not null and project_id is not null
    group by all
)
select env_org_proj_id, piece,
       coalesce(sum(n_entries) over (partition by env_org_proj_id order by piece
                                     rows between unbounded preceding and 1 preceding), 0)
           + 1 as first_pos,
       entries, n_entries
from pieces
