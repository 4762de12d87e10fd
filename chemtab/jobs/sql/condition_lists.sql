-- Per condition key, its observations ordered by id.
select 'eop_E' || environment_id || '-O' || organism_id || '-P' || project_id as env_org_proj_id,
       list({'id': id, 'compound_id': compound_id, 'action': action, 'confidence': confidence}
            order by id) as entries,
       count(*) as n_entries
from observations
where environment_id is not null and organism_id is not null and project_id is not null
group by environment_id, organism_id, project_id
