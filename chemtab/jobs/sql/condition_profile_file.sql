-- The matrix cells that have a value, each a filled field of the file.
select env_org_proj_id, compound_id, value
from (
  select 'eop_E' || environment_id || '-O' || organism_id || '-P' || project_id as env_org_proj_id, compound_id,
         case action when 'I' then -confidence when 'E' then confidence end as value
  from observations
  where action in ('I', 'E', 'N', 'D') and environment_id is not null and organism_id is not null
    and project_id is not null and compound_id in (select id from compounds)
  qualify id = max(id) over (partition by compound_id, environment_id, organism_id, project_id))
where value is not null
