-- Long matrix: the last valid observation of each cell, decoded.
select compound_id, env_org_proj_id, action,
       case action when 'I' then -confidence when 'E' then confidence end as value
from (
  select compound_id, 'eop_E' || environment_id || '-O' || organism_id || '-P' || project_id as env_org_proj_id, action, confidence
  from observations
  where action in ('I', 'E', 'N', 'D')
    and compound_id in (select id from compounds)
    and environment_id is not null and organism_id is not null and project_id is not null
  qualify row_number() over (partition by compound_id, environment_id, organism_id, project_id
                             order by id desc) = 1
) w
