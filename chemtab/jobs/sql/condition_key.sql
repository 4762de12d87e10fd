-- Condition key of every observation.
select id, 'eop_E' || environment_id || '-O' || organism_id || '-P' || project_id as env_org_proj_id
from observations
