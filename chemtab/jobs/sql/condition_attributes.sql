-- Condition table: observed triples whose three ids exist.
select distinct 'eop_E' || o.environment_id || '-O' || o.organism_id || '-P' || o.project_id as env_org_proj_id,
       e.env_name as environment_name, g.common_name as organism_name, p.project_name,
       g.NCBI_taxid, p.contributor, p.project_description
from observations o
join environments e on e.id = o.environment_id
join organisms g on g.id = o.organism_id
join projects p on p.id = o.project_id
