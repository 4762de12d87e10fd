-- Projects' name, contributor and id as read back from a comma-delimited file.
select nullif(project_name, '') as project_name, nullif(contributor, '') as contributor,
       cast(id as varchar) as id
from projects
