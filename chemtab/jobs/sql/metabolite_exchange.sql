-- Organisms that excrete what others take up in the same environment.
with cells as (
  select compound_id, environment_id, organism_id, action
  from observations
  where action in ('I', 'E', 'N', 'D')
    and compound_id in (select id from compounds)
    and environment_id is not null and organism_id is not null and project_id is not null
  qualify row_number() over (partition by compound_id, environment_id, organism_id, project_id
                             order by id desc) = 1
)
select gives.environment_id, gives.organism_id as donor_id, takes.organism_id as receiver_id,
       count(distinct gives.compound_id) as n_compounds
from cells gives
join cells takes on takes.environment_id = gives.environment_id
                and takes.compound_id = gives.compound_id
                and takes.organism_id <> gives.organism_id
where gives.action = 'E' and takes.action = 'I'
group by all
