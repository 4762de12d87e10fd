-- Problems of valid observations: the compound is missing from its table, or,
-- for known compounds, one of the three ids of the condition is.
with checked as (
  select compound_id,
         'eop_E' || environment_id || '-O' || organism_id || '-P' || project_id as condition,
         exists (from compounds c where c.id = compound_id) as compound_known,
         exists (from environments e where e.id = environment_id)
           and exists (from organisms g where g.id = organism_id)
           and exists (from projects p where p.id = project_id) as condition_known
  from observations
  where compound_id is not null and action in ('I', 'E', 'N', 'D')
)
select case when compound_known then 'unknown_condition' else 'unknown_compound' end as kind,
       case when compound_known then condition else cast(compound_id as varchar) end as key_value,
       count(*) as n_observations
from checked
where not compound_known or (condition is not null and not condition_known)
group by all
