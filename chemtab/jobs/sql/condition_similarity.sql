-- Cosine similarity of conditions over the compounds' signed confidences.
with cells as (
  select compound_id, 'eop_E' || environment_id || '-O' || organism_id || '-P' || project_id as k,
         case action when 'I' then -confidence when 'E' then confidence end as v
  from observations
  where action in ('I', 'E', 'N', 'D')
    and compound_id in (select id from compounds)
    and environment_id is not null and organism_id is not null and project_id is not null
  qualify row_number() over (partition by compound_id, environment_id, organism_id, project_id
                             order by id desc) = 1
), lengths as (
  select k, sqrt(sum(v * v)) as n from cells where v is not null group by k
), pairs as (
  select a.k as key_a, b.k as key_b, count(*) as n_shared, sum(a.v * b.v) as dot
  from cells a join cells b on a.compound_id = b.compound_id and a.k < b.k
  where a.v is not null and b.v is not null
  group by a.k, b.k
)
select key_a, key_b, n_shared,
       case when la.n > 0 and lb.n > 0 then round(dot / (la.n * lb.n), 6) end as similarity
from pairs
join lengths la on la.k = key_a
join lengths lb on lb.k = key_b
