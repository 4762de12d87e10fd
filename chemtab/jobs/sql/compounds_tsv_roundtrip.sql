-- Compound table with InChIKeys as read back from TSV: empty text reads back as null.
select nullif(cpd_name, '') as cpd_name, nullif(formula, '') as formula, cpd_id, mass,
       nullif(inchikey, '') as inchikey
from (
with lk as (
  select name, coalesce(inchikey, '') as inchikey
  from inchikey_lines
  where name is not null
  qualify row_number() over (partition by name order by line_no desc) = 1
)
select c.compound_name as cpd_name, c.formula, c.id as cpd_id, c.neutralmass as mass,
       coalesce(lk.inchikey, '') as inchikey
from compounds c left join lk on lk.name = c.compound_name
) t
