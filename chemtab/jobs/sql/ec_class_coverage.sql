-- Reactions, covered reactions and rules per class of the EC hierarchy.
with numbers as (
  select distinct reaction_id, string_split(trim(ec_number, ' '), '.') as parts
  from reaction_links
  where role = 'ec' and ec_number is not null
), classes as (
  select distinct reaction_id, array_to_string(parts[1:level], '.') as ec_class, level
  from numbers, (select unnest([1, 2, 3, 4]) as level)
  where len(parts) >= level
    and not list_contains(parts[1:level], '') and not list_contains(parts[1:level], '-')
), per_reaction as (
  select reaction_id, count(*) as n from rules group by reaction_id
)
select ec_class, level, count(*) as n_reactions, count(n) as n_covered, coalesce(sum(n), 0)::bigint as n_rules
from classes left join per_reaction using (reaction_id)
group by ec_class, level
