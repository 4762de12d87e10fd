-- Observations that cannot be placed, with the first failing check.
select id, compound_id, action, reason from (
  select o.id, o.compound_id, o.action,
    case
      when o.action is null or o.action not in ('I', 'E', 'N', 'D') then 'unknown_action'
      when o.action in ('I', 'E') and o.confidence is null then 'missing_confidence'
      when o.compound_id is null or o.compound_id not in (select id from compounds)
        then 'unknown_compound'
      when o.environment_id is null or o.environment_id not in (select id from environments)
        or o.organism_id is null or o.organism_id not in (select id from organisms)
        or o.project_id is null or o.project_id not in (select id from projects)
        then 'unknown_condition'
    end as reason
  from observations o
) t
where reason is not null
