-- Rules of diameter 16 that the any-mode export drops, with the first reason.
with pk as (
  select distinct rp.reaction_id, rp.substrate_id, rp.isStereo
  from rule_products rp
  where rp.diameter = 16 and rp.product_id in (select id from chemical_species)
),
flagged as (
  select r.reaction_id, r.substrate_id, r.smarts_id, r.isStereo,
    case
      when not exists (select 1 from smarts s where s.id = r.smarts_id) then 'no_template'
      when not exists (select 1 from chemical_species c where c.id = r.substrate_id) then 'no_substrate'
      when not exists (select 1 from pk where pk.reaction_id = r.reaction_id
                       and pk.substrate_id = r.substrate_id and pk.isStereo = r.isStereo) then 'no_products'
      when not exists (select 1 from reactions x where x.id = r.reaction_id and x.seed is not null)
        then 'no_reaction'
      when not exists (select 1 from reactions x where x.id = r.reaction_id
                       and regexp_matches(x.seed, '^[rR][xX][nN]')) then 'reaction_prefix'
    end as reason
  from rules r
  where r.diameter = 16
)
select * from flagged where reason is not null
