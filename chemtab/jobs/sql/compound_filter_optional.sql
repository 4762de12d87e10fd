-- Compounds of known formula without placeholder names.
select compound_name as cpd_name, formula, id as cpd_id, neutralmass as mass
from compounds
where formula is not null and formula <> 'NA' and compound_name is not null
  and not regexp_matches(compound_name, '^[uU][nN][kK].', 's')
