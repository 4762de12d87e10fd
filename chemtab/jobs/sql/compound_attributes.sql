-- The compound table renamed for export.
select compound_name as cpd_name, formula, id as cpd_id, neutralmass as mass
from compounds
