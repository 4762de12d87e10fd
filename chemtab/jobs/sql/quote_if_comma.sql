-- Compound names quoted when they hold a comma.
select id as cpd_id,
       case when contains(compound_name, ',') then '"' || compound_name || '"' else compound_name end
         as cpd_name_out
from compounds
