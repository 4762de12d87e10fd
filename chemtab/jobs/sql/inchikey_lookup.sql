-- Name to InChIKey dictionary, the last line of a name winning.
select name, coalesce(inchikey, '') as inchikey
  from inchikey_lines
  where name is not null
  qualify row_number() over (partition by name order by line_no desc) = 1
