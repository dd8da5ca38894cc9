-- Yes or no, in any case.
CASE lower(trim($1, ' ')) WHEN 'si' THEN true WHEN 'no' THEN false END
