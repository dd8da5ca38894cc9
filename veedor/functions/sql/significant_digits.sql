-- The digits, unless they are all 0.
CASE WHEN ltrim(@digits($1), '0') <> '' THEN @digits($1) END
